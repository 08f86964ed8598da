"""Late-arriving and corrected readings: resolving the current version of each and updating derived tables."""
