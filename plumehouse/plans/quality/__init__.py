"""Data quality reports for catching issues in the typed feeds before they reach the warehouse."""
