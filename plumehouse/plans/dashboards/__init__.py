"""Dashboard aggregates: trends over time and comparisons across states and parameters."""
