"""Long-term trends in gas levels, adjusted for seasonality, weather and changes in the monitoring network."""
