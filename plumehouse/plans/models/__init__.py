"""Models fitted to historical readings: site types, next-day ozone forecasts, anomalies and level shifts."""
