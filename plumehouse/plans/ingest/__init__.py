"""Ingestion of raw CSV files into typed feeds, input validation and alternative storage layouts."""
