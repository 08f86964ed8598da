"""Plumehouse: a warehouse and analytics library for hourly air-quality readings, built on Apache Spark."""

__version__ = "0.1.0"
