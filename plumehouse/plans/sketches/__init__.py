"""Approximate aggregates with known error, computed from fixed-size sketches built in one pass over the readings."""
