"""Generic DataFrame operators with no air quality logic. Each stays distributed under heavy key skew."""
