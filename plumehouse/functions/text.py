"""Predicates for string columns."""

from pyspark.sql import Column


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")
