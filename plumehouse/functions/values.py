"""Predicates and arithmetic for column values that may be null, NaN or infinite."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, shiftright, transform

# At or above this magnitude, a 32-bit float has no fractional part to round.
_FLOAT_INTEGER_THRESHOLD = 2**23

# Means of equal values can differ by floating-point error. A relative range below this counts as zero variance.
_ROUNDING_TOLERANCE = 1e-12

_IS_FINITE = "abs({0}) < float('infinity')"


def all_present(*columns: str) -> Column:
    """Check that all the columns are non-null. This predicate can be pushed down to Parquet scans."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_finite(column: str) -> Column:
    """Check that a number is neither NaN nor infinite. Return null for null input."""
    return expr(_IS_FINITE.format(column))


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return expr(f"IF({_IS_FINITE.format(column)}, {column}, NULL)")


def round_float(column: str, decimals: int) -> Column:
    """Round a 32-bit float to at most nine decimal places, with ties rounded away from zero.

    Scaling such a float by the power of ten is exact in double precision. The result therefore matches
    Spark's `round`, which allocates a decimal for every row.
    """
    scaled = (
        f"floor(abs(double({column})) * 1e{decimals} + 0.5D) * IF({column} < 0, -1, 1)"
    )
    return expr(
        f"IF(abs({column}) < {_FLOAT_INTEGER_THRESHOLD}, float({scaled} / 1e{decimals}), {column})"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and apply `body`. Spark may inline a named column at every use, even in a loop."""
    return transform(array(value), body)[0]


def median_of_sorted(values: Column) -> Column:
    """Return the median of a non-empty ascending array: its middle value, or the mean of the middle two."""
    size = F.size(values)
    lower, upper = (
        get(values, shiftright(index, 1)).cast("double") for index in (size - 1, size)
    )
    return (lower + upper) / 2


def has_variance(column: str) -> Column:
    """Return an aggregate that checks whether the group's values differ by more than floating-point error."""
    min_expr = f"min({column})"
    max_expr = f"max({column})"
    return expr(
        f"{max_expr} - {min_expr} > {_ROUNDING_TOLERANCE} * greatest(abs({min_expr}), abs({max_expr}))"
    )
