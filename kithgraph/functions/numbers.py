"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide


def or_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if the result is undefined."""
    return or_zero(try_divide(numerator, denominator))


def count_unordered_pairs(count_col: str) -> Column:
    """Return the number of unordered pairs (n choose 2), as a double to avoid overflow."""
    return col(count_col).cast("double") * (col(count_col) - 1) / 2
