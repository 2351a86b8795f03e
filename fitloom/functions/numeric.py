"""Arithmetic that safely handles nulls, NaN, infinities and division by zero.

Expressions that repeat for every column of a table are built as SQL strings. This takes one JVM call,
whereas building the same expression from ``Column`` operators takes hundreds.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from fitloom.functions.names import quoted


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"double('{float(value)!r}')"


def finite_sql(value: str) -> str:
    """Build a SQL predicate that rejects NaN and infinities; null for null input. Supports Parquet pushdown."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null_sql(value: str) -> str:
    """Build SQL that casts the value to double, replacing NaN and infinities with null."""
    return f"if({finite_sql(value)}, double({value}), NULL)"


def all_finite(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are finite."""
    return expr(" AND ".join(finite_sql(quoted(name)) for name in columns) or "true")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
