"""Arithmetic on short vectors of known length.

The sums are unrolled because ``zip_with`` and ``aggregate`` are interpreted and would disable
whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fitloom.functions.names import quoted
from fitloom.functions.numeric import double_sql, finite_sql


def elements_sql(vector_col: str, length: int) -> list[str]:
    """Build a SQL expression for each element of an array column. Out-of-bounds elements are null."""
    return [f"get({quoted(vector_col)}, {index})" for index in range(length)]


def is_finite_vector(vector_col: str, length: int) -> Column:
    """Return a predicate that is true when the array has exactly ``length`` elements, all finite."""
    checks = [
        f"size({quoted(vector_col)}) = {length}",
        *map(finite_sql, elements_sql(vector_col, length)),
    ]
    return expr(" AND ".join(checks))


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Compute the dot product of two array columns."""
    pairs = zip(elements_sql(left_col, length), elements_sql(right_col, length))
    return expr(" + ".join(f"{a} * {b}" for a, b in pairs))


def squared_distance(vector_col: str, point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance from an array column to a fixed point."""
    diffs = (
        f"({x} - {double_sql(y)})"
        for x, y in zip(elements_sql(vector_col, len(point)), point)
    )
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
