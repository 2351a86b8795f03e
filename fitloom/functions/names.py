"""Helpers for referencing columns whose names may contain spaces, dots or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def col_by_name(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))
