"""Strict field parsing and validation for delimited text.

Spark's casts and its CSV reader are lenient: they accept ``8d``, ``NaN`` and ``0x1p3`` as numbers and
repair stray quotes. Training on such values hides malformed input, so fields are validated against
these patterns before they are cast. All quantifiers are possessive, so matching takes linear time
and constant stack space regardless of line length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    format_string,
    lit,
    regexp_extract_all,
    split,
    when,
)

BLANKS = r"[ \t]*+"
INTEGER = BLANKS + r"[+-]?+[0-9]++" + BLANKS
NUMBER = (
    BLANKS + r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+" + BLANKS
)
BOOLEAN = r"(?i:true|false)"

# Pattern of valid values for each SQL type, narrowest type first.
TYPE_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": NUMBER,
    "boolean": BOOLEAN,
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def field_pattern(separator: str) -> str:
    """Build a regex for one field that is either enclosed in double quotes or contains none."""
    return f'(?:"[^"]*+"|[^"{re.escape(separator)}]*+)'


def is_well_quoted(line: Column, separator: str) -> Column:
    """Check whether every double quote in the line opens or closes a whole field."""
    field_regex = field_pattern(separator)
    return ~line.contains('"') | matches(
        line, f"{field_regex}(?:{re.escape(separator)}{field_regex})*+"
    )


def split_plain(line: Column, separator: str) -> Column:
    """Split a line into fields, treating quotes as ordinary characters."""
    return split(line, re.escape(separator))


def split_quoted(line: Column, separator: str) -> Column:
    """Split a correctly quoted line into unquoted fields, preserving separators inside quotes."""
    escaped = re.escape(separator)
    field_regex = f'"?+((?<=")[^"]*+|[^"{escaped}]*+)"?+{escaped}'
    unquoted = regexp_extract_all(concat(line, lit(separator)), lit(field_regex), 1)
    return when(line.contains('"'), unquoted).otherwise(split_plain(line, separator))


def in_range_sql(value: str, sql_type: str) -> str:
    """Build a SQL predicate that a ``try_cast`` did not overflow. The field must match its type's pattern."""
    return (
        f"abs({value}) < double('inf')"
        if sql_type == "double"
        else f"{value} IS NOT NULL"
    )


def format_ranking_line(rank: Column | str, member: Column | str) -> Column:
    """Format one line of a ranked list, e.g. ``' 1: 42'`` or ``'10: 7'``."""
    return format_string("%2d: %s", rank, member)
