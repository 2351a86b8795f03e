"""Delimited text formats and a parser that converts lines into typed columns."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, substring_index, when

from fitloom.functions import text
from fitloom.functions.names import quoted

BLANK, HEADER, WELL_FORMED, MALFORMED = LINE_KINDS = (
    "blank",
    "header",
    "well_formed",
    "malformed",
)


class LineFormat(ABC):
    """Base class defining how a file format's lines are classified, split and cast to typed columns."""

    @abstractmethod
    def is_header(self, line: Column) -> Column:
        """Return whether the line is a header."""

    @abstractmethod
    def split(self, line: Column) -> Column:
        """Split the line into fields, or return null if it does not match the format."""

    @abstractmethod
    def values_sql(self) -> dict[str, str]:
        """Map each output column to a SQL expression over the ``fields`` array."""

    @abstractmethod
    def in_range_sql(self) -> str:
        """Return a SQL predicate over ``fields`` and the output columns that checks each value fits its type."""


@dataclass(frozen=True)
class CsvFormat(LineFormat):
    """CSV with exactly one field per column. Fields may be double-quoted, and empty fields are parsed as null.

    Any line whose first field is ``first_heading`` is a header, regardless of its position in the file.
    """

    columns: Mapping[str, str]
    first_heading: str
    separator: str = ","

    def is_header(self, line: Column) -> Column:
        return substring_index(line, self.separator, 1).isin(
            self.first_heading, f'"{self.first_heading}"'
        )

    def split(self, line: Column) -> Column:
        pattern = re.escape(self.separator).join(
            map(self._field_pattern, self.columns.values())
        )
        return when(
            text.matches(line, pattern), text.split_quoted(line, self.separator)
        )

    def values_sql(self) -> dict[str, str]:
        return {
            name: f"try_cast(if(fields[{index}] = '', NULL, fields[{index}]) AS {sql_type})"
            for index, (name, sql_type) in enumerate(self.columns.items())
        }

    def in_range_sql(self) -> str:
        return " AND ".join(
            f"({text.in_range_sql(quoted(name), sql_type)} OR get(fields, {index}) = '')"
            for index, (name, sql_type) in enumerate(self.columns.items())
        )

    def _field_pattern(self, sql_type: str) -> str:
        if sql_type == "string":
            return text.field_pattern(self.separator)
        value_pattern = f"(?:{text.TYPE_PATTERNS[sql_type]})?+"
        return f'(?>"{value_pattern}"|{value_pattern})'


@dataclass(frozen=True)
class RecordFormat(LineFormat):
    """Delimited records with leading fields in a fixed order, no header and no quoting.

    Leading and trailing whitespace and extra fields are ignored. Numeric fields must not be empty.
    """

    columns: Mapping[str, str]
    separator: str = ","

    def is_header(self, line: Column) -> Column:
        return lit(False)

    def split(self, line: Column) -> Column:
        separator = re.escape(self.separator)
        patterns = {"string": f"[^{separator}]*+", **text.TYPE_PATTERNS}
        prefix_pattern = separator.join(
            patterns[sql_type] for sql_type in self.columns.values()
        )
        fields = text.split_plain(text.strip_blanks(line), self.separator)
        return when(line.rlike(rf"\A{prefix_pattern}(?:{separator}|\z)"), fields)

    def values_sql(self) -> dict[str, str]:
        return {
            name: f"try_cast(fields[{index}] AS {sql_type})"
            for index, (name, sql_type) in enumerate(self.columns.items())
        }

    def in_range_sql(self) -> str:
        return " AND ".join(
            text.in_range_sql(quoted(name), sql_type)
            for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True)
class PointFormat(LineFormat):
    """A variable number of coordinates, parsed into the ``coords`` array, followed by one ignored field.

    Any line that contains ``header_marker`` is a header.
    """

    header_marker: str
    separator: str = ","

    def is_header(self, line: Column) -> Column:
        return line.contains(self.header_marker)

    def split(self, line: Column) -> Column:
        separator = re.escape(self.separator)
        pattern = f"(?:{text.NUMBER}{separator})++[^{separator}]*+"
        return when(text.matches(line, pattern), text.split_plain(line, self.separator))

    def values_sql(self) -> dict[str, str]:
        return {
            "coords": "try_cast(slice(fields, 1, size(fields) - 1) AS array<double>)"
        }

    def in_range_sql(self) -> str:
        return (
            "array_min(coords) > double('-inf') AND array_max(coords) < double('inf')"
        )


def is_blank(line: Column) -> Column:
    return text.strip_blanks(line) == ""


def parse_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse ``line_text``, adding the format's typed columns and ``kind`` (one of ``LINE_KINDS``).

    The typed columns are only valid for well-formed lines. Requires no shuffle and supports streaming DataFrames.
    """
    line = col("line_text")
    columns_sql = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in line_format.values_sql().items()
    )
    # In a plain projection, the casts would be inlined into every downstream filter, growing the stage's
    # generated method past the JVM's compilation limit. Inside a generator they are evaluated once per line.
    typed_df = lines_df.withColumn("split", line_format.split(line)).selectExpr(
        *map(quoted, lines_df.columns),
        f"inline(transform(array(split), fields -> struct({columns_sql}, fields)))",
    )
    kind = (
        when(is_blank(line), BLANK)
        .when(line_format.is_header(line), HEADER)
        .when(expr(f"fields IS NOT NULL AND {line_format.in_range_sql()}"), WELL_FORMED)
        .otherwise(MALFORMED)
    )
    return typed_df.withColumn("kind", kind).drop("fields")
