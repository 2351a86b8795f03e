"""Data quality checks for incoming text files: parse statistics and schema inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    posexplode_outer,
    size,
    when,
)

from fitloom.functions import text
from fitloom.sources.formats import (
    LINE_KINDS,
    MALFORMED,
    CsvFormat,
    LineFormat,
    parse_lines,
)

_TYPE_BITS = {
    sql_type: 1 << position for position, sql_type in enumerate(text.TYPE_PATTERNS)
}


def audit_files(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return ``n_lines``, ``n_<kind>`` for each line kind, and ``first_bad_line_id`` per ``file_name``."""
    kind = col("kind")
    return (
        parse_lines(lines_df, line_format)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(count_if(kind == name).alias(f"n_{name}") for name in LINE_KINDS),
            F.min(when(kind == MALFORMED, col("line_id"))).alias("first_bad_line_id"),
        )
    )


def infer_file_schemas(lines_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Infer each file's schema: column names from its first header, and the narrowest type that fits all values.

    Only the format's separator and header rule are used. Values come from all correctly quoted lines with
    the same field count as the header. They are aggregated by file, field count and position before the
    join with the headers, so the raw lines are never shuffled.
    """
    line = col("line_text")
    headers_df = (
        lines_df.filter(csv.is_header(line))
        .groupBy("file_name")
        .agg(min_by(line, "line_id").alias("line_text"))
    )
    join_keys = ["file_name", "width", "position"]
    field_stats_df = (
        _explode_fields(lines_df.filter(~csv.is_header(line)), csv.separator)
        .groupBy(*join_keys)
        .agg(
            bit_and(_compatible_types_mask("field")).alias("fitting_types"),
            count_if(col("field") != "").alias("n_values"),
            count_if(col("field") == "").alias("n_empty"),
        )
    )
    candidate_types = (
        when(col("fitting_types").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return (
        _explode_fields(headers_df, csv.separator)
        .join(field_stats_df, join_keys, "left")
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            col("field").alias("column_name"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            "n_values",
            "n_empty",
        )
        .fillna(0, ["n_values", "n_empty"])
    )


def _explode_fields(lines_df: DataFrame, separator: str) -> DataFrame:
    line = col("line_text")
    return (
        lines_df.filter(text.is_well_quoted(line, separator))
        .select("file_name", text.split_quoted(line, separator).alias("fields"))
        .select(
            "file_name",
            size("fields").alias("width"),
            posexplode_outer("fields").alias("position", "field"),
        )
    )


def _compatible_types_mask(col_name: str) -> Column:
    """Return a bitmask of the SQL types that can represent a string value, or null if it is empty."""
    field = col(col_name)

    def bit_if_in_range(sql_type: str) -> Column:
        in_range = text.in_range_sql(f"try_cast({col_name} AS {sql_type})", sql_type)
        return expr(f"if({in_range}, {_TYPE_BITS[sql_type]}, 0)")

    integer_mask = (
        bit_if_in_range("int") + bit_if_in_range("bigint") + bit_if_in_range("double")
    )
    return (
        when(text.matches(field, text.INTEGER), integer_mask)
        .when(text.matches(field, text.NUMBER), bit_if_in_range("double"))
        .when(text.matches(field, text.BOOLEAN), _TYPE_BITS["boolean"])
        .when(field != "", 0)
    )
