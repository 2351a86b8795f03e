"""Quarantine invalid records with a rejection reason instead of failing the job or dropping them.

A validated DataFrame holds both accepted and rejected rows. Writing it with ``partition_by=[QUARANTINED]``
takes one pass over the input and one commit, and separates them into the partitions ``quarantined=false`` and
``quarantined=true``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from fitloom.sources.formats import MALFORMED, LineFormat, is_blank, parse_lines
from fitloom.sources.workspace import Workspace

QUARANTINED = "quarantined"
INCOMPLETE = "incomplete"


def validate_rows(df: DataFrame, is_valid: Column) -> DataFrame:
    """Add ``reason`` and ``quarantined``, rejecting rows as incomplete where ``is_valid`` is false or null."""
    return _with_quarantine_columns(df, _incomplete_reason(is_valid))


def validate_lines(
    lines_df: DataFrame, line_format: LineFormat, is_valid: Column | None = None
) -> DataFrame:
    """Parse lines, rejecting those that are malformed or whose parsed row fails ``is_valid``.

    Blank lines and headers are skipped. Only rejected lines keep their ``line_text``.
    """
    line = col("line_text")
    parsed_df = parse_lines(
        lines_df.filter(~is_blank(line) & ~line_format.is_header(line)), line_format
    )
    reason = when(col("kind") == MALFORMED, MALFORMED)
    validated_df = _with_quarantine_columns(
        parsed_df,
        reason if is_valid is None else reason.otherwise(_incomplete_reason(is_valid)),
    )
    return validated_df.withColumn(
        "line_text", when(col(QUARANTINED), col("line_text"))
    ).drop("kind")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(~_is_quarantined()).drop(
        QUARANTINED, "reason", "line_text"
    )


def well_formed(validated_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully, whether or not they passed validation."""
    return validated_df.filter(~col("reason").eqNullSafe(MALFORMED)).drop(
        QUARANTINED, "reason", "line_text"
    )


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their ``reason``."""
    return validated_df.filter(_is_quarantined()).drop(QUARANTINED)


def filter_incomplete(df: DataFrame, is_valid: Column) -> DataFrame:
    """Return only the rows that :func:`validate_rows` would reject, for writing to a separate quarantine table."""
    return df.filter(~is_valid.eqNullSafe(True)).withColumn("reason", lit(INCOMPLETE))


def store_validated(
    workspace: Workspace, name: str, validated_df: DataFrame, *partition_by: str
) -> DataFrame:
    """Write a validated DataFrame partitioned by quarantine status, and return the accepted rows as stored."""
    return filter_accepted(
        workspace.write(name, validated_df, [QUARANTINED, *partition_by])
    )


def _is_quarantined() -> Column:
    """Cast the quarantine flag to boolean, since partition discovery infers it as a string."""
    return col(QUARANTINED).cast("boolean")


def _incomplete_reason(is_valid: Column) -> Column:
    return when(~is_valid.eqNullSafe(True), INCOMPLETE)


def _with_quarantine_columns(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn(
        QUARANTINED, col("reason").isNotNull()
    )
