"""Data quality checks to run on input files and tables before training."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.deliveries import audit_files, infer_file_schemas
from fitloom.operators.profiling import describe_columns
from fitloom.plans.common import union_named
from fitloom.plans.inputs import LINE_FORMATS, TYPED_TABLES
from fitloom.sources.formats import CsvFormat
from fitloom.sources.lines import read_lines
from fitloom.sources.tables import read_table


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, header, well-formed and malformed lines in each file, and report its first malformed line."""
    audits = {
        name: audit_files(read_lines(spark, data_dir, name), fmt)
        for name, fmt in LINE_FORMATS.items()
    }
    return union_named(audits, "source_table")


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV file separately, to detect schema drift between files.

    An unexpected string or decimal value widens the column's type only in its own file, so the report
    identifies which file to inspect.
    """
    schemas = {
        name: infer_file_schemas(read_lines(spark, data_dir, name), fmt)
        for name, fmt in LINE_FORMATS.items()
        if isinstance(fmt, CsvFormat)
    }
    return union_named(schemas, "source_table")


def table_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column types and missing values for every typed table, to catch schema changes and empty columns."""
    column_stats = {
        name: describe_columns(read_table(spark, data_dir, name))
        for name in TYPED_TABLES
    }
    return union_named(column_stats, "source_table")
