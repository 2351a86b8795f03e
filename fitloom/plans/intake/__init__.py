"""Jobs that validate raw text files and ingest them into typed tables."""

from fitloom.plans.intake.audit import (
    csv_schema_report,
    input_file_audit,
    table_schema_report,
)
from fitloom.plans.intake.load import (
    churn_csv_ingest,
    flower_lines_ingest,
    gender_lookup_load,
    rating_lines_ingest,
    wine_csv_ingest,
)

__all__ = [
    "churn_csv_ingest",
    "csv_schema_report",
    "flower_lines_ingest",
    "gender_lookup_load",
    "input_file_audit",
    "rating_lines_ingest",
    "table_schema_report",
    "wine_csv_ingest",
]
