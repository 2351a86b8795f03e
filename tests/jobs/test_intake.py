"""Tests for ingestion job output, using both line tables and raw text files as input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type

from fitloom.operators.quarantine import filter_accepted, filter_rejected
from fitloom.plans import intake
from fitloom.plans.inputs import TYPED_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_job_sql,
    read_frame,
    rows,
    stopped_at,
    write_tables,
)

INGEST_JOBS = [
    (intake.churn_csv_ingest, "churn_lines"),
    (intake.wine_csv_ingest, "wine_lines"),
    (intake.rating_lines_ingest, "rating_lines"),
    (intake.gender_lookup_load, "gender_lines"),
    (intake.flower_lines_ingest, "flower_lines"),
]


@pytest.mark.parametrize(("job", "name"), INGEST_JOBS)
def test_rerun_after_interruption_writes_each_line_once(
    spark, awkward_dir, out_dir, workspace, job, name
):
    with stopped_at(name):
        job(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(job(spark, awkward_dir, out_dir=out_dir), job, awkward_dir)

    quarantined = rows(
        filter_rejected(workspace.read(name)).select(
            "line_id", "file_name", "line_text"
        )
    )
    audit = run_job_sql(intake.input_file_audit, awkward_dir)
    assert len(quarantined) == audit[audit.source_table == name].n_malformed.sum()
    assert set(quarantined) <= set(
        read_frame(awkward_dir, name).itertuples(index=False)
    )


def test_training_and_final_files_are_stored_separately(
    spark, awkward_dir, out_dir, workspace
):
    intake.churn_csv_ingest(spark, awkward_dir, out_dir=out_dir)

    assert rows(
        filter_accepted(workspace.read("churn_lines"))
        .select("file_set", "file_name")
        .distinct()
    ) == [
        ("final", "final-1.csv"),
        ("other", "Train no header.csv"),
        ("other", "bad header.csv"),
        ("train", "train-1.csv"),
        ("train", "train-2.csv"),
    ]


@pytest.fixture(scope="module")
def text_dir(sample_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("text")
    for _, name in INGEST_JOBS:
        (base_dir / name).mkdir()
        for file_name, lines in (
            read_frame(sample_dir, name).sort_values("line_id").groupby("file_name")
        ):
            (base_dir / name / file_name).write_text(
                "\n".join(lines.line_text) + "\n", encoding="utf-8"
            )
    return str(base_dir)


@pytest.fixture(scope="module")
def line_tables_dir(sample_dir, tmp_path_factory):
    """Write the sample line tables with line IDs renumbered across files in file name order."""
    sorted_tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").sort_by("line_id")
        for _, name in INGEST_JOBS
    }
    renumbered = {
        name: lines.sort_by("file_name").set_column(
            0, "line_id", [list(range(1, len(lines) + 1))]
        )
        for name, lines in sorted_tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("lines"), **renumbered)


@pytest.mark.parametrize(
    "job",
    [
        *(job for job, _ in INGEST_JOBS),
        intake.input_file_audit,
        intake.csv_schema_report,
    ],
)
def test_text_files_and_line_tables_give_same_result(
    spark, text_dir, line_tables_dir, job
):
    assert_matches_sql(job(spark, text_dir), job, line_tables_dir)


def test_schema_report_describes_every_column(spark, data_dir):
    report = intake.table_schema_report(spark, data_dir)

    expected = []
    for name in TYPED_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for column_no, (column_name, values) in enumerate(
            zip(table.column_names, table.columns), 1
        ):
            strings = [value for value in values.to_pylist() if isinstance(value, str)]
            min_max = min(strings, default=None), max(strings, default=None)
            data_type = from_arrow_type(
                values.type, prefer_timestamp_ntz=True
            ).simpleString()
            expected.append(
                (
                    name,
                    column_no,
                    column_name,
                    data_type,
                    True,
                    len(table),
                    values.null_count,
                    *min_max,
                )
            )
    assert_same_rows(report.collect(), expected)
