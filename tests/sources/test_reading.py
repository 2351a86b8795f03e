"""Tests for reading text and CSV files."""

import gzip

import pytest

from fitloom.operators.profiling import describe_schema
from fitloom.sources.lines import read_lines
from fitloom.sources.tables import read_csv, read_table
from tests.support import rows


@pytest.mark.parametrize("split_bytes", [200, 10_000_000])
def test_lines_are_numbered_in_file_order_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    files = {
        "a b+c.txt": [f"línea {n}" if n % 7 else "" for n in range(300)],
        "b.txt.gz": ["x", "x"],
        "c.txt": ["y"],
    }
    (tmp_path / "notes").mkdir()
    for name, lines in files.items():
        with (gzip.open if name.endswith(".gz") else open)(
            tmp_path / "notes" / name, "wb"
        ) as file:
            file.write("\r\n".join(lines).encode())

    expected = [(name, line) for name, lines in files.items() for line in lines]
    lines = read_lines(spark, str(tmp_path), "notes")
    assert rows(lines) == [(line_no, *line) for line_no, line in enumerate(expected, 1)]
    scratch_files = [file for file in lines.inputFiles() if "/notes/" not in file]
    assert {
        data_type for _, data_type in spark.read.parquet(*scratch_files).dtypes
    } == {"bigint"}


def test_read_csv_infers_schema_and_preserves_spaces_in_column_names(spark, tmp_path):
    (tmp_path / "t.csv").write_text('"a b";"p";"c";"n"\n1.5;Yes;True;3\n')

    df = read_csv(spark, str(tmp_path / "t.csv"), separator=";")

    assert rows(df) == [(1.5, "Yes", True, 3)]
    assert rows(describe_schema(df).drop("nullable")) == [
        (1, "a b", "double"),
        (2, "p", "string"),
        (3, "c", "boolean"),
        (4, "n", "int"),
    ]


def test_read_table_supports_csv_and_fails_on_malformed_rows(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\n1,x\n")
    (tmp_path / "cut.csv").write_text("a,b\n1,x\n2\n")

    assert rows(read_table(spark, str(tmp_path), "good")) == [(1, "x")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "cut").collect()
