"""Tests for line format parsing. All input lines, including the corrupted ones, are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.sources.formats import CsvFormat, PointFormat, RecordFormat, parse_lines
from fitloom.sources.tables import create_small_table
from tests.awkward import JUNK_LINES, EDGE_CASE_FIELDS

CSV = CsvFormat(
    {"a b": "string", "n.o": "int", "x": "double", "flag": "boolean"},
    first_heading="Name",
    separator="|",
)
RECORDS = RecordFormat({"id": "bigint", "value": "double", "note": "string"})
POINTS = PointFormat(header_marker="width")


def parse(spark, line_format, lines):
    """Return each line's parsed values, or its ``kind`` if it is not well-formed."""
    parsed_df = parse_lines(
        create_small_table(spark, enumerate(lines), "line_id int, line_text string"),
        line_format,
    )
    return [
        row[2:-1] if row.kind == "well_formed" else row.kind
        for row in sorted(parsed_df.collect())
    ]


def assert_parsed(spark, line_format, expected):
    assert dict(zip(expected, parse(spark, line_format, expected))) == expected


def test_parses_csv_lines(spark):
    expected = {
        " Zoë |+007| -.5e1\t|TRUE": (" Zoë ", 7, -5.0, True),
        '"a|b"|" 1 "|"2."|"false"': ("a|b", 1, 2.0, False),
        '|""||': (None, None, None, None),
        "Names|-2147483648|0|true": ("Names", -(2**31), 0.0, True),
        " \t": "blank",
        "Name|1|2|true": "header",
        '"Name"|broken"': "header",
        "a|2147483648|0|true": "malformed",
        "a|1.0|0|true": "malformed",
        "a| |0|true": "malformed",
        "a|1|1e999|true": "malformed",
        "a|1|8d|true": "malformed",
        "a|1|0| true": "malformed",
        "a|1|0|true\n": "malformed",
        '"a""b"|1|0|true': "malformed",
        "a|1|0": "malformed",
        "a|1|0|true|": "malformed",
    }
    assert_parsed(spark, CSV, expected)


def test_parses_record_lines(spark):
    expected = {
        "\t007 , 2.5 , F \t": (7, 2.5, " F"),
        '-9223372036854775808,9223372036854775808,"a,b"': (-(2**63), 2.0**63, '"a'),
        "1,2,": (1, 2.0, ""),
        "": "blank",
        "1,2": "malformed",
        ",2,x": "malformed",
        "1,NaN,x": "malformed",
        "9223372036854775808,2,x": "malformed",
    }
    assert_parsed(spark, RECORDS, expected)


def test_parses_point_lines(spark):
    expected = {
        "1, 2.5,name": ([1.0, 2.5],),
        "1,": ([1.0],),
        "1,2,3": ([1.0, 2.0],),
        "1,2,see width": "header",
        "WIDTH,name": "malformed",
        "1": "malformed",
        "1,,name": "malformed",
        "1,-1e999,name": "malformed",
    }
    assert_parsed(spark, POINTS, expected)


@pytest.mark.parametrize("line_format", [CSV, RECORDS, POINTS])
def test_very_long_invalid_lines_are_classified_as_malformed(spark, line_format):
    assert set(parse(spark, line_format, [*JUNK_LINES, "9" * 1_000_000])) == {
        "blank",
        "malformed",
    }


def parse_in_python(line):
    """Parse a line with a reference implementation of the ``CSV`` rules that uses Python's number parsing."""
    if not line.strip(" \t"):
        return "blank"
    fields = re.split(r'\|(?=(?:[^"]*"[^"]*")*[^"]*\Z)', line)
    fields = [
        field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field
        for field in fields
    ]
    try:
        str_field, int_field, float_field, bool_field = fields
        values = (
            str_field or None,
            int(int_field) if int_field else None,
            float(float_field) if float_field else None,
            {"": None, "true": True, "false": False}[bool_field.lower()],
        )
    except (KeyError, ValueError):
        return "malformed"
    has_valid_chars = '"' not in str_field and set(int_field + float_field) <= set(
        "0123456789+-.eE \t"
    )
    in_range = -(2**31) <= (values[1] or 0) < 2**31 and math.isfinite(values[2] or 0)
    return values if has_valid_chars and in_range else "malformed"


FIELD_STRATEGY = st.sampled_from(EDGE_CASE_FIELDS) | st.text('01+-.e "|', max_size=4)
LINE_STRATEGY = st.tuples(
    *(st.just(valid) | FIELD_STRATEGY for valid in ("a", "1", "2.5", "true"))
).map("|".join)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(LINE_STRATEGY, min_size=60, max_size=60))
def test_csv_parser_matches_python_reference(spark, lines):
    assert parse(spark, CSV, lines) == list(map(parse_in_python, lines))
