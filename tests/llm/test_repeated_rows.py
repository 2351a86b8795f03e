"""Tests on a skewed corpus where duplicates of a few rows (same ID and text) span many blocks."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.blocks import Blocks
from fitloom.llm.language_model import score_documents
from fitloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    assert_rows_equal,
    apply_random_edits,
    make_dataframe,
    expected_near_duplicate_rows,
    generate_text,
    split_words,
)
from tests.llm.test_language_model import SHORT_SAMPLING, assert_counts_and_base
from tests.llm.test_substring_dedup import expected_word_dedup_rows
from tests.llm.test_suffix_dedup import expected_byte_dedup_rows

ROWS = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100)]
ROWS += (
    [(200, apply_random_edits(generate_text(5, 100), 1, 0))] * 301
    + [(None, generate_text(300, 100))] * 97
    + [(7, generate_text(7, 100))] * 2
)


def test_duplicates_are_distributed_across_blocks_without_data_loss(
    spark, small_blocks
):
    rows = [*ROWS, *[(None, None)] * 9001]
    blocks = Blocks(make_dataframe(spark, rows), "doc_id", "text")

    def measure_block_size(block):
        n_bytes = pc.sum(
            pc.binary_length(block.rows["text"]), min_count=0
        ).as_py() + 8 * len(block.rows)
        return pa.table({"n_bytes": [n_bytes]})

    assert_rows_equal(
        blocks.map(
            lambda block: block.rows.select(["doc_id", "text"]),
            "doc_id long, text string",
        ),
        rows,
    )
    assert (
        max(
            row.n_bytes
            for row in blocks.map(measure_block_size, "n_bytes long").collect()
        )
        < 2 * blocks.block_bytes
    )


def test_repeated_passages(spark, small_blocks):
    result = remove_repeated_passages(make_dataframe(spark, ROWS)).collect()

    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    )
    assert actual == Counter(expected_word_dedup_rows(ROWS, 13))


def test_repeated_strings(spark, small_blocks):
    result = remove_repeated_strings(make_dataframe(spark, ROWS))

    assert_rows_equal(
        result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept"),
        expected_byte_dedup_rows(ROWS, 400),
    )


def test_language_model(spark, small_blocks):
    scores = score_documents(
        make_dataframe(spark, ROWS), sampling=SHORT_SAMPLING
    ).collect()

    assert_counts_and_base(scores, ROWS, lambda doc_id: True)


def test_near_duplicate_groups(spark, small_blocks):
    assert_rows_equal(
        group_near_duplicates(make_dataframe(spark, ROWS)),
        expected_near_duplicate_rows(ROWS),
    )


def test_drop_near_duplicates_prunes_duplicate_rows_before_shuffle(
    spark, small_blocks, as_if_huge
):
    deduplicated_df = drop_near_duplicates(make_dataframe(spark, ROWS)).select(
        "doc_id", "text"
    )

    assert_rows_equal(deduplicated_df, [*ROWS[:100], (None, generate_text(300, 100))])
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("WindowGroupLimit")
