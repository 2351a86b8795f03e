"""Detect evaluation benchmark contamination in training documents."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from fitloom.functions.arrays import merge_spans
from fitloom.functions.names import col_by_name
from fitloom.llm.text import (
    SPANS_TYPE,
    Texts,
    Words,
    spans_by_row,
    temp_column_name,
    with_text_metrics,
)
from fitloom.llm.wu_manber import PhraseSearch
from fitloom.sources.scratch import materialize, scratch_scope

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
).lower()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    words_per_hit: int = 20,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Mark the words in each document that belong to an n-gram of ``window`` words from a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter than ``window``
    must match in full. The search uses Wu-Manber and verifies each match against the actual words. The benchmark is
    sent to the executors in partitions of at most about ``part_bytes`` of text, with one corpus scan per partition.
    A single partition needs no shuffle; for additional partitions, only the matches are materialized and joined back.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word positions, end exclusive; spans from different partitions may
    overlap), ``item_ids`` (sorted, distinct strings) and ``contaminated`` (true if there is a match and at least
    one in ``words_per_hit`` words is matched). Columns with these names are overwritten; all others are preserved.

    Null or blank text in either table has no words, and long texts are never truncated. The threshold is inclusive.
    Duplicate documents get identical results and duplicate items count once. Items with a null id can match but are
    omitted from ``item_ids``. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        *(col_by_name(name).cast("string") for name in (item_id_col, item_text_col))
    ).toDF("id", "text")
    first_part, *other_parts = _split_benchmark(
        items.dropna(subset="text").distinct(), part_bytes
    )
    match_col, other_match_col, join_key = (temp_column_name() for _ in range(3))
    searched = _search(docs, text_col, match_col, first_part, window)
    spans = col(match_col).spans
    item_ids = col(match_col)["items"]
    if other_parts:
        matches = _materialize_matches(
            docs.select(col_by_name(text_col).cast("string").alias("text")),
            other_parts,
            window,
        ).toDF(join_key, other_match_col)
        searched = searched.join(
            matches,
            _digest(col_by_name(text_col).cast("string")) == col(join_key),
            "left",
        )
        spans = coalesce(concat(spans, col(other_match_col).spans), spans)
        item_ids = coalesce(
            array_union(item_ids, col(other_match_col)["items"]), item_ids
        )

    n_words = col(match_col).n_words
    n_hit = _covered_length(sort_array(spans))
    output_cols = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_spans": sort_array(spans),
        "item_ids": sort_array(item_ids),
        "contaminated": (n_hit > 0) & (n_hit * words_per_hit >= n_words),
    }
    return searched.withColumns(output_cols).drop(match_col, other_match_col, join_key)


def _search(
    docs: DataFrame,
    text_col: str,
    output_col: str,
    benchmark_part: DataFrame,
    window: int,
) -> DataFrame:
    items = benchmark_part.toArrow()
    search = partial(
        _search_batch,
        PhraseSearch(Words(Texts(items["text"], _NORMALIZATION_TABLE)), window),
        items["id"],
    )
    return with_text_metrics(
        docs,
        text_col,
        output_col,
        f"n_words long, spans {SPANS_TYPE}, items array<string>",
        search,
    )


def _materialize_matches(
    texts: DataFrame, benchmark_parts: list[DataFrame], window: int
) -> DataFrame:
    """Materialize the digest, ``spans`` and ``items`` of each distinct text that matches any benchmark partition."""
    with scratch_scope(texts.sparkSession) as materialize_result:
        match_dfs = []
        for part in benchmark_parts:
            searched = _search(texts, "text", "found", part, window).select(
                _digest(texts.text).alias("key"), "found.*"
            )
            match_dfs.append(materialize(searched.filter("size(spans) > 0").distinct()))
        merged = struct(
            *(flatten(collect_list(name)).alias(name) for name in ("spans", "items"))
        )
        return materialize_result(
            reduce(DataFrame.union, match_dfs).groupBy("key").agg(merged.alias("found"))
        )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _split_benchmark(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items so that each partition is at most ``part_bytes``, excluding its largest item."""
    item_bytes = octet_length("text") + coalesce(octet_length("id"), lit(0))
    n_parts = 1
    while True:
        part_id = pmod(xxhash64("id", "text"), lit(n_parts))
        part_sizes = items.groupBy(part_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_part_bytes = part_sizes.agg(F.max("load")).first()[0] or 0
        if largest_part_bytes <= part_bytes:
            return [items.filter(part_id == index) for index in range(n_parts)]
        n_parts = math.ceil(n_parts * largest_part_bytes / part_bytes)


def _covered_length(spans: Column) -> Column:
    """Count the distinct positions covered by the spans, which must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        added_length = max_end - greatest(acc["reached"], span["start"])
        return struct(
            (acc["total"] + added_length).alias("total"), max_end.alias("reached")
        )

    return aggregate(spans, expr("struct(0L AS total, 0L AS reached)"), add_span)[
        "total"
    ]


def _search_batch(
    search: PhraseSearch, item_ids: pa.ChunkedArray, batch: pa.Array
) -> list:
    words = Words(Texts(batch, _NORMALIZATION_TABLE))
    starts, ends, phrase_ids = search.find(words)
    rows = words.row_at(starts)

    item_indices_by_row = [set() for _ in range(len(batch))]
    for row, phrase_id in np.unique(
        np.column_stack([rows, phrase_ids]), axis=0
    ).tolist():
        item_indices_by_row[row].update(search.holders(phrase_id).tolist())
    matched_ids = [
        list({item_ids[idx].as_py() for idx in indices} - {None})
        for indices in item_indices_by_row
    ]

    # Leave a gap after each text so that spans from adjacent texts are not merged.
    row_offsets = words.offsets[:-1] + np.arange(len(batch))
    starts, ends = merge_spans(starts + rows, ends + rows)
    spans = spans_by_row(
        np.searchsorted(row_offsets, starts, "right") - 1, row_offsets, starts, ends
    )
    return [
        words.counts,
        spans,
        pa.array(map(sorted, matched_ids), pa.list_(pa.string())),
    ]
