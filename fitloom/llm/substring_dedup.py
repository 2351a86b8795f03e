"""Deduplicate passages across documents, using a count-min sketch as a prefilter."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.arrays import (
    is_run_start,
    merge_spans,
    concat_ranges,
    hash_to_partition,
)
from fitloom.llm.blocks import Block, Blocks
from fitloom.llm.count_min import CountMinSketch
from fitloom.llm.text import Texts, Words
from fitloom.operators.parcels import Inbox, Route, shuffle_to_groups, receive

_MESSAGE_KIND = "windows"
_MAX_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch_depth: int = 4,
    counters_per_window: float = 4.0,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    The first pass sketches each block's windows and merges the sketches to get an upper bound on their counts.
    The second pass groups only the candidate duplicates by 128-bit fingerprint. The prefilter has no false
    negatives, so sketch size affects only performance. Windows are deduplicated per block before the shuffle.

    Returns one row per input row: the integer id, ``text``, ``n_words`` and ``n_removed``. Words are split on ASCII
    whitespace and compared without normalization. A word is removed along with its trailing whitespace; all other
    text is preserved.

    Null texts become empty, texts shorter than the window are unchanged, and long texts are not truncated. Rows
    with the same id, including duplicate rows, are not deduplicated against each other. A null id is treated as
    the largest id. Empty input returns no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = Blocks(docs, id_col, text_col)
    sketch = CountMinSketch(blocks.n_shards, sketch_depth, counters_per_window)

    estimates = shuffle_to_groups(
        sketch.merge(blocks.map(partial(_sketch_windows, sketch, window))), blocks.count
    )
    candidates = blocks.receive(estimates, partial(_send_candidates, sketch, window))
    duplicate_flags = receive(candidates, sketch.n_shards, _find_earlier_occurrences)
    schema = "doc_id long, text binary, n_words long, n_removed long"
    deduped_df = blocks.receive(
        estimates.union(duplicate_flags),
        partial(_remove_duplicate_windows, sketch, window),
        schema,
    )
    return deduped_df.withColumn(
        "text", deduped_df.text.cast("string")
    ).withColumnRenamed("doc_id", id_col)


class _CandidateWindows:
    """A block's windows with an estimated count above one, grouped by fingerprint."""

    def __init__(self, sketch: CountMinSketch, window: int, block: Block, inbox: Inbox):
        self.words = Words(Texts(block.rows["text"]))
        rows, starts, ends = self.words.windows(window)
        high = self.words.hash_windows(starts, ends)
        candidate_idx = np.flatnonzero(sketch.estimates(inbox, high) > 1)
        high = high[candidate_idx]
        low = self.words.hash_windows(
            starts[candidate_idx], ends[candidate_idx], seed=1
        )

        self.firsts = starts[candidate_idx]
        self.ids = (
            block.rows["doc_id"].fill_null(_MAX_ID).to_numpy()[rows[candidate_idx]]
        )
        self.group_nos, distinct_idx, self.least_ids = _group_by_fingerprint(
            high, low, self.ids
        )
        self.high = high[distinct_idx]
        self.low = low[distinct_idx]
        self.route = Route(hash_to_partition(self.high, sketch.n_shards))


def _group_by_fingerprint(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by fingerprint and return each record's group, plus one record index and the minimum id per group."""
    order = np.lexsort((low, high))
    is_first = is_run_start(high[order], low[order])
    group_idx = np.empty_like(order)
    group_idx[order] = np.cumsum(is_first) - 1
    return (
        group_idx,
        order[is_first],
        np.minimum.reduceat(ids[order], np.flatnonzero(is_first)),
    )


def _sketch_windows(sketch: CountMinSketch, window: int, block: Block) -> pa.Table:
    words = Words(Texts(block.rows["text"]))
    _, starts, ends = words.windows(window)
    return sketch.sketch(block.number, words.hash_windows(starts, ends))


def _send_candidates(
    sketch: CountMinSketch, window: int, block: Block, inbox: Inbox
) -> pa.Table:
    candidates = _CandidateWindows(sketch, window, block, inbox)
    return candidates.route.send(
        block.number,
        _MESSAGE_KIND,
        candidates.high,
        candidates.low,
        candidates.least_ids,
    )


def _find_earlier_occurrences(inbox: Inbox) -> pa.Table:
    high, low, ids = inbox.read(_MESSAGE_KIND, 3)
    group_idx, _, min_ids = _group_by_fingerprint(high, low, ids)
    return inbox.answer(_MESSAGE_KIND, min_ids[group_idx] < ids)


def _remove_duplicate_windows(
    sketch: CountMinSketch, window: int, block: Block, inbox: Inbox
) -> pa.Table:
    candidates = _CandidateWindows(sketch, window, block, inbox)
    words = candidates.words
    texts = candidates.words.texts
    group_idx = candidates.group_nos
    (is_cross_block_dup,) = candidates.route.match(inbox.read(_MESSAGE_KIND, 1))
    starts = candidates.firsts[
        (is_cross_block_dup[group_idx] > 0)
        | (candidates.least_ids[group_idx] < candidates.ids)
    ]

    starts, ends = merge_spans(starts, starts + window)
    removed_idx = concat_ranges(starts, ends - starts)
    rows = words.row_at(removed_idx)
    next_starts = np.append(words.starts[1:], len(texts.data))
    deduped_texts = texts.without(
        words.starts[removed_idx],
        np.minimum(next_starts[removed_idx], texts.ends[rows]),
    )
    n_removed = np.bincount(rows, minlength=len(texts))
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "text": deduped_texts,
            "n_words": words.counts,
            "n_removed": n_removed,
        }
    )
