"""Build a set of word shingles for each document, pruning shingles that are unique to it."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.arrays import (
    is_run_start,
    mix_hash64,
    lengths_to_offsets,
    segment_sums,
)
from fitloom.llm.blocks import Block, Blocks
from fitloom.llm.count_min import CountMinSketch
from fitloom.llm.text import LOWER_CASE, Texts, Words, lists_by_row
from fitloom.operators.parcels import Inbox

_SCHEMA = (
    "doc_id long, row_hash long, size long, set_high long, set_low long, commonness double,"
    " can_link boolean, shared array<long>"
)


def build_shingle_sets(blocks: Blocks, width: int, similarity: Fraction) -> DataFrame:
    """Return one row per document describing its set of 64-bit shingle hashes.

    ``size`` is the full set's cardinality, and ``set_high`` and ``set_low`` form its fingerprint. ``shared`` lists
    the shingles that may occur in another document, in a global order of ascending frequency; the rest only affect
    union sizes. If a document shares too few to reach ``similarity`` with any other, ``can_link`` is false and no
    shingles are listed. ``commonness`` is the mean log shingle frequency, which is highest at a cluster's center.
    """
    sketch = CountMinSketch(blocks.n_shards)
    estimates = sketch.merge(
        blocks.map(
            lambda block: sketch.sketch(block.number, _hash_shingles(block, width)[1])
        )
    )
    return blocks.receive(
        estimates,
        partial(_build_block_shingle_sets, sketch, width, similarity),
        _SCHEMA,
    )


def _hash_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each shingle, deduplicated within each document."""
    words = Words(Texts(block.rows["text"], LOWER_CASE))
    rows, starts, ends = words.windows(width, or_whole=True)
    hashes = words.hash_windows(starts, ends)
    keys = hashes + rows.view(np.uint64)
    order = np.argsort(keys)
    distinct_idx = np.sort(order[is_run_start(keys[order], rows[order])])
    return rows[distinct_idx], hashes[distinct_idx]


def _build_block_shingle_sets(
    sketch: CountMinSketch, width: int, similarity: Fraction, block: Block, inbox: Inbox
) -> pa.Table:
    n_rows = len(block.rows)
    rows, hashes = _hash_shingles(block, width)
    frequencies = sketch.estimates(inbox, hashes)
    sizes = np.bincount(rows, minlength=n_rows)
    offsets = lengths_to_offsets(sizes)
    can_link = (sizes > 0) & (
        segment_sums(frequencies > 1, offsets) * similarity.denominator
        >= sizes * similarity.numerator
    )

    shared_idx = np.flatnonzero((frequencies > 1) & can_link[rows])
    shared_idx = shared_idx[
        np.lexsort(
            (hashes[shared_idx], rows[shared_idx] << 32 | frequencies[shared_idx])
        )
    ]
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "row_hash": block.rows["row_hash"],
            "size": sizes,
            "set_high": segment_sums(hashes, offsets),
            "set_low": segment_sums(mix_hash64(hashes), offsets),
            "commonness": np.bincount(rows, np.log(frequencies), n_rows)
            / np.maximum(sizes, 1),
            "can_link": can_link,
            "shared": lists_by_row(
                rows[shared_idx], n_rows, hashes[shared_idx].view(np.int64)
            ),
        }
    )
