"""Exact substring deduplication: remove long repeated byte strings using suffix arrays."""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from fitloom.functions.arrays import merge_spans, concat_ranges, sum_by_group
from fitloom.llm.anchors import Segments, find_segments
from fitloom.llm.blocks import Block, Blocks
from fitloom.llm.count_min import CountMinSketch
from fitloom.llm.suffix_array import SuffixSorter, strings_at
from fitloom.llm.text import SPANS_TYPE, Texts, Words, spans_by_row
from fitloom.operators.parcels import Inbox, map_groups
from fitloom.sources.scratch import materialize, scratch_scope

_SPLIT_FACTOR = 8
_SHARDS_PER_BLOCK, _KEYS_PER_SHARD = 2, 4
# A table with a few numbers per segment is smaller than the source texts by roughly this factor.
_BLOCKS_PER_FILE = 32
_WORD_CODE = np.dtype("<u4")

_Reader = Callable[[Block], Texts]


def remove_repeated_strings(
    docs: DataFrame,
    *,
    length: int = 400,
    passage_words: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross document
    boundaries. Texts are segmented by anchor, and only segments with a repeated anchor are shuffled, with
    identical segments deduplicated. Each shard of anchors builds its suffix array one bucket at a time using a
    difference cover, then compares adjacent suffixes. Anchors too frequent for one shard are split using
    progressively more context. The result is exact.

    Returns one row per input row with the integer ID, ``kept``, ``spans`` (maximal removed byte ranges, end
    exclusive), ``n_bytes`` and ``n_removed``. ``kept`` is binary because a removal may split a character.

    A repeated passage of many short words can be shorter than ``length`` bytes. If ``passage_words`` is set, the
    same search also runs over 32-bit word hashes to find repeated passages of that many words, ignoring whitespace
    differences. This removes no additional text, but adds ``passages`` (maximal ranges covered by those passages,
    as byte offsets in the input) and ``n_passage_words`` (the number of words in those ranges).

    Null texts are returned empty, texts shorter than ``length`` are unchanged, and long texts are not truncated.
    IDs do not affect matching and may be null or non-unique. Duplicate rows match each other. Empty input
    returns no rows. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    blocks = Blocks(docs, id_col, text_col)
    spans = _find_repeats(blocks, _read_bytes, length)
    process_block = _remove_spans
    schema = (
        f"doc_id long, kept binary, spans {SPANS_TYPE}, n_bytes long, n_removed long"
    )
    if passage_words:
        passages = _find_repeats(
            blocks, _read_word_codes, passage_words * _WORD_CODE.itemsize
        )
        spans = spans.withColumn("is_cut", lit(True)).unionByName(
            passages.withColumn("is_cut", lit(False))
        )
        process_block = partial(_remove_spans_and_report, passage_words)
        schema += f", passages {SPANS_TYPE}, n_passage_words long"
    return blocks.map_with(spans, process_block, schema).withColumnRenamed(
        "doc_id", id_col
    )


def _read_bytes(block: Block) -> Texts:
    return Texts(block.rows["text"])


def _read_word_codes(block: Block) -> Texts:
    return _encode_words(Words(_read_bytes(block)))


def _encode_words(words: Words) -> Texts:
    """Encode each word as a fixed-width hash, so passages with equal word counts have equal byte lengths."""
    codes = np.split(words.hashes().astype(_WORD_CODE), words.offsets[:-1])[1:]
    return Texts(
        pa.array([doc_codes.tobytes() for doc_codes in codes], pa.large_binary())
    )


def _find_repeats(blocks: Blocks, read: _Reader, length: int) -> DataFrame:
    """Find spans covered by repeated ``length``-byte substrings in the texts ``read`` returns for each block."""
    # Expect about one anchor per length / 2 bytes, whereas shards are sized for one key per six bytes.
    sketch = CountMinSketch(math.ceil(blocks.n_shards * 12 / length))
    shard_bytes = math.ceil(blocks.block_bytes / _SHARDS_PER_BLOCK)
    n_files = blocks.count // _BLOCKS_PER_FILE + 1
    estimates = sketch.merge(blocks.map(partial(_sketch_anchors, sketch, read, length)))

    with scratch_scope(estimates.sparkSession) as persist_result:
        schema = (
            "block long, first long, n_echoes long, anchor long, key long, bytes binary"
        )
        candidates = blocks.receive(
            estimates, partial(_find_candidate_segments, sketch, read, length), schema
        )
        segments, n_bytes = _split_skewed_keys(
            candidates, length, shard_bytes // _KEYS_PER_SHARD, n_files
        )
        return persist_result(
            _repeated_spans(segments, length, n_bytes // shard_bytes + 1).repartition(
                n_files
            )
        )


def _sketch_anchors(
    sketch: CountMinSketch, read: _Reader, length: int, block: Block
) -> pa.Table:
    return sketch.sketch(block.number, find_segments(read(block), length).key)


def _find_candidate_segments(
    sketch: CountMinSketch, read: _Reader, length: int, block: Block, inbox: Inbox
) -> pa.Table:
    texts = read(block)
    segments = find_segments(texts, length)
    is_candidate = (sketch.estimates(inbox, segments.key) > 1) | (segments.n_echoes > 0)
    segments = Segments(*(values[is_candidate] for values in segments))
    return pa.table(
        {
            "block": np.full(len(segments.key), block.number),
            "first": segments.first,
            "n_echoes": segments.n_echoes,
            "anchor": segments.anchor,
            "key": segments.key.view(np.int64),
            "bytes": pa.array(
                texts.cut(
                    segments.first, segments.first + segments.n_starts + length - 1
                ),
                pa.binary(),
            ),
        }
    )


def _split_skewed_keys(
    segments: DataFrame, length: int, max_key_bytes: int, n_files: int
) -> tuple[DataFrame, int]:
    """Split segments until no key is skewed. Return the segments and their deduplicated size in bytes.

    The loop always terminates: at stride 1 the key covers the whole substring, and duplicates count only once.
    """
    stride, balanced_dfs, n_bytes = length, [], 0
    while True:
        segments = materialize(
            segments.withColumn("content", unhex(sha2("bytes", 256).substr(1, 32)))
        )
        distinct = segments.select(
            "key", "content", F.length("bytes").alias("size")
        ).distinct()
        key_sizes = materialize(
            distinct.groupBy("key").agg(F.sum("size").alias("load")), n_files
        )
        is_skewed = (col("load") > max_key_bytes) & lit(stride > 1)
        n_skewed, balanced_bytes = key_sizes.agg(
            count_if(is_skewed), F.sum(when(~is_skewed, col("load")))
        ).first()
        n_bytes += balanced_bytes or 0
        if not n_skewed:
            return reduce(DataFrame.unionByName, balanced_dfs, segments), n_bytes

        skewed_keys = materialize(key_sizes.filter(is_skewed).select("key"))
        balanced_dfs.append(segments.join(skewed_keys, "key", "anti"))
        stride = math.ceil(stride / _SPLIT_FACTOR)
        segments = _split(segments.join(skewed_keys, "key", "semi"), length, stride)


def _split(segments: DataFrame, length: int, stride: int) -> DataFrame:
    """Split segments every ``stride`` start positions, counting back from the anchor, and rekey by shared bytes."""
    anchor = col("anchor")
    last_start = F.length("bytes") - length
    cells = segments.withColumn(
        "cell",
        explode(
            sequence(floor((anchor - last_start) / stride), floor(anchor / stride))
        ),
    )
    shared_start = anchor - col("cell") * stride
    first = greatest(shared_start - stride + 1, lit(0))
    last = least(shared_start, last_start)
    return cells.select(
        "block",
        (col("first") + first).alias("first"),
        "n_echoes",
        (anchor - first).alias("anchor"),
        xxhash64(
            "cell", substring("bytes", shared_start + 1, length - stride + 1)
        ).alias("key"),
        substring("bytes", first + 1, last - first + length).alias("bytes"),
    )


def _repeated_spans(segments: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return the spans of repeated bytes in each block."""
    has_duplicates = (count("*") > 1) | (F.max("n_echoes") > 0)
    distinct = segments.groupBy("key", "content", "bytes").agg(
        has_duplicates.alias("has_copies")
    )
    repeats = map_groups(
        distinct.withColumn("to", pmod("key", lit(n_shards))),
        n_shards,
        lambda _, rows: _repeated_starts(rows, length),
        "content binary, low long, high long",
    )
    return segments.join(repeats, "content").select(
        col("block").alias("to"),
        (col("first") + col("low")).alias("start"),
        (col("first") + col("high") + col("n_echoes") + length - 1).alias("end"),
    )


def _repeated_starts(segments: pa.Table, length: int) -> pa.Table:
    """Return the ranges of offsets in each distinct segment at which a repeated substring starts."""
    texts = Texts(segments["bytes"])
    n_starts = texts.lengths - length + 1
    suffixes = concat_ranges(texts.starts, n_starts)
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[suffixes] = np.repeat(segments["has_copies"].to_numpy(), n_starts)

    prefixes = strings_at(texts.data, min(length, 16))
    substrings = strings_at(texts.data, length)
    sorted_suffixes = suffixes[:0]
    for bucket in SuffixSorter(texts.data).buckets(suffixes):
        sorted_suffixes = np.append(sorted_suffixes[-1:], bucket)
        left = sorted_suffixes[:-1]
        right = sorted_suffixes[1:]
        for view in (prefixes, substrings):
            is_match = view[left] == view[right]
            left, right = left[is_match], right[is_match]
        is_repeated[left] = is_repeated[right] = True

    boundaries = np.flatnonzero(np.diff(is_repeated)) + 1
    rows = texts.row_at(boundaries[0::2])
    low = boundaries[0::2] - texts.starts[rows]
    high = boundaries[1::2] - texts.starts[rows]
    return pa.table(
        {"content": segments["content"].take(rows), "low": low, "high": high}
    )


def _remove_spans(block: Block, cuts: pa.Table) -> pa.Table:
    texts = Texts(block.rows["text"])
    starts, ends = merge_spans(cuts["start"].to_numpy(), cuts["end"].to_numpy())
    rows = texts.row_at(starts)
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "kept": texts.without(starts, ends),
            "spans": spans_by_row(rows, texts.starts, starts, ends),
            "n_bytes": texts.lengths,
            "n_removed": sum_by_group(rows, ends - starts, len(texts)),
        }
    )


def _remove_spans_and_report(
    passage_words: int, block: Block, spans: pa.Table
) -> pa.Table:
    should_remove = spans["is_cut"].to_numpy()
    words = Words(_read_bytes(block))
    starts, ends = _word_runs(words, spans.filter(~should_remove), passage_words)
    rows = words.row_at(starts)
    return (
        _remove_spans(block, spans.filter(should_remove))
        .append_column(
            "passages",
            spans_by_row(
                rows, words.texts.starts, words.starts[starts], words.ends[ends - 1]
            ),
        )
        .append_column(
            "n_passage_words",
            pa.array(sum_by_group(rows, ends - starts, len(words.texts))),
        )
    )


def _word_runs(
    words: Words, spans: pa.Table, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert spans over word codes to maximal word ranges, ignoring matches not aligned to a code boundary."""
    codes = _encode_words(words)
    width = _WORD_CODE.itemsize
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    row_starts = codes.starts[codes.row_at(starts)]
    starts = starts + (row_starts - starts) % width
    ends = ends - (ends - row_starts) % width
    is_full_passage = ends - starts >= passage_words * width
    # Unlike word indices, code offsets have a gap between documents, so ranges cannot merge across documents.
    starts, ends = merge_spans(starts[is_full_passage], ends[is_full_passage])
    rows = codes.row_at(starts)
    first_words = words.offsets[rows] + (starts - codes.starts[rows]) // width
    return first_words, first_words + (ends - starts) // width
