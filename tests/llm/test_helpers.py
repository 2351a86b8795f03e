"""Unit tests for tokenization, hashing, message passing and the count-min sketch. Only sketch merging needs Spark."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.functions.arrays import merge_spans, mix_hash64, outside_spans_mask
from fitloom.llm.count_min import CountMinSketch
from fitloom.llm.text import Texts, Words
from fitloom.operators.parcels import MESSAGE_SCHEMA, Inbox, Route, pack, unpack
from tests.llm.corpus import sliding_windows, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\t\x00", max_size=60) | st.text("ab ", max_size=90),
    min_size=1,
)


def make_inbox(messages: pa.Table, recipient_id: int) -> Inbox:
    return Inbox(recipient_id, messages.filter(pc.equal(messages["to"], recipient_id)))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, window_size):
    words = Words(Texts(pa.array(texts, pa.string())))
    windows = [
        window
        for text in texts
        for window in sliding_windows(tuple(split_words(text)), window_size)
    ]

    hashes = words.hash_windows(*words.windows(window_size)[1:]).tolist()

    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    offsets, lengths = np.array(spans, np.int64).reshape(-1, 2).T

    starts, ends = merge_spans(offsets, offsets + lengths)

    assert set(np.flatnonzero(~outside_spans_mask(50, starts, ends))) == {
        offset + i for offset, size in spans for i in range(size)
    }
    assert (starts[1:] > ends[:-1]).all()


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
def test_pack_unpack_round_trip(records):
    columns = np.array(records, np.int64).reshape(-1, 2).T

    assert unpack(pack(*columns)).tolist() == columns.tolist()


def test_responses_are_returned_in_request_order():
    values = np.random.default_rng(1).integers(0, 10**12, 1000)
    route = Route(values % 7)
    requests = route.send(0, "ask", values)

    inboxes = [make_inbox(requests, shard) for shard in (3, 6, 0, 1, 5, 2, 4)]
    responses = pa.concat_tables(
        inbox.answer("ask", -inbox.read("ask", 1)[0]) for inbox in inboxes
    )

    assert (route.match(Inbox(0, responses).read("ask", 1))[0] == -values).all()


def test_merged_sketches_never_underestimate_and_rarely_overestimate(spark):
    blocks = np.random.default_rng(2).integers(0, 40_000, (4, 10_000))
    true_counts = np.bincount(blocks.ravel())[blocks[0]]

    def estimate_counts(sketch):
        sketches = pa.concat_tables(
            sketch.sketch(block_id, mix_hash64(items))
            for block_id, items in enumerate(blocks)
        )
        merged = sketch.merge(spark.createDataFrame(sketches, MESSAGE_SCHEMA)).toArrow()
        return sketch.estimates(make_inbox(merged, 0), mix_hash64(blocks[0]))

    default_estimates = estimate_counts(CountMinSketch(3))
    undersized_estimates = estimate_counts(
        CountMinSketch(3, depth=2, counters_per_key=0.1)
    )

    assert (default_estimates >= true_counts).all() and (
        undersized_estimates >= true_counts
    ).all()
    assert (
        (default_estimates > true_counts).mean()
        < 0.01
        < 0.9
        < (undersized_estimates > true_counts).mean()
    )
