"""Splitting and hashing a batch of texts at once, and running such work over a column."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitloom.functions.arrays import (
    is_run_start,
    mix_hash64,
    lengths_to_offsets,
    outside_spans_mask,
    parent_indices,
    concat_ranges,
    sum_by_group,
)
from fitloom.functions.names import col_by_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: long, end: long>>"

LOWER_CASE = bytes(range(256)).lower()

_BATCH_BYTES = 2 * 2**20
_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# An odd multiplier, 2**64 over the golden ratio, and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Texts:
    """A batch of texts as one UTF-8 byte string, each between line ends, with nulls as empty texts."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ):
        pieces = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b"\n".join([b"", *pieces, b"\n" * 8]).translate(translation)
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1
        self.ends = self.starts + self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return (
            self.data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )

    def count_bytes(self, wanted: bytes) -> np.ndarray:
        """How many bytes of each text are among ``wanted``."""
        marks = self.data.translate(bytes(value in wanted for value in range(256)))
        found = np.flatnonzero(np.frombuffer(marks, bool))
        return np.searchsorted(found, self.ends) - np.searchsorted(found, self.starts)

    def hash_spans(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, which are read eight at a time."""
        octets = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = ends - starts
        salts = mix_hash64(
            np.arange(lengths.max(initial=0) // 8 + 1) + ((seed + 1) << 40)
        )
        hashes = mix_hash64(
            (octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salts[0]
        )
        hashes += lengths.view(np.uint64) * _HASH_BASE

        long = np.flatnonzero(lengths > 8)
        n_more = (lengths[long] - 1) // 8
        span = np.repeat(long, n_more)
        octet_no = concat_ranges(1, n_more)
        more = (
            octets[starts[span] + 8 * octet_no]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - 8 * octet_no, 8)]
        )
        np.add.at(hashes, span, mix_hash64(more ^ salts[octet_no]))
        return hashes

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Each text less the given spans of bytes, which are disjoint, in order and within one text each."""
        is_kept = outside_spans_mask(
            len(self.data), starts, ends
        ) & ~outside_spans_mask(len(self.data), self.starts, self.ends)
        offsets = lengths_to_offsets(
            self.lengths - sum_by_group(self.row_at(starts), ends - starts, len(self))
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.frombuffer(self.data, np.uint8)[is_kept]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


class Words:
    """The runs of bytes between ASCII white space, numbered through a whole batch of texts."""

    def __init__(self, texts: Texts):
        in_word = np.frombuffer(texts.data.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.texts = texts
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.offsets = np.append(
            np.searchsorted(self.starts, texts.starts), len(self.starts)
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def row_at(self, word_nos: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_nos, side="right") - 1

    def hashes(
        self, word_nos: np.ndarray | slice = slice(None), seed: int = 0
    ) -> np.ndarray:
        return self.texts.hash_spans(self.starts[word_nos], self.ends[word_nos], seed)

    def windows(
        self, width: int, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, first word and end of every run of ``width`` words within one text.

        With ``or_whole``, a text that has fewer words, but some, is one window.
        """
        n_windows = np.maximum(self.counts - width + 1, (self.counts > 0) & or_whole)
        firsts = concat_ranges(self.offsets[:-1], n_windows)
        return (
            parent_indices(n_windows),
            firsts,
            firsts + np.repeat(np.minimum(self.counts, width), n_windows),
        )

    def hash_windows(
        self, firsts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit hash of each window's sequence of words: a polynomial in their hashes, from prefix sums."""
        terms = self.hashes(seed=seed) * np.cumprod(
            np.full(len(self), _HASH_BASE, np.uint64)
        )
        prefixes = lengths_to_offsets(terms.view(np.int64)).view(np.uint64)
        inverses = np.cumprod(np.full(len(self), _HASH_BASE_INVERSE, np.uint64))
        return mix_hash64((prefixes[ends] - prefixes[firsts]) * inverses[firsts])


def lists_by_row(
    rows: np.ndarray, n_rows: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """One list per row, from values that are in the order of their rows."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def spans_by_row(
    rows: np.ndarray, origins: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """A column of type ``SPANS``, with each row's spans counted from its origin."""
    spans = pa.StructArray.from_arrays(
        [starts - origins[rows], ends - origins[rows]], ["start", "end"]
    )
    return lists_by_row(rows, len(origins), spans)


def temp_column_name() -> str:
    """A name for a working column that clashes with none of the caller's."""
    return f"work_{uuid.uuid4().hex}"


def with_text_metrics(
    docs: DataFrame,
    text_col: str,
    name: str,
    fields: str,
    measure: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the struct column ``name``, whose ``fields`` are what ``measure`` returns for a batch of texts.

    Only the texts travel to Python, and ``measure`` sees about two megabytes of them at a time.
    """
    struct = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(struct))

    def measure_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _split_into_batches(batch):
                yield pa.StructArray.from_arrays(measure(texts), fields=arrow_fields)

    # Unless marked so, the function would run a second time for every filter on its result.
    once = arrow_udf(measure_all, struct).asNondeterministic()
    return docs.withColumn(name, once(col_by_name(text_col).cast("string")))


def _split_into_batches(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // _BATCH_BYTES)
    )
    for first, n_rows in zip(firsts, np.diff(firsts, append=len(texts)), strict=True):
        yield texts.slice(first, n_rows)
