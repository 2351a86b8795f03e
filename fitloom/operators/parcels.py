"""Shuffle integer columns as compressed messages.

Some jobs exchange billions of small records, such as one per word of a corpus. With one row per record, the shuffle
would be several times larger than the input, so each task packs all its records for a shard into a single row.
Shards respond in request order, so responses need no keys. Spark routes the messages by grouping on ``to``.
"""

import struct
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.arrays import is_run_start, lengths_to_offsets

MESSAGE_SCHEMA = "to long, sender long, kind string, payload binary"

_GROUPS_PER_TASK = 4
_HEADER_FORMAT = "<qH"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "4m"

_batch_lock = threading.Lock()
_batch_limits: dict[SparkSession, list[str]] = {}


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, grouping bytes by significance and dropping all-zero high bytes."""
    widths, planes = _byte_planes(columns)
    return _compress(widths, planes)


def unpack(*payloads: bytes) -> np.ndarray:
    """Decompress and concatenate one or more payloads into an ``int64`` matrix with one row per packed column."""
    offsets = lengths_to_offsets(_read_payload_lengths(payloads))
    n_columns = struct.unpack_from(_HEADER_FORMAT, payloads[0])[1]
    header_size = struct.calcsize(_HEADER_FORMAT)
    values = np.zeros((n_columns, offsets[-1], 8), np.uint8)
    for payload, start, end in zip(payloads, offsets[:-1], offsets[1:], strict=True):
        widths = payload[header_size : header_size + n_columns]
        raw = pa.decompress(
            payload[header_size + n_columns :], sum(widths) * (end - start), "zstd"
        )
        planes = iter(np.frombuffer(raw, np.uint8).reshape(sum(widths), end - start))
        for column_idx, width in enumerate(widths):
            for byte_idx in range(width):
                values[column_idx, start:end, byte_idx] = next(planes)
    return values.view("<i8")[..., 0]


def make_self_message(number: int, kind: str, *columns: np.ndarray) -> pa.Table:
    """Build a message from group ``number`` to itself, to pass state to a later step."""
    return _parcels([number], number, kind, [pack(*columns)])


class Route:
    """Routes a task's records to their destinations and restores responses to the original record order."""

    def __init__(self, destinations: np.ndarray):
        sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
        self._order = np.argsort(sort_keys, kind="stable")
        self._firsts = np.flatnonzero(is_run_start(sort_keys[self._order]))
        self._destinations = destinations[self._order[self._firsts]]

    def send(self, sender: int, kind: str, *columns: np.ndarray) -> pa.Table:
        widths, planes = _byte_planes([column[self._order] for column in columns])
        payloads = [
            _compress(widths, chunk)
            for chunk in np.split(planes, self._firsts, axis=1)[1:]
        ]
        return _parcels(self._destinations, sender, kind, payloads)

    def match(self, responses: np.ndarray) -> np.ndarray:
        reordered = np.empty_like(responses)
        for column, response in zip(reordered, responses, strict=True):
            column[self._order] = response
        return reordered


class Inbox:
    """The messages received by one group, sorted by sender so that reads do not depend on arrival order."""

    def __init__(self, number: int, messages: pa.Table):
        self.number = number
        self._parcels = messages.sort_by("sender")

    def has(self, kind: str) -> bool:
        return len(self._of(kind)) > 0

    def read(self, kind: str, n_columns: int) -> np.ndarray:
        payloads = self._of(kind)["payload"].to_pylist()
        return unpack(*payloads) if payloads else np.zeros((n_columns, 0), np.int64)

    def answer(self, kind: str, *columns: np.ndarray) -> pa.Table:
        """Reply to the senders with messages of the same kind, holding one value per column for each record read."""
        requests = self._of(kind)
        widths, planes = _byte_planes(columns)
        chunks = np.split(
            planes,
            lengths_to_offsets(_read_payload_lengths(requests["payload"].to_pylist()))[
                :-1
            ],
            axis=1,
        )[1:]
        return _parcels(
            requests["sender"].to_numpy(),
            self.number,
            kind,
            [_compress(widths, chunk) for chunk in chunks],
        )

    def keep(self, kind: str, *columns: np.ndarray) -> pa.Table:
        """Build a message from this group to itself. See :func:`make_self_message`."""
        return make_self_message(self.number, kind, *columns)

    def _of(self, kind: str) -> pa.Table:
        return self._parcels.filter(pc.equal(self._parcels["kind"], kind))


def receive(
    messages_df: DataFrame,
    n_groups: int,
    handler: Callable[[Inbox], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Call ``handler`` once with the inbox of each group that has messages."""
    return map_groups(
        messages_df,
        n_groups,
        lambda group_id, messages: handler(Inbox(group_id, messages)),
        schema,
    )


def map_groups(
    df: DataFrame,
    n_groups: int,
    handler: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``handler`` with each value of ``to`` and its rows."""
    return (
        shuffle_to_groups(df, n_groups)
        .groupBy("to")
        .applyInArrow(lambda key, rows: handler(key[0].as_py(), rows), schema)
    )


def stream_groups(
    df: DataFrame, n_groups: int, handler: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Call ``handler`` for each value of ``to``, streaming its input and output as record batches."""

    # These type hints make Spark use the iterator API, which avoids loading a whole group into memory.
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from handler(batches)

    return (
        shuffle_to_groups(df, n_groups)
        .groupBy("to")
        .applyInArrow(process_batches, schema)
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    n_groups: int,
    handler: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``handler`` with each value of ``to`` and its rows from each DataFrame."""
    cogrouped = (
        shuffle_to_groups(left_df, n_groups)
        .groupBy("to")
        .cogroup(shuffle_to_groups(right_df, n_groups).groupBy("to"))
    )
    return cogrouped.applyInArrow(
        lambda key, left, right: handler(key[0].as_py(), left, right), schema
    )


def shuffle_to_groups(df: DataFrame, n_groups: int) -> DataFrame:
    """Repartition rows by destination group. All steps of a query that read the result reuse this shuffle.

    Compressed size understates the work, so the partition count is based on the group count and is not coalesced.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, n_groups // _GROUPS_PER_TASK), "to")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size. With concurrent contexts, the last to exit restores the setting."""
    with _batch_lock:
        _batch_limits.setdefault(spark, []).append(spark.conf.get(_BATCH_BYTES))
        spark.conf.set(_BATCH_BYTES, _SMALL_BATCH)
    try:
        yield
    finally:
        with _batch_lock:
            spark.conf.set(_BATCH_BYTES, _batch_limits[spark].pop())
            if not _batch_limits[spark]:
                del _batch_limits[spark]


def _byte_planes(columns: Sequence[np.ndarray]) -> tuple[bytes, np.ndarray]:
    widths, planes = [], []
    for column in columns:
        values = column.astype("<u8")
        widths.append(max(1, (int(values.max(initial=0)).bit_length() + 7) // 8))
        planes += [
            values.view(np.uint8)[byte_idx::8].copy() for byte_idx in range(widths[-1])
        ]
    return bytes(widths), np.stack(planes)


def _compress(widths: bytes, planes: np.ndarray) -> bytes:
    header = struct.pack(_HEADER_FORMAT, planes.shape[1], len(widths))
    return header + widths + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _read_payload_lengths(payloads: Sequence[bytes]) -> np.ndarray:
    return np.array(
        [struct.unpack_from(_HEADER_FORMAT, payload)[0] for payload in payloads],
        np.int64,
    )


def _parcels(
    destinations: Sequence[int], sender: int, kind: str, payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "to": pa.array(destinations, pa.int64()),
            "sender": pa.array([sender] * len(payloads), pa.int64()),
            "kind": pa.array([kind] * len(payloads), pa.string()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
