"""Hash-partition a corpus into blocks of whole documents, with a deterministic row order across passes.

A document's block depends only on its id and text. A task retried after executor loss therefore sees exactly the
same block, and all passes in a query reuse a single shuffle of the texts. To avoid skew, a row with too many
duplicates for one block is counted, and its copies are spread across blocks with a deterministic salt.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from fitloom.functions.names import col_by_name
from fitloom.operators.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    shuffle_to_groups,
    map_cogroups,
    map_groups,
)
from fitloom.sources.scratch import materialize

BLOCK_BYTES = "spark.fitloom.blockBytes"

_MIN_BLOCK_BYTES = 3 * 2**20
_MAX_BLOCK_BYTES = 128 * 2**20
_TEXT_BYTES_PER_MESSAGE = 256
_BLOCKS_PER_SHARD = 2
_BUNDLES_PER_BLOCK = 4


def row_hash(id_col: str, text_col: str) -> Column:
    """Hash a document's id and text."""
    return xxhash64(
        col_by_name(id_col).cast("long"), col_by_name(text_col).cast("string")
    )


@dataclass(frozen=True)
class Block:
    """One block's rows, sorted by id with nulls last: ``doc_id``, ``text``, ``row_hash`` and any extra columns."""

    number: int
    rows: pa.Table

    @classmethod
    def of(cls, block_id: int, rows: pa.Table) -> "Block":
        return cls(
            block_id, rows.sort_by([(name, "ascending") for name in rows.column_names])
        )


class Blocks:
    """Documents partitioned into blocks of about ``block_bytes`` of text. A task needs roughly 30x that in memory.

    The default block size is 3 MB. Above 40 GB it grows with the square root of the corpus size, up to 128 MB,
    to avoid many tiny messages. Set ``spark.fitloom.blockBytes`` in the session config to override it.
    """

    def __init__(
        self, docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
    ):
        rows = docs.select(
            col_by_name(id_col).cast("long").alias("doc_id"),
            col_by_name(text_col).cast("string").alias("text"),
            row_hash(id_col, text_col).alias("row_hash"),
            *(column.alias(name) for name, column in extra_cols.items()),
        )
        key_bytes = F.sum(_row_bytes())
        duplicate_bytes = F.sum(_row_bytes()) - F.max(_row_bytes())
        key_sizes = rows.groupBy("row_hash").agg(
            key_bytes.alias("load"), duplicate_bytes.alias("repeats")
        )
        total_bytes, max_duplicate_bytes = (
            key_sizes.agg(F.sum("load"), F.max("repeats")).fillna(1).first()
        )
        default_bytes = min(
            max(math.isqrt(total_bytes * _TEXT_BYTES_PER_MESSAGE), _MIN_BLOCK_BYTES),
            _MAX_BLOCK_BYTES,
        )
        self.block_bytes = int(
            docs.sparkSession.conf.get(BLOCK_BYTES, str(default_bytes))
        )
        self.count = math.ceil(total_bytes / self.block_bytes)
        self.n_shards = math.ceil(self.count / _BLOCKS_PER_SHARD)
        self._rows = rows.withColumn("to", pmod("row_hash", lit(self.count)))
        if max_duplicate_bytes > self.block_bytes:
            self._rows = self._deal_out(
                key_sizes.filter(col("repeats") > self.block_bytes).select("row_hash")
            )

    def map(
        self, func: Callable[[Block], pa.Table], schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Apply ``func`` to each block."""
        return map_groups(
            self._rows,
            self.count,
            lambda block_id, rows: func(Block.of(block_id, rows)),
            schema,
        )

    def map_with(
        self, other: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the blocks with ``other`` on the ``to`` column and apply ``func`` to each block and its group."""
        return map_cogroups(
            self._rows,
            other,
            self.count,
            lambda block_id, rows, group: func(Block.of(block_id, rows), group),
            schema,
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[Block, Inbox], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to each block and the messages addressed to it."""
        return self.map_with(
            messages,
            lambda block, group: func(block, Inbox(block.number, group)),
            schema,
        )

    def _deal_out(self, hot_keys: DataFrame) -> DataFrame:
        """Return all rows, salting those whose hash is in ``hot_keys`` to spread them over consecutive blocks."""
        # Safe to broadcast: each hot key accounts for more than a block of text, so there are fewer keys than blocks.
        rows = self._rows
        hot_keys = broadcast(materialize(hot_keys, 1))
        hot_counts = materialize(
            rows.join(hot_keys, "row_hash", "semi").groupBy(*rows.columns).count()
        )
        n_copies = col("count")
        salt = col("bundle_no")
        n_salts = least(
            n_copies,
            ceil(n_copies * _row_bytes() * _BUNDLES_PER_BLOCK / self.block_bytes),
        )
        salted = hot_counts.withColumn(
            "bundle_no", explode(sequence(lit(0), n_salts - 1))
        )
        salted = shuffle_to_groups(
            salted.withColumn("to", (col("to") + salt) % self.count), self.count
        )
        copies = salted.withColumn(
            "copy_no", explode(sequence(salt, n_copies - 1, n_salts))
        )
        return (
            rows.join(hot_keys, "row_hash", "anti")
            .select(*rows.columns)
            .union(copies.select(*rows.columns))
        )


def _row_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)) + 8
