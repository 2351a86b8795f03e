"""A count-min sketch that scales with the corpus because it is sharded and never broadcast.

Each block builds a sparse local sketch: the 32-bit keys of its items in each shard, with their counts.
Each shard merges these into its counter rows and replies to every block with the estimates for that block's
keys. Hash collisions can only increase a counter, so an estimate is never below the true count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.arrays import mix_hash64, hash_to_partition
from fitloom.operators.parcels import Inbox, Route, receive

_MESSAGE_KIND = "counts"
_KEY_MASK = 2**32 - 1


@dataclass(frozen=True)
class CountMinSketch:
    """Sharded sketch with ``depth`` rows of ``counters_per_key`` counters per key.

    With the defaults, 0.3% of unique items are falsely reported as duplicates.
    """

    n_shards: int
    depth: int = 4
    counters_per_key: float = 4.0

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build one block's local sketch and return it as messages to the shards."""
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        return Route(cells >> 32).send(
            block_id, _MESSAGE_KIND, cells & _KEY_MASK, counts
        )

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Merge the local sketches and send each block the count estimates for its items."""
        return receive(sketches, self.n_shards, self._merge_shard)

    def estimates(self, inbox: Inbox, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the global count of each item that the block sketched, capped at 2**24."""
        _, cell_idx = np.unique(self._cells(hashes), return_inverse=True)
        return inbox.read(_MESSAGE_KIND, 1)[0][cell_idx]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hash_to_partition(hashes, self.n_shards) << 32
            | hashes.view(np.int64) & _KEY_MASK
        )

    def _merge_shard(self, inbox: Inbox) -> pa.Table:
        keys, counts = inbox.read(_MESSAGE_KIND, 2)
        width = max(1, int(len(keys) * self.counters_per_key))
        # Floating-point counters saturate, whereas integers would wrap around on overflow.
        counts = counts.astype(np.float32)
        estimates = np.full(len(keys), 2**24, np.float32)
        for row_idx in range(self.depth):
            buckets = hash_to_partition(mix_hash64(keys + ((row_idx + 1) << 32)), width)
            counters = np.zeros(width, np.float32)
            np.add.at(counters, buckets, counts)
            np.minimum(estimates, counters[buckets], out=estimates)
        return inbox.answer(_MESSAGE_KIND, estimates)
