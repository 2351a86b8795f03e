"""Joins and aggregations that stay balanced when one key holds a large share of the rows.

Two session settings tune them: ``spark.fitloom.broadcastBytes``, the most that is ever broadcast, and
``spark.fitloom.rowsPerShard``, the most rows of one key that should meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.names import quoted
from fitloom.sources.scratch import materialize
from fitloom.sources.tables import create_small_table

BROADCAST_BYTES = "spark.fitloom.broadcastBytes"
ROWS_PER_SHARD = "spark.fitloom.rowsPerShard"

_DEFAULTS = {BROADCAST_BYTES: 32 * 2**20, ROWS_PER_SHARD: 1_000_000}
_MAX_BROADCAST_HOT_KEYS = 100_000
_SAMPLES_PER_SHARD = 200
_WORD_BYTES = 8


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a table of numbers, strings and arrays of numbers, and tell whether it may be broadcast."""
    sizes = [str(_WORD_BYTES * (len(table.columns) + 1))]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            sizes.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            sizes.append(
                f"{_WORD_BYTES} * coalesce(array_size({quoted(field.name)}) + 2, 0)"
            )
    n_bytes = table.selectExpr(f"coalesce(sum({' + '.join(sizes)}), 0)").first()[0]
    return n_bytes <= _get_int_setting(table.sparkSession, BROADCAST_BYTES)


def rows_per_shard(spark: SparkSession) -> int:
    return _get_int_setting(spark, ROWS_PER_SHARD)


class HotKeys:
    """The values of a table's integer key that hold too many rows for one task, and into how many shards each is cut.

    All are listed. Up to 100,000 are broadcast; a longer list is stored and joined, with Spark splitting the skew.
    """

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self.shard = f"{key}_shard"
        n_shards = ceil(count("*") / rows_per_shard(table.sparkSession)).cast("int")
        hot = (
            table.groupBy(key)
            .agg(n_shards.alias(self.shard))
            .filter(col(self.shard) > 1)
        )
        first = hot.take(_MAX_BROADCAST_HOT_KEYS + 1)
        self._listing = None
        if len(first) > _MAX_BROADCAST_HOT_KEYS:
            self._listing = materialize(hot)
        elif first:
            schema = f"{quoted(key)} bigint, {quoted(self.shard)} int"
            self._listing = broadcast(
                create_small_table(table.sparkSession, first, schema)
            )

    def scatter(self, table: DataFrame, row_key: str) -> DataFrame:
        """Deal each row to one shard of its key. The same row always gets the same shard, also on a retry."""
        return self._with_shard(
            table,
            lambda n_shards: pmod(xxhash64(row_key, self.key), n_shards).cast("int"),
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Copy each row to all shards of its key."""
        return self._with_shard(
            table, lambda n_shards: explode(sequence(lit(0), n_shards - 1))
        )

    def _with_shard(
        self, table: DataFrame, shard: Callable[[Column], Column]
    ) -> DataFrame:
        if self._listing is None:
            return table.withColumn(self.shard, lit(0))
        listed = table.join(self._listing, self.key, "left")
        return listed.withColumn(self.shard, shard(coalesce(self.shard, lit(1))))


def join_lookups(
    facts: DataFrame, row_key: str, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join a large table with lookups that have one row per key. ``lookups`` maps each key to its table.

    A lookup that is measured to be small is broadcast. Otherwise the rows of each hot key are dealt to
    shards by ``row_key``, and only those keys' lookup rows are copied. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``. All inputs are read more than once, so they should be stored tables.
    """
    joined = facts
    for key, lookup in lookups.items():
        if fits_broadcast(lookup):
            joined = joined.join(broadcast(lookup), key, how)
        else:
            hot = HotKeys(facts, key)
            joined = (
                hot.scatter(joined, row_key)
                .join(hot.replicate(lookup), [key, hot.shard], how)
                .drop(hot.shard)
            )
    return joined


def aggregate_in_shards(
    table: DataFrame, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation by mostly unique keys, giving each task about ``spark.fitloom.rowsPerShard`` rows.

    Left alone, Spark aggregates before it shuffles, which for such keys saves nothing and holds a whole input split
    in memory. So only hot keys are reduced first. A sample finds them and the table's size; it affects only which
    task reduces a key. The table is read more than once, so it should be a stored one.
    """
    key_hash = xxhash64(*map(quoted, keys))
    n_shards, hot = _sample_keys(table, key_hash)
    if n_shards <= 1:
        return reduce(table)

    n_parts = max(n_shards, table.sparkSession.sparkContext.defaultParallelism)
    reduced = reduce(
        table.filter(~key_hash.isin(hot)).repartition(n_parts, *map(quoted, keys))
    )
    return (
        reduced.unionByName(reduce(table.filter(key_hash.isin(hot))))
        if hot
        else reduced
    )


def join_aggregated(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The inner join of rows with an aggregation of ``others`` to one row per key, for mostly unique integer keys.

    Each table is shuffled once, and the task that reduces a key also joins it. The rows of hot keys stay where they
    are, and their few aggregates are broadcast. Both tables are read more than once, so they should be stored ones.
    """
    key_hash = xxhash64(*(col(quoted(key)).cast("bigint") for key in keys))
    n_shards, hot_hashes = zip(
        *(_sample_keys(table, key_hash) for table in (rows, others))
    )
    is_hot = key_hash.isin(sorted(set().union(*hot_hashes)))
    n_parts = max(*n_shards, rows.sparkSession.sparkContext.defaultParallelism)
    own, other = (
        table.filter(~is_hot).repartition(n_parts, *map(quoted, keys))
        for table in (rows, others)
    )
    joined = own.join(reduce(other), list(keys))
    if not any(hot_hashes):
        return joined
    return joined.unionByName(
        rows.filter(is_hot).join(broadcast(reduce(others.filter(is_hot))), list(keys))
    )


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: list[str],
    how: str = "inner",
    n_files: int | None = None,
) -> DataFrame:
    """Join rows with a summary that has one row per key.

    Spark splits the skewed partitions of a join only if both sides come straight from a shuffle, and an aggregate
    on the join's own keys does not. So the summary is stored first.
    """
    return rows.join(materialize(summary, n_files), keys, how)


def join_pools(
    requests: DataFrame, members: DataFrame, pool: str, member_key: str
) -> DataFrame:
    """Pair each request with the members of the pool it names, where a few pools hold all members.

    If the requests are measured to be few they are broadcast, and the members do not move. Otherwise every
    pool is dealt out over all shuffle partitions and the requests are copied to each part.
    """
    if fits_broadcast(requests):
        return members.join(broadcast(requests), pool)
    n_parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.withColumn(
        "pool_part", pmod(xxhash64(member_key), lit(n_parts)).cast("int")
    )
    copied = requests.withColumn(
        "pool_part", explode(sequence(lit(0), lit(n_parts - 1)))
    )
    # The optimizer does not see how much the copying adds, and might broadcast the copies.
    return dealt.join(copied.hint("merge"), [pool, "pool_part"]).drop("pool_part")


def _sample_keys(table: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """About how many shards a table fills, and the hashes of the keys that hold more than half of one."""
    shard = rows_per_shard(table.sparkSession)
    per_shard = min(shard, _SAMPLES_PER_SHARD)
    counts = (
        table.sample(per_shard / shard, DEFAULT_SEED)
        .groupBy(key_hash.alias("key_hash"))
        .count()
    )
    hot_hashes = collect_list(when(col("count") > per_shard / 2, col("key_hash")))
    n_sampled, hot = counts.agg(F.sum("count"), hot_hashes).first()
    return math.ceil((n_sampled or 0) / per_shard), hot


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
