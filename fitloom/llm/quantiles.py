"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson et al., 2019), as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically. Sketches merge by adding counts, so the result
does not depend on partitioning or merge order, and each task shuffles at most one row per bucket.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, greatest, lit, log, when

_MIN_VALUE = 1e-9


@dataclass(frozen=True)
class QuantileSketch:
    """Quantiles of non-negative values to within the factor ``accuracy``. Values below 1e-9 count as that."""

    accuracy: float = 0.01

    def build(self, df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
        """Build one sketch per key, as rows of the key columns, ``bucket`` and ``count``."""
        bucket = ceil(log(greatest(value, lit(_MIN_VALUE))) / self._log_growth)
        return df.groupBy(*keys, bucket.alias("bucket")).count()

    def merge(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge sketches with the same ``keys`` by summing their bucket counts."""
        return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))

    def quantiles(
        self,
        sketches: DataFrame,
        keys: Sequence[str],
        probabilities: Mapping[str, float],
    ) -> DataFrame:
        """Return ``n_values`` and one column per requested quantile for each key.

        Window partitions stay small because a sketch has at most a few thousand buckets.
        """
        window = Window.partitionBy(*keys)
        ranked_df = sketches.withColumn(
            "rank",
            F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
        )
        bucket_value = (1 - self.accuracy) * exp(col("bucket") * self._log_growth)
        estimates = (
            F.min(when(col("rank") >= p, bucket_value)).alias(name)
            for name, p in probabilities.items()
        )
        return ranked_df.groupBy(*keys).agg(
            F.sum("count").alias("n_values"), *estimates
        )

    @property
    def _log_growth(self) -> float:
        return math.log((1 + self.accuracy) / (1 - self.accuracy))
