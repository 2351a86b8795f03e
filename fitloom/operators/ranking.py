"""Ranking metrics that evaluate recommendations against the profiles each user liked."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    log2,
    when,
)

from fitloom.operators.ratings import PAIR_COLUMNS


def ranking_metrics(
    recommendations_df: DataFrame, likes_df: DataFrame, k: int
) -> DataFrame:
    """Return recommendation, like and hit counts, plus precision, recall and NDCG, for each user with any likes.

    Both inputs must be unique on ``user_id`` and ``profile_id``, and ``recommendations_df`` needs a ``rank_no`` from
    1 to ``k``. They are joined on both keys before aggregating, so a user with many likes does not cause skew.
    """
    is_hit = isnotnull("rank_no") & isnotnull("is_liked")
    counts_df = (
        recommendations_df.join(
            likes_df.select(*PAIR_COLUMNS, lit(True).alias("is_liked")),
            list(PAIR_COLUMNS),
            "full",
        )
        .groupBy("user_id")
        .agg(
            count("rank_no").alias("n_listed"),
            count("is_liked").alias("n_liked"),
            count_if(is_hit).alias("n_hits"),
            F.sum(when(is_hit, 1 / log2(col("rank_no") + 1)).otherwise(0.0)).alias(
                "gain"
            ),
        )
    )
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    metrics = {
        f"precision_at_{k}": col("n_hits") / k,
        f"recall_at_{k}": col("n_hits") / col("n_liked"),
        f"ndcg_at_{k}": col("gain") / ideal_dcg[least("n_liked", lit(k)) - 1],
    }
    return counts_df.filter("n_liked > 0").withColumns(metrics).drop("gain")
