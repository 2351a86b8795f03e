"""Mixing sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.draws import DEFAULT_SEED, uniform
from fitloom.functions.names import col_by_name
from fitloom.llm.text import WORD_PATTERN, temp_column_name
from fitloom.operators.ordering import running_totals
from fitloom.operators.skew import join_lookups
from fitloom.sources.scratch import materialize, scratch_scope
from fitloom.sources.tables import create_small_table

Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        lookup = create_small_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(lookup, sources.source.eqNullSafe(lookup.name), "left")
            .drop("name")
            .fillna(default, "weight")
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_sort_keys = sources.withColumns(
            {"is_null": isnull("source"), "no": lit(1), "everything": lit(0)}
        )
        numbered = running_totals(
            with_sort_keys, ["is_null", "source"], ["no"], ["everything"]
        )
        weight = lit([float(weight) for weight in weights])[
            (col("running_no") - 1) % len(weights)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def word_count(text_col: str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(col_by_name(text_col).cast("string"), lit(WORD_PATTERN))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = DEFAULT_SEED,
    n_trials: int = 64,
    size_col: str | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``budget`` times the corpus size.

    Document size is read from ``size_col`` and defaults to the word count. The budget is allocated to sources by
    weight, capped at ``max_repeats`` times each source's size, with any excess redistributed by weight. A source's
    sampling rate is its target divided by its size. Each document gets floor(rate) copies, plus one if a hash of
    its ID and size falls below the fractional part of the rate, so reruns and task retries are deterministic.
    Only per-source aggregates are shuffled, unless there turn out to be too many sources to broadcast.

    This sampling can miss a small source's target by a third, so each source tries ``n_trials`` hash seeds and
    uses the one with the lowest error, the first in case of a tie. This biases a document's sampling probability
    only if that document accounts for much of its source's variance. With one trial, all draws are independent.

    Adds ``size``, ``source_size``, ``target`` (per source) and ``n_copies``, overwriting columns with the same
    names. All other columns are preserved.

    A null text or size counts as 0, and long text is not truncated. Null is treated as a regular source. A source
    with zero size or weight has target 0 and no copies. Duplicate rows are counted separately and get the same
    number of copies, as do equal-sized rows with null IDs. Empty input returns no rows.
    """
    if budget < 0 or max_repeats <= 0 or n_trials < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats and n_trials must be positive"
        )
    temp_cols = size, key, sample_hash, source_size, target, rate, trial = [
        temp_column_name() for _ in range(7)
    ]
    source = col_by_name(source_col).cast("string")
    doc_size = col_by_name(size_col) if size_col else word_count(text_col)
    with_size = docs.withColumn(size, coalesce(doc_size.cast("long"), lit(0)))
    with_size = with_size.withColumns(
        {
            key: xxhash64(source.isNull(), source),
            sample_hash: xxhash64(col_by_name(id_col), size),
        }
    )

    with scratch_scope(docs.sparkSession) as persist_result:
        sizes = materialize(
            with_size.select(source, key, sample_hash, size).toDF(
                "source", "key", "draw", "size"
            )
        )
        sources = materialize(
            sizes.groupBy("source", "key").agg(F.sum("size").alias("size"))
        )
        targets = _allocate_budget(materialize(weighting(sources)), budget, max_repeats)
        ratio = coalesce(try_divide("target", "size"), lit(0.0))
        rates = targets.select(
            "key", "size", "target", least(ratio, lit(float(max_repeats))).alias("rate")
        )
        with_best_trial = rates.join(
            _select_best_trials(sizes, rates, seed, n_trials), "key"
        )
        lookup = persist_result(
            with_best_trial.toDF(key, source_size, target, rate, trial)
        )

    joined = join_lookups(with_size, sample_hash, {key: lookup}).withColumn(
        sample_hash, xxhash64(sample_hash, trial)
    )
    n_copies = floor(rate) + _sample_extra_copy(sample_hash, rate, seed)
    output_cols = {
        "size": col(size),
        "source_size": col(source_size),
        "target": col(target),
        "n_copies": n_copies,
    }
    return joined.withColumns(output_cols).drop(*temp_cols)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``n_copies`` times, adding a zero-based ``copy_no``."""
    selected = mix_plan.filter("n_copies > 0")
    return selected.withColumn(
        "copy_no", explode(sequence(lit(0), col("n_copies") - 1))
    )


def _sample_extra_copy(hash_col: str, rate_col: str, seed: int) -> Column:
    """Return 1 with probability equal to the fractional part of the rate, and 0 otherwise."""
    return (uniform(hash_col, "mix", seed) < col(rate_col) - floor(rate_col)).cast(
        "long"
    )


def _select_best_trials(
    sizes: DataFrame, rates: DataFrame, seed: int, n_trials: int
) -> DataFrame:
    """For each source ``key``, select the ``trial`` whose extra copies are closest to their expected total size."""
    trials = (
        join_lookups(sizes.drop("source"), "draw", {"key": rates.select("key", "rate")})
        .withColumn("trial", explode(sequence(lit(0), lit(n_trials - 1))))
        .withColumn("draw", xxhash64("draw", "trial"))
    )
    extra_size = F.sum(col("size") * _sample_extra_copy("draw", "rate", seed))
    abs_error = F.abs(extra_size - F.sum("size") * F.max(col("rate") - floor("rate")))
    trial_errors = trials.groupBy("key", "trial").agg(abs_error.alias("miss"))
    return trial_errors.groupBy("key").agg(
        F.min(struct("miss", "trial"))["trial"].alias("trial")
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by water-filling: raise the size per unit weight until no more sources hit their cap."""
    max_size = col("size") * float(max_repeats)
    weight = col("weight")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= max_size)
        sums = (
            F.sum("size"),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_size, weight * size_per_weight)
            )
        size_per_weight = max(
            size_per_weight,
            (budget * total_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("There must be weights, and none may be negative")
