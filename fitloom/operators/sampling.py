"""Deterministic sampling and splitting. Assignments are computed from the row key, so no shuffle or cache is needed."""

from collections.abc import Hashable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from fitloom.functions.draws import DEFAULT_SEED, uniform
from fitloom.functions.names import col_by_name


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement."""
    return df.filter(in_sample(key, fraction, seed))


def in_sample(key: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate for the rows that :func:`sample_fraction` selects."""
    _validate_fraction(fraction)
    return uniform(key, "sample", seed) < fraction


def split_name(
    key: str, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row exactly one split name, with probability proportional to the split's weight."""
    if min(weights.values(), default=0) < 0 or sum(weights.values()) <= 0:
        raise ValueError(
            f"Split weights must be non-negative and not all zero: {dict(weights)}"
        )
    draw = uniform(key, "split", seed) * sum(weights.values())
    *leading_splits, last_split = weights
    cases = (
        when(draw < bound, name)
        for name, bound in zip(leading_splits, accumulate(weights.values()))
    )
    return coalesce(*cases, lit(last_split))


def is_held_out(key: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that selects ``fraction`` of the rows as a holdout set, independent of :func:`split_name`."""
    _validate_fraction(fraction)
    return uniform(key, "holdout", seed) < fraction


def bucket_no(key: str, n_buckets: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a uniformly distributed bucket number from 1 to ``n_buckets``."""
    return (uniform(key, "bucket", seed) * n_buckets).cast("int") + 1


def compute_balancing_fractions(
    class_counts: Mapping[Hashable, int],
) -> dict[Hashable, float]:
    """Return the fractions that downsample every class to about the size of the smallest."""
    return {
        label: min(class_counts.values()) / count
        for label, count in class_counts.items()
    }


def class_fraction(label: str, fractions: Mapping[Hashable, float]) -> Column:
    """Return the sampling fraction for each row's class, or 0 if the class is not in ``fractions``."""
    for fraction in fractions.values():
        _validate_fraction(fraction)
    cases = (
        when(col_by_name(label) == value, float(fraction))
        for value, fraction in fractions.items()
    )
    return coalesce(*cases, lit(0.0))


def in_stratified_sample(
    key: str, label: str, fractions: Mapping[Hashable, float], seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects a stratified sample using per-class ``fractions``."""
    return uniform(key, "stratum", seed) < class_fraction(label, fractions)


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}")
