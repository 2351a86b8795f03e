"""Quality rules whose thresholds adapt to each language and source."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    flatten,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.arrays import merge_spans, segment_sums, sum_by_group
from fitloom.functions.names import col_by_name
from fitloom.llm.quantiles import QuantileSketch
from fitloom.llm.text import Texts, Words, temp_column_name, with_text_metrics
from fitloom.operators.skew import join_lookups
from fitloom.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio ``count / per``. Flags high values, and also low values if ``two_sided``.

    ``least_spread`` is a lower bound on the interquartile range (IQR). Without it, a group in which most documents
    have no symbols would reject every document that has one.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed and adaptive rules. ``fence`` is the IQR multiplier for the Tukey fences."""

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    fence: float = 3.0
    min_group_size: int = 100
    rules: tuple[Rule, ...] = (
        Rule("word_length", "word_chars", "n_words", 0.75, two_sided=True),
        Rule("symbols", "n_symbols", "n_words", 0.04),
        Rule("capitals", "n_capitals", "word_chars", 0.1),
        Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.2),
        Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
    )


def evaluate_quality(
    docs: DataFrame,
    settings: QualityRules = QualityRules(),
    *,
    groups: Sequence[str] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Compute quality metrics for each document and check them against thresholds fitted to its group.

    Each rule's quartiles come from a per-group sketch of all documents that pass the fixed rules. A group with
    fewer than ``min_group_size`` such documents falls back to the merged sketches of its parent group: first its
    language, then the whole corpus. Unlike percentile cutoffs, Tukey fences reject nothing in a group without
    outliers. The text is scanned twice and is shuffled only if the thresholds turn out too large to broadcast.
    Skewed groups are then split, and ``id_col``, if present, also spreads identical texts across partitions.
    If ``keep_text`` is false, the text is dropped and its counts are materialized, so it is scanned only once.

    Adds ``COUNT_COLUMNS``, ``base_failed`` (too few words, or too many in repeated windows), ``failed_rules`` and
    ``kept``. Existing columns with the same names are overwritten; all others are preserved.

    Null or blank texts have no words and fail the fixed rules. Long texts are not truncated. A null language or
    source is a regular grouping value. A ratio equal to a threshold passes. Duplicate rows are each counted and
    get identical results. Empty input returns no rows.
    """
    counts_col, group_col, bounds_col, salt_col = (temp_column_name() for _ in range(4))
    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    metrics_df = with_text_metrics(
        docs,
        text_col,
        counts_col,
        counts_schema,
        partial(_compute_text_counts, settings.repeat_window),
    )
    if not keep_text:
        metrics_df = materialize(metrics_df.drop(col_by_name(text_col)))
    counts = col(counts_col)
    keys = [_group_key(groups[:depth]) for depth in range(len(groups) + 1)]
    thresholds_df = _fit_thresholds(
        metrics_df.filter(~_fails_fixed_rules(counts, settings)), counts, keys, settings
    )

    lookup_df = materialize(thresholds_df.toDF(group_col, bounds_col))
    row_id = col_by_name(id_col) if id_col in docs.columns else lit(0)
    keyed_df = metrics_df.withColumns(
        {group_col: keys[-1], salt_col: xxhash64(counts, row_id)}
    )
    rule_failures = []
    for rule_idx, rule in enumerate(settings.rules):
        ratio = _ratio(counts, rule)
        low = col(bounds_col)[2 * rule_idx]
        high = col(bounds_col)[2 * rule_idx + 1]
        rule_failures.append(
            when((ratio > high) | (lit(rule.two_sided) & (ratio < low)), rule.name)
        )
    failed_rules = array_compact(array(*rule_failures).cast("array<string>"))
    output_columns = {
        **{name: counts[name] for name in COUNT_COLUMNS},
        "base_failed": _fails_fixed_rules(counts, settings),
        "failed_rules": failed_rules,
        "kept": ~_fails_fixed_rules(counts, settings) & (size(failed_rules) == 0),
    }
    return (
        join_lookups(keyed_df, salt_col, {group_col: lookup_df}, "left")
        .withColumns(output_columns)
        .drop(counts_col, group_col, bounds_col, salt_col)
    )


def _fit_thresholds(
    valid_df: DataFrame, counts: Column, keys: list[Column], settings: QualityRules
) -> DataFrame:
    """Return each finest-grained group's key and a flat array of lower and upper bounds, in rule order."""
    sketch = QuantileSketch()
    levels = [f"level_{depth}" for depth in range(len(keys))]
    ratios = array(*(_ratio(counts, rule) for rule in settings.rules)).cast(
        "array<double>"
    )
    ratios_df = valid_df.select(
        *map(Column.alias, keys, levels), posexplode(ratios).alias("rule_no", "ratio")
    )
    sketches = materialize(sketch.build(ratios_df, [*levels, "rule_no"], col("ratio")))

    def with_quartiles(df: DataFrame, level: str) -> DataFrame:
        join_keys = [level, "rule_no"]
        quartiles_df = sketch.quantiles(
            sketch.merge(sketches, join_keys), join_keys, {"lower": 0.25, "upper": 0.75}
        )
        use_level = (col("n_values") >= settings.min_group_size) | isnull("quartiles")
        quartiles = when(use_level, struct("lower", "upper")).otherwise(
            col("quartiles")
        )
        return df.join(quartiles_df, join_keys).select(
            *levels, "rule_no", quartiles.alias("quartiles")
        )

    initial_df = (
        sketches.select(*levels, "rule_no")
        .distinct()
        .withColumn("quartiles", lit(None))
    )
    lower = col("quartiles.lower")
    upper = col("quartiles.upper")
    min_iqrs = lit([rule.least_spread for rule in settings.rules]).cast("array<double>")
    margin = settings.fence * greatest(upper - lower, min_iqrs[col("rule_no")])
    rule_bounds = sort_array(
        collect_list(
            struct("rule_no", array(lower - margin, upper + margin).alias("pair"))
        )
    )
    return (
        reduce(with_quartiles, levels, initial_df)
        .groupBy(levels[-1])
        .agg(flatten(rule_bounds["pair"]))
    )


def _group_key(names: Sequence[str]) -> Column:
    return xxhash64(
        lit(0),
        *(
            part
            for name in names
            for part in (col_by_name(name).isNull(), col_by_name(name))
        ),
    )


def _ratio(counts: Column, rule: Rule) -> Column:
    return try_divide(counts[rule.count], counts[rule.per])


def _fails_fixed_rules(counts: Column, settings: QualityRules) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > settings.max_repeat_percent * counts["n_words"]
    )
    return (counts["n_words"] < settings.min_words) | is_repetitive


def _compute_text_counts(repeat_window: int, batch: pa.Array) -> list[np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for a batch of texts.

    Blank lines are ignored. A word counts as repeated if it is in a window that occurs more than once in the text.
    """
    texts = Texts(batch)
    words = Words(texts)
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cut(texts.starts, texts.ends)
    ]
    return [
        words.counts,
        segment_sums(words.ends - words.starts, words.offsets)
        - texts.count_bytes(_CONTINUATION_BYTES),
        texts.count_bytes(_SYMBOLS),
        texts.count_bytes(string.ascii_uppercase.encode()),
        np.array([len(lines) for lines in lines_by_doc]),
        np.array([len(lines) - len(set(lines)) for lines in lines_by_doc]),
        _count_repeated_words(words, repeat_window),
    ]


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    rows, window_starts, ends = words.windows(width)
    keys = words.hash_windows(window_starts, ends) + rows.view(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.concatenate([order[duplicate_idx], order[duplicate_idx + 1]])
    # Pack the row index into the upper bits so that spans from adjacent texts are not merged.
    starts, ends = merge_spans(
        rows[repeated] << 32 | window_starts[repeated],
        rows[repeated] << 32 | ends[repeated],
    )
    return sum_by_group(starts >> 32, ends - starts, len(words.counts))
