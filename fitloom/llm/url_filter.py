"""URL filtering with explicit allow/block rules, falling back to learned host reputation."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.names import col_by_name
from fitloom.llm.text import temp_column_name
from fitloom.operators.skew import join_lookups, join_summary
from fitloom.sources.scratch import materialize

# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)

_LEVELS = ("host", "domain", "suffix", "web")
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.5
_UNKNOWN_CORRELATION = 0.1


@dataclass(frozen=True)
class ReputationSettings:
    """Settings for blocking hosts whose bad-page rate exceeds ``max_bad_rate`` with probability ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    long_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str] | None = None,
    settings: ReputationSettings = ReputationSettings(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page as allowed or blocked. ``is_bad`` holds the label, or null for unlabelled pages.

    ``rules`` maps a host and path, such as ``example.org/es/``, to ``allow`` or ``block``. A rule matches by path
    prefix on its host and all subdomains, and the longest matching rule takes precedence. If no rule matches, the
    host's reputation is used: a beta posterior over its bad-page rate. The host's prior comes from the other hosts
    in its registered domain, and the domain's prior from the other domains under the same suffix. The dispersion
    at each level is estimated from the labels. Hosts without labels fall back to their prior.

    Adds ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` (the posterior mean) and ``bad_rate_bound`` (its
    lower bound). These overwrite existing columns with the same names; all other columns are preserved. Only
    per-host counts are shuffled, unless the host table turns out to be too large to broadcast. In that case hot
    hosts are salted, and ``id_col``, if present, also spreads out pages with identical or null URLs.

    URLs that are null or lack ``://`` get an empty host and path, and long URLs are not truncated. If there are no
    labels, the bad rate is 0. A bound equal to the threshold is allowed, and ``block`` wins ties between rules of
    equal length. Duplicate rows are counted separately. Empty input returns no rows.
    """
    rules = rules or {}
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule must say allow or block")
    temp_cols = host, path, join_key, salt, rate, bound = [
        temp_column_name() for _ in range(6)
    ]
    url = coalesce(col_by_name(url_col).cast("string"), lit(""))
    authority = regexp_extract(url, "://([^/?#]*)", 1)
    lowercase_authority = translate(
        authority, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    parsed = pages.withColumns(
        {host: lowercase_authority, path: regexp_extract(url, "://[^/?#]*([^?#]*)", 1)}
    )
    row_id = col_by_name(id_col) if id_col in pages.columns else lit(0)
    parsed = parsed.withColumns(
        {join_key: xxhash64(_normalize_host(col(host))), salt: xxhash64(url, row_id)}
    )

    host_counts = parsed.groupBy(_normalize_host(col(host)).alias("name")).agg(
        count(is_bad).cast("double").alias("n"),
        count_if(is_bad).cast("double").alias("n_bad"),
    )
    posteriors = _compute_posteriors(
        materialize(_with_levels(host_counts, settings.long_suffixes))
    )
    lower_bound = beta_quantile(col("alpha"), col("beta"), 1 - settings.confidence)
    reputations = posteriors.select("host", expr("alpha / (alpha + beta)"), lower_bound)
    lookup = materialize(reputations.toDF(join_key, rate, bound))

    matched_rule = _first_matching_rule(rules, col(host), col(path))
    reputation_verdict = when(col(bound) > settings.max_bad_rate, "block").otherwise(
        "allow"
    )
    output_cols = {
        "host": col(host),
        "path": col(path),
        "rule": matched_rule["rule"],
        "verdict": coalesce(matched_rule["verdict"], reputation_verdict),
        "bad_rate": col(rate),
        "bad_rate_bound": col(bound),
    }
    return (
        join_lookups(parsed, salt, {join_key: lookup})
        .withColumns(output_cols)
        .drop(*temp_cols)
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Estimate a beta quantile with Paulson's approximation, which treats cube roots of gamma variables as normal.

    If a shape parameter is too small for a solution to exist, return the corresponding endpoint of [0, 1].
    """
    z = NormalDist().inv_cdf(probability)
    var_a, var_b = (1 / (9 * greatest(shape, lit(0.12))) for shape in (alpha, beta))
    mean_a, mean_b = 1 - var_a, 1 - var_b
    root = sqrt(
        greatest(mean_a**2 * var_b + mean_b**2 * var_a - z**2 * var_a * var_b, lit(0.0))
    )
    if z < 0:
        numerator = greatest(mean_a**2 - z**2 * var_a, lit(0.0))
        denominator = mean_a * mean_b - z * root
    else:
        numerator = mean_a * mean_b + z * root
        denominator = greatest(mean_b**2 - z**2 * var_b, lit(0.0))
    odds_for = alpha * numerator**3
    odds_against = beta * denominator**3
    return coalesce(try_divide(odds_for, odds_for + odds_against), lit(float(z >= 0)))


def _first_matching_rule(
    rules: Mapping[str, str], host: Column, path: Column
) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        rule_host, slash, rule_path = rule.partition("/")
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(slash + rule_path)
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalize_host(host: Column) -> Column:
    """Strip credentials, port and trailing dot so that variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _with_levels(
    host_counts: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Key each host's counts by all ``_LEVELS``. Each IP address is its own domain, under one shared suffix."""
    hostname, n_labels = col("name"), lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        n_labels = when(
            substring_index(hostname, ".", -length).isin(*multi_label_suffixes), length
        ).otherwise(n_labels)
    is_ip_address = hostname.rlike(r"^([0-9.]++\z|\[)")
    suffix, domain = (
        expr(f"substring_index(name, '.', -n_labels - {extra_labels})")
        for extra_labels in (0, 1)
    )
    return host_counts.withColumn("n_labels", n_labels).select(
        xxhash64(hostname).alias("host"),
        xxhash64(when(is_ip_address, hostname).otherwise(domain)).alias("domain"),
        xxhash64(when(~is_ip_address, suffix)).alias("suffix"),
        lit(0).alias("web"),
        "n",
        "n_bad",
    )


def _compute_posteriors(label_counts: DataFrame, depth: int = 0) -> DataFrame:
    """Compute ``alpha`` and ``beta`` for each member of a level from its ``n_bad``, ``n`` and parent's posterior.

    The upward pass aggregates effective sample sizes, so one large host cannot dominate its domain. The downward
    pass subtracts each member's own contribution from its parent (leave-one-out) to avoid double counting pages.
    """
    if depth == len(_LEVELS) - 1:
        rate = coalesce(try_divide("n_bad", "n"), lit(0.0))
        return label_counts.withColumns(
            {
                "alpha": col("n_bad") + 2 * rate,
                "beta": expr("n - n_bad") + 2 * (1 - rate),
            }
        )

    parent_cols = list(_LEVELS[depth + 1 :])
    correlation = _estimate_correlation(label_counts, parent_cols)
    weight = 1 / (1 + correlation * greatest(col("n") - 1, lit(0.0)))
    pooled = label_counts.groupBy(*parent_cols).agg(
        *(F.sum(col(name) * weight).alias(name) for name in ("n", "n_bad"))
    )
    parent_posteriors = _compute_posteriors(materialize(pooled), depth + 1).select(
        *parent_cols, "alpha", "beta"
    )

    other_bad = greatest(col("alpha") - col("n_bad") * weight, lit(0.0))
    other_total = other_bad + greatest(
        col("beta") - expr("n - n_bad") * weight, lit(0.0)
    )
    # The prior variance is the between-member variance plus the uncertainty in the parent's rate.
    strength = 1 / (correlation + (1 - correlation) / (other_total + 1)) - 1
    mean = other_bad / other_total
    shape_params = {
        "alpha": strength * mean + col("n_bad"),
        "beta": strength * (1 - mean) + expr("n - n_bad"),
    }
    return join_summary(label_counts, parent_posteriors, parent_cols).withColumns(
        shape_params
    )


def _estimate_correlation(label_counts: DataFrame, parent_cols: list[str]) -> float:
    """Estimate the beta-binomial intraclass correlation, 1 / (prior strength + 1), by the method of moments.

    Pearson's chi-squared statistic for members against their parent's rate exceeds its degrees of freedom by an
    amount proportional to this correlation.
    """
    labelled = label_counts.filter("n > 0").groupBy(*parent_cols)
    group_stats = labelled.agg(
        expr("count(*) - 1 AS freedom"),
        expr("sum(n_bad) / sum(n) AS rate"),
        expr("sum(n_bad * n_bad / n) - sum(n_bad) * sum(n_bad) / sum(n) AS scatter"),
        expr("sum(n) - sum(n * n) / sum(n) AS leverage"),
    )
    mixed_groups = group_stats.filter("freedom > 0 AND rate > 1e-9 AND rate < 1 - 1e-9")
    excess, scale = mixed_groups.selectExpr(
        "sum(scatter / rate / (1 - rate) - freedom)", "sum(leverage - freedom)"
    ).first()
    if scale is None or scale < 1:
        return _UNKNOWN_CORRELATION
    return min(max(excess / scale, _LEAST_CORRELATION), _MOST_CORRELATION)
