"""Tests for URL filtering rules and host reputation scoring. All URLs and labels are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from fitloom.llm import url_filter
from fitloom.llm.jobs import URL_RULES, url_verdicts
from fitloom.llm.url_filter import beta_quantile, classify_urls
from fitloom.sources.tables import create_small_table
from tests.llm.corpus import assert_rows_equal, make_dataframe, read_rows
from tests.support import write_tables

PAGE_SCHEMA = "url string, bad boolean"


def make_pages(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [
        (f"http://{host}/", is_bad)
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/en/12?x=/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/EN/1#top", "example.org", "/EN/1", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("://com/de/x://y/", "com", "/de/x://y/", "com/de/", "block"),
        ("ftp://u@É.com:80/de/\n", "u@É.com:80", "/de/\n", None, "allow"),
        (
            "http://a.com/fr/" + "x" * 10**6,
            "a.com",
            "/fr/" + "x" * 10**6,
            "com/fr/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")],
    ]

    result = classify_urls(
        make_dataframe(spark, [(case[0], None) for case in cases], PAGE_SCHEMA),
        col("bad"),
        URL_RULES,
    )

    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), cases)
    assert result.select("bad_rate", "n", "`a.b`").distinct().collect() == [
        (0, "own", "own")
    ]


def classify_test_hosts(spark, *host_counts: tuple) -> dict:
    """Classify the given hosts alongside 60 mostly good baseline hosts and return the rows keyed by host."""
    baseline_counts = [
        (f"{host}.site{i}.com", i % 3, 20) for i in range(30) for host in "ab"
    ]
    rows = [
        page
        for counts in [*baseline_counts, *host_counts]
        for page in make_pages(*counts)
    ]
    hosts = {
        row.host: row
        for row in classify_urls(
            make_dataframe(spark, rows, PAGE_SCHEMA), col("bad")
        ).collect()
    }
    assert all(0 <= row.bad_rate_bound <= row.bad_rate <= 1 for row in hosts.values())
    return hosts


def test_hosts_with_few_labels_inherit_domain_and_suffix_priors(spark):
    labelled = [(f"h{i}.farm.co.uk", 19, 1) for i in range(6)] + [
        (f"h.shop{i}.co.uk", 0, 20) for i in range(6)
    ]
    labelled += [(f"d{i}.zip", 19, 1) for i in range(6)]
    unlabelled = [
        (host, 0, 0)
        for host in ("new.farm.co.uk", "new.shop0.co.uk", "new.zip", "new.com")
    ]

    hosts = classify_test_hosts(spark, *labelled, *unlabelled, ("once.site0.com", 1, 0))

    assert hosts["new.farm.co.uk"].verdict == "block"
    assert (
        hosts["new.shop0.co.uk"].verdict == hosts["once.site0.com"].verdict == "allow"
    )
    assert hosts["new.zip"].bad_rate > 2 * hosts["new.com"].bad_rate


def test_large_bad_host_is_blocked_without_dominating_domain_prior(spark, as_if_huge):
    blogs = [(f"user{i}.blog.com", 0, 20) for i in range(6)] + [
        ("huge.blog.com", 900, 100)
    ]

    hosts = classify_test_hosts(
        spark, *blogs, ("new.blog.com", 0, 0), ("x@huge.blog.com.:8080", 0, 0)
    )

    assert hosts["huge.blog.com"].bad_rate == pytest.approx(0.9, abs=0.01)
    assert hosts["x@huge.blog.com.:8080"].verdict == "block"
    assert (
        hosts["new.blog.com"].verdict == "allow"
        and hosts["new.blog.com"].bad_rate < 0.2
    )


def test_recovers_prior_strength_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(5, 200, 3000)
    n_bad = rng.binomial(sizes, rng.beta(3, 9, 3000))
    host_counts = zip(np.arange(3000) % 10, sizes * 1.0, n_bad * 1.0)
    hosts = create_small_table(
        spark, host_counts, "domain long, n double, n_bad double"
    )

    assert 1 / url_filter._estimate_correlation(hosts, ["domain"]) - 1 == pytest.approx(
        12, rel=0.1
    )


@pytest.mark.parametrize("level", [0.05, 0.95])
def test_beta_quantiles_agree_with_simulation(spark, level):
    shapes = [
        (1.0, 1.0),
        (2.0, 9.0),
        (30.0, 2.0),
        (500.0, 400.0),
        (0.01, 500.0),
        (500.0, 0.01),
    ]
    df = create_small_table(spark, shapes, "a double, b double")

    actual = [row[0] for row in df.select(beta_quantile(df.a, df.b, level)).collect()]

    rng = np.random.default_rng(2)
    assert actual == pytest.approx(
        [np.quantile(rng.beta(*shape, 10**5), level) for shape in shapes], abs=0.01
    )


def test_job_joins_labels_on_doc_id_from_url_path(spark, tmp_path):
    urls = [
        f"http://{'spam' if doc_id < 30 else 'fine'}.com/en/{doc_id}.html?page=2"
        for doc_id in range(60)
    ]
    pages = pa.table(
        {"page_id": range(100, 162), "url": [*urls, "http://spam.com/fr/x", None]}
    )
    labels = pa.table(
        {
            "doc_id": range(60),
            "quality": [0] * 15 + [None] * 15 + [1] * 30,
            "toxic": [1] * 30 + [0] * 30,
        }
    )

    verdicts = url_verdicts(
        spark, write_tables(tmp_path, pages=pages, labels=labels)
    ).orderBy("page_id")

    assert [row.verdict for row in verdicts.collect()] == ["block"] * 30 + [
        "allow"
    ] * 30 + ["allow", "allow"]


def test_job_classifies_all_sample_pages_and_rules_take_precedence(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).collect()

    assert sorted((row.page_id,) for row in verdicts) == sorted(
        read_rows(sample_dir, "pages", "page_id")
    )
    assert all(row.verdict == URL_RULES[row.rule] for row in verdicts if row.rule)


def test_skewed_and_null_urls_are_distributed_across_partitions(spark, as_if_huge):
    urls = [None, "https://busy.example.com/"]
    pages = make_dataframe(
        spark,
        [(page_id, urls[page_id % 2]) for page_id in range(6000)],
        "page_id long, url string",
    )

    result = (
        classify_urls(pages, col("page_id") % 2 == 1)
        .select("url", "verdict", spark_partition_id())
        .collect()
    )

    assert Counter(row[:2] for row in result) == {
        (urls[0], "allow"): 3000,
        (urls[1], "block"): 3000,
    }
    assert max(Counter(result).values()) < 1200
