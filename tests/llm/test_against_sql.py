"""Tests that corpus jobs match their reference SQL, where one is defined."""

import pyarrow as pa
import pytest

from fitloom.llm import jobs
from tests.llm.corpus import make_mixed_corpus, generate_text, write_corpus
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    benchmark = pa.table(
        {
            "item_id": [2, 10, 11, 12],
            "text": [generate_text(1, 30), generate_text(1, 5), "One!", None],
        }
    )
    texts = (text for _, text in make_mixed_corpus())
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), enumerate(texts), benchmark=benchmark
    )


@pytest.mark.parametrize(
    "job",
    [jobs.repeated_passages, jobs.benchmark_contamination, jobs.near_duplicate_groups],
)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), job, corpus_dir)
