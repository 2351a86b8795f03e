"""End-to-end pipeline tests and empty-input tests for every job. All personal data is synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from fitloom.llm import jobs
from fitloom.sources.scratch import materialize
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    apply_random_edits,
    make_dataframe,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import running_ahead

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JOBS = [
    corpus_pipeline.run,
    jobs.language_model_scores,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.repeated_strings,
    jobs.benchmark_contamination,
    jobs.url_verdicts,
    jobs.personal_data_spans,
    jobs.quality_verdicts,
    jobs.document_token_counts,
    jobs.source_mix,
]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(1, 7)}
    texts[7], texts[8], texts[9] = (
        texts[1],
        apply_random_edits(texts[2], 2, 0),
        texts[3].replace(" ", " | "),
    )
    texts[10], texts[11], texts[12] = (
        f"{generate_text(10, 90)} {generate_text(99, 30)}",
        f"{generate_text(11, 90)} me@example.com",
        None,
    )
    benchmark = pa.table({"item_id": [1], "text": [generate_text(99, 30)]})
    rows = [(*row, "en", "web") for row in [*texts.items(), (4, texts[4])]]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows, benchmark=benchmark)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, planted_dir):
    redacted_text = f"{generate_text(11, 90)} [EMAIL]"
    clean_rows = read_rows(
        planted_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )[:6]

    result = corpus_pipeline.run(spark, planted_dir)

    assert_rows_equal(
        result,
        [
            (*row, 0)
            for row in [
                *clean_rows,
                (11, redacted_text, "en", "web", len(redacted_text)),
            ]
        ],
    )


@pytest.mark.parametrize(
    ("stage_no", "n_rows"), [(0, 3), (1, 10), (2, 11), (3, 11), (4, 11)]
)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, planted_dir, stage_no, n_rows
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 40_000)),
        (50, generate_text(2, 50)),
        (50, generate_text(2, 50)),
    ]
    docs = make_dataframe(spark, [(*row, None, None, None) for row in rows], SCHEMA)

    result = materialize(corpus_pipeline.STAGES[stage_no][1](spark, docs, planted_dir))

    assert result.drop("copy_no").dtypes == docs.dtypes
    assert_rows_equal(
        result.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)),
        [("own",) * len(COLLIDING_COLUMNS)] * n_rows,
    )


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    tables = {
        "benchmark": pa.table({"item_id": [1], "text": [""]}),
        "pages": pa.table({"page_id": [1], "url": [""]}),
        "labels": pa.table({"doc_id": [1], "quality": [1], "toxic": [1]}),
    }
    data_dir = write_corpus(
        tmp_path_factory.mktemp("none"),
        [],
        **{name: table[:0] for name, table in tables.items()},
    )
    with running_ahead(lambda job: job(spark, data_dir).collect(), JOBS) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(empty_results, job):
    assert empty_results[job].result() == []
