"""Corpus processing jobs over a directory with the tables ``documents``, ``benchmark``, ``pages`` and ``labels``.

Each job reports a result for every input row. Text and list outputs are replaced by their SHA-256 digests,
so that two runs can be compared without storing another copy of the corpus.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    regexp_extract,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    size,
    transform,
    trim,
    xxhash64,
)

from fitloom.llm.decontamination import mark_contamination
from fitloom.llm.language_model import score_documents
from fitloom.llm.mixing import plan_mix, cyclic_weights, word_count
from fitloom.llm.near_duplicates import group_near_duplicates
from fitloom.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from fitloom.llm.quality import evaluate_quality
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.suffix_dedup import remove_repeated_strings
from fitloom.llm.token_counts import Vocabulary, count_tokens
from fitloom.llm.url_filter import classify_urls
from fitloom.operators.skew import join_summary
from fitloom.sources.scratch import materialize
from fitloom.sources.tables import read_table, repartition_for_parallelism

__all__ = [
    "benchmark_contamination",
    "document_token_counts",
    "language_model_scores",
    "near_duplicate_groups",
    "personal_data_spans",
    "quality_verdicts",
    "repeated_passages",
    "repeated_strings",
    "source_mix",
    "url_verdicts",
]

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
VOCABULARY_FILE = "piece_bpe_32k.model"

_N_FOLDS, _HELD_OUT_FOLD = 7, 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 13-word passages that also occur in a document with a smaller ID."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    is_held_out = crc32(col("doc_id").cast("string")) % _N_FOLDS == _HELD_OUT_FOLD
    scores = score_documents(read_table(spark, data_dir, "documents"), ~is_held_out)
    return scores.withColumn("is_training", ~scores.is_training).withColumnRenamed(
        "is_training", "held_out"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents in which at least 5% of the words overlap with benchmark items."""
    flagged = mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation when no rule matches.

    The trailing number in a page's path is its document ID. A page is bad if that document is labelled toxic
    or low quality. Pages without a document ID or label do not contribute to host reputation.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", col("url").cast("string")
    )
    url_doc_id = regexp_extract(
        "url", r"^[^/]*://[^?#]*/([0-9]++)(?:\.html?|/)?(?:[?#]|\z)", 1
    ).try_cast("long")
    is_bad = F.max((col("quality") == 0) | (col("toxic") == 1))
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .filter("doc_id >= 0")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    # Salt missing document IDs with negative join keys that never match, to avoid skew.
    keyed_pages = pages.withColumn(
        "doc_id", coalesce(url_doc_id, -1 - shiftrightunsigned(xxhash64("page_id"), 1))
    )
    classified = classify_urls(
        join_summary(keyed_pages, doc_labels, ["doc_id"], "left"),
        col("is_bad"),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. The counts and digest cover only recognizers that need no context."""
    detections = find_personal_data(_read_documents(spark, data_dir))
    high_confidence_spans = F.filter(
        "spans",
        lambda span: span["recognizer"].isin(
            [recognizer.name for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]
        ),
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(high_confidence_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(count_spans(recognizer.kind) for recognizer in HIGH_CONFIDENCE_RECOGNIZERS),
        sha2(serialize_spans(high_confidence_spans), 256).alias("base_sha256"),
        serialize_spans(detections.spans).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality thresholds learned for its language and source."""
    evaluated = evaluate_quality(_read_documents(spark, data_dir), keep_text=False)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def document_token_counts(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Count tokens per document. The SentencePiece model defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    token_counts = count_tokens(
        _read_documents(spark, data_dir), Vocabulary.from_sentencepiece(path)
    )
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, including those too short to remove.
    """
    cleaned = remove_repeated_strings(
        read_table(spark, data_dir, "documents"), passage_words=51
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    kept_sha256 = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, kept_sha256, "n_passage_words"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 1, 2 and 3, and upsampling capped at 3x."""
    sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mix_plan = plan_mix(sizes, cyclic_weights(SOURCE_WEIGHTS), size_col="size")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * n_copies AS taken"),
        "n_copies",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
