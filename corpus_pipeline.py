"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact PII and resample.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Cheap filters run first. Redaction runs after deduplication and decontamination so that both match on the original text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size, struct, when

from fitloom.llm.decontamination import mark_contamination
from fitloom.llm.jobs import SOURCE_WEIGHTS
from fitloom.llm.mixing import explode_copies, plan_mix, cyclic_weights
from fitloom.llm.near_duplicates import drop_near_duplicates
from fitloom.llm.personal_data import find_personal_data
from fitloom.llm.quality import evaluate_quality
from fitloom.sources.scratch import materialize, scratch_scope
from fitloom.sources.tables import read_table


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those that fail the quality rules for their language and source."""
    return (
        evaluate_quality(
            _select_with_document_struct(docs, "doc_id", "text", "lang", "source")
        )
        .filter("kept")
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    marked = mark_contamination(
        _select_with_document_struct(docs, "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return marked.filter("NOT contaminated").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    scanned = find_personal_data(_select_with_document_struct(docs, "text", "n_chars"))
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(scanned.n_chars)
    masked = scanned.document.withField("text", scanned.redacted).withField(
        "n_chars", n_chars
    )
    return scanned.select(masked.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source towards its target weight. A row appears up to three times, indexed by ``copy_no``."""
    mixed = explode_copies(
        plan_mix(
            _select_with_document_struct(docs, "doc_id", "text", "source"),
            cyclic_weights(SOURCE_WEIGHTS),
        )
    )
    return mixed.select(
        mixed.document.withField("copy_no", mixed.copy_no).alias("document")
    ).select("document.*")


STAGES = [
    ("quality_rules", keep_sound),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the cluster's shared directory.

    Extra columns pass through unchanged regardless of their names. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, mixing_stage = (stage for _, stage in STAGES)
    with scratch_scope(spark) as materialize_result:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(mixing_stage(spark, docs, sf_dir))


def _select_with_document_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns plus the full row as a ``document`` struct, to avoid column name collisions."""
    return docs.select(*required_cols, struct("*").alias("document"))
