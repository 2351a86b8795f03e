"""Near-duplicate detection using an exact metric-space similarity join on word shingle sets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from fitloom.functions.names import col_by_name
from fitloom.llm.blocks import Blocks, row_hash
from fitloom.llm.components import connected_components
from fitloom.llm.metric_join import similarity_join
from fitloom.llm.shingles import build_shingle_sets
from fitloom.llm.text import temp_column_name
from fitloom.operators.skew import join_summary
from fitloom.sources.scratch import materialize, scratch_scope

_SET_KEY_COLUMNS = ["set_high", "set_low", "size"]
_BYTES_PER_SHINGLE = 8
# Approximate size ratio of the raw text to a table with a few numeric columns per document.
_BLOCKS_PER_FILE = 64


def group_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``similarity``, and label the connected components.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased. A shorter text is a
    single shingle. Identical sets are deduplicated before the join, and the full list of pairs is never
    materialized (see ``metric_join``). There are no false negatives at any scale.

    Returns one row per input row: the integer ID, ``n_shingles``, ``component_id`` (the smallest ID in its
    group) and ``n_links`` (the number of other rows directly linked to it).

    Null or blank text has no shingles and matches nothing, and long text is not truncated. The threshold is
    inclusive. Duplicate rows link to each other, but sharing an ID alone does not link rows. ``component_id`` is
    null only if every ID in the group is null. Empty input returns no rows. Other columns are ignored.
    """
    members = _assign_duplicate_groups(
        docs, width, similarity, id_col, text_col, count_links=True
    )
    return members.select(
        col("doc_id").alias(id_col),
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Keep one row with the smallest ID from each :func:`group_near_duplicates` group, preserving all columns."""
    representatives = (
        _assign_duplicate_groups(
            docs, width, similarity, id_col, text_col, count_links=False
        )
        .select("leader.*")
        .distinct()
    )
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    keyed = docs.withColumn(
        key_col, _row_key(col_by_name(id_col).cast("long"), row_hash(id_col, text_col))
    )
    # Spark keeps only the first row per key within each task, so heavily duplicated rows do not skew the join.
    numbered = keyed.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    representative_keys = representatives.select(
        _row_key(representatives.doc_id, representatives.row_hash).alias(key_col)
    )
    return (
        numbered.filter(col(row_number_col) == 1)
        .join(representative_keys, key_col, "semi")
        .drop(key_col, row_number_col)
    )


def _row_key(doc_id: Column, content_hash: Column) -> Column:
    return concat_ws(":", doc_id, content_hash)


def _assign_duplicate_groups(
    docs: DataFrame,
    width: int,
    similarity: float,
    id_col: str,
    text_col: str,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``n_links`` and group representative (``leader``)."""
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "width must be at least 1, and similarity above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    blocks = Blocks(docs, id_col, text_col)
    shingles_per_tile = blocks.block_bytes // _BYTES_PER_SHINGLE + 1
    n_files = blocks.count // _BLOCKS_PER_FILE + 1

    with scratch_scope(docs.sparkSession) as persist_result:
        doc_shingles = materialize(build_shingle_sets(blocks, width, threshold))
        candidates = doc_shingles.filter("can_link")
        sets = candidates.groupBy(*_SET_KEY_COLUMNS).agg(
            count("*").alias("n_copies"),
            F.max("commonness").alias("commonness"),
            first("shared").alias("shared"),
        )
        sets = materialize(sets.withColumn("set_id", monotonically_increasing_id()))
        links = materialize(
            similarity_join(sets, threshold, count_links, shingles_per_tile, n_files),
            n_files,
        )

        roots = connected_components(
            links.select("set_id", "reaches"), n_files
        ).withColumnRenamed("node", "set_id")
        degrees = links.groupBy("set_id").agg((F.sum("n_linked") - 1).alias("n_links"))
        labels = (
            sets.select(*_SET_KEY_COLUMNS, "set_id")
            .join(degrees, "set_id")
            .join(roots, "set_id", "left")
        )
        linked = join_summary(
            candidates,
            labels.withColumn("root", coalesce("root", "set_id")),
            _SET_KEY_COLUMNS,
            n_files=n_files,
        )
        linked = materialize(
            linked.select("doc_id", "row_hash", "size", "n_links", "root"), n_files
        )

        doc_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_hash")
        with_representative = join_summary(
            linked,
            linked.groupBy("root").agg(F.min(doc_key).alias("leader")),
            ["root"],
            n_files=n_files,
        )
        singletons = doc_shingles.filter("NOT can_link").select(
            "doc_id", "size", lit(0), doc_key
        )
        members = with_representative.select(
            "doc_id", col("size").alias("n_shingles"), "n_links", "leader"
        ).union(singletons)
        return persist_result(members.repartition(n_files))
