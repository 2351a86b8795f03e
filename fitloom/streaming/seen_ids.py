"""Stream deduplication by ID, with no limit on how late a duplicate can arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from fitloom.functions.names import quoted
from fitloom.operators.upsert import open_totals_table
from fitloom.sources.workspace import Workspace


class SeenIds:
    """A persistent set of all integer IDs seen in a stream.

    A watermark would evict old IDs, and ``dropDuplicates`` without one keeps a state row per ID and sends
    all duplicates of an ID to one task. Here 64 consecutive IDs share one bitmap word, so sequential IDs
    cost little more than one bit each, and duplicates are merged before the shuffle.
    """

    def __init__(self, workspace: Workspace, name: str, key: str):
        self._key = key
        self._word_no = expr(f"{quoted(key)} >> 6").alias("word_no")
        self._bit = expr(f"1L << int({quoted(key)} & 63)")
        self._words = open_totals_table(workspace, name, "word_no", word="bit_or")

    def pass_on_new(
        self, batch_id: int, batch_df: DataFrame, sink: Callable[[DataFrame], None]
    ) -> None:
        """Call ``sink`` with one row per previously unseen ID, then mark the batch's IDs as seen.

        This order ensures that an interrupted batch yields the same new rows on replay. The batch is read only once.
        """
        deduplicated = batch_df.dropDuplicates([self._key]).persist()
        try:
            sink(
                self._unseen(deduplicated)
                if self._words.next_batch_id()
                else deduplicated
            )
            self._words.add(
                batch_id, deduplicated.select(self._word_no, self._bit.alias("word"))
            )
        finally:
            deduplicated.unpersist()

    def _unseen(self, df: DataFrame) -> DataFrame:
        min_word_no, max_word_no = df.agg(
            F.min(self._word_no), F.max(self._word_no)
        ).first()
        bitmap = self._words.read(
            lambda words: words.filter(
                col("word_no").between(min_word_no or 0, max_word_no or 0)
            )
        )
        # IDs past the last stored word are guaranteed to be new, so they skip the bitmap join and its shuffle.
        (max_stored_word_no,) = bitmap.agg(F.max("word_no")).first()
        is_past_bitmap = (
            self._word_no.isNotNull()
            if max_stored_word_no is None
            else self._word_no > max_stored_word_no
        )
        return (
            df.filter(~is_past_bitmap)
            .select("*", self._word_no)
            .join(bitmap, "word_no", "left")
            .filter(coalesce("word", lit(0)).bitwiseAND(self._bit) == 0)
            .select(*df.columns)
            .unionByName(df.filter(is_past_bitmap))
        )
