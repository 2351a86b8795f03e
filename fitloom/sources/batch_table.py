"""An incrementally written table with exactly-once batch semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fitloom.sources.workspace import Version, Workspace

_COMPACTION_RATIO = 2


class BatchTable:
    """An append-only table or, if ``combine`` is given, a merge-on-read table with one row per key.

    ``combine`` reduces rows to one per key, for example by keeping the latest record or summing totals. It
    must be associative and accept its own output, so that rows can be reduced in any grouping.

    Each batch is written as a separate part under ``<name>/parts`` and parts are merged on read, so a small
    batch never rewrites a large table. With ``combine``, a part is compacted with all later parts once they
    total twice its size. The part count and write amplification therefore grow only logarithmically.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._workspace = workspace
        self._output = f"{name}/parts"
        self._combine = combine
        self._partition_by = partition_by

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if the table has no batches."""
        latest_version = self._workspace.latest(self._output)
        return latest_version.manifest["batch_id"] + 1 if latest_version else 0

    def add(self, batch_id: int, df: DataFrame, compact: bool = False) -> None:
        """Add a batch unless it or a later one is already committed. ``compact`` merges all parts into one."""
        latest_version = self._workspace.latest(self._output)
        if latest_version and batch_id <= latest_version.manifest["batch_id"]:
            return
        part_sizes = (
            {
                **latest_version.manifest["older_parts"],
                latest_version.name: latest_version.folder.size(),
            }
            if latest_version
            else {}
        )

        parts_to_compact = (
            list(part_sizes)
            if compact
            else _select_parts_to_compact(part_sizes) if self._combine else []
        )
        if parts_to_compact:
            df = df.unionByName(self._scan(latest_version, parts_to_compact))
        self._workspace.write(
            self._output,
            self._combine(df) if self._combine else df,
            self._partition_by,
            batch_id=batch_id,
            older_parts={
                part: size
                for part, size in part_sizes.items()
                if part not in parts_to_compact
            },
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current table. ``key_filter`` can filter rows by key before the parts are merged."""
        latest_version = self._workspace.require(self._output)
        older_parts = latest_version.manifest["older_parts"]
        df = key_filter(self._scan(latest_version, [*older_parts, latest_version.name]))
        return self._combine(df) if self._combine and older_parts else df

    def read_newest_part(self) -> DataFrame:
        """Read the most recently written part. In an append-only table, this is the latest batch."""
        return self._workspace.read(self._output)

    def _scan(self, latest_version: Version, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self._workspace.root}/{self._output}/{part}" for part in parts]
        reader = self._workspace.spark.read.schema(latest_version.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths)


def _select_parts_to_compact(part_sizes: dict[str, int]) -> list[str]:
    """Return the oldest part eligible for compaction and all later parts, given sizes in bytes, oldest first.

    A part is eligible once the later parts total at least ``_COMPACTION_RATIO`` times its size.
    """
    remaining_bytes = sum(part_sizes.values())
    for index, size in enumerate(part_sizes.values()):
        remaining_bytes -= size
        if remaining_bytes >= _COMPACTION_RATIO * size:
            return list(part_sizes)[index:]
    return []
