"""Versioned storage for a job's tables, documents and models.

Each write goes to a new directory ``<root>/<name>/v<number>`` and is committed by creating a manifest
there. Readers use the latest version that has a manifest. A failed run therefore leaves the previous
version current, a rerun never appends to an earlier attempt, and nothing is overwritten or deleted.
Only one job may write to a workspace at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.sources.files import SharedPath
from fitloom.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_TEXT_FILE = "content.txt"
_VERSION_NAME = re.compile(r"v[0-9]{8}")


@dataclass(frozen=True)
class Version:
    """A committed version of an output."""

    name: str
    folder: SharedPath
    manifest: Mapping[str, Any]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest["schema"])


class Workspace:
    """Named, versioned outputs under ``root``, which defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        if not root:
            root = f"{get_shared_folder(spark)}/fitloom-output-{uuid.uuid4().hex}"
            log.info("Outputs are kept in %s", root)
        self.spark = spark
        self.root = SharedPath(spark, root)

    def latest(self, name: str) -> Version | None:
        """Return the latest committed version of an output, or None if there is none."""
        for version in reversed(self._attempts(name)):
            folder = self.root / f"{name}/{version}"
            manifest_path = folder / _MANIFEST
            if manifest_path.exists():
                return Version(version, folder, json.loads(manifest_path.read_text()))
        return None

    def require(self, name: str) -> Version:
        """Return the latest committed version of an output, or raise ``FileNotFoundError``."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(
                f"{self.root} holds no finished output named {name!r}"
            )
        return version

    def has(self, name: str) -> bool:
        return self.latest(name) is not None

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        max_rows_per_file: int = 0,
        **metadata: Any,
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back. ``metadata`` is recorded in the manifest."""
        writer = df.write.partitionBy(*partition_by)
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", max_rows_per_file)
        manifest = {"schema": df.schema.jsonValue(), **metadata}
        return self._table(
            self._publish(name, lambda folder: writer.parquet(str(folder)), manifest)
        )

    def read(self, name: str) -> DataFrame:
        return self._table(self.require(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a short human-readable document."""
        self._publish(name, lambda folder: (folder / _TEXT_FILE).create_text(text), {})

    def read_text(self, name: str) -> str:
        return (self.require(name).folder / _TEXT_FILE).read_text()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small value, such as cluster centers, as JSON without starting a Spark job."""
        self._publish(name, lambda folder: None, {"content": content})

    def read_json(self, name: str) -> Any:
        return self.require(name).manifest["content"]

    def resume(self, name: str, inputs: Any, compute: Callable[[], Any]) -> Any:
        """Return a step's cached JSON result if ``inputs`` are unchanged; otherwise compute and store it."""
        inputs = json.loads(json.dumps(inputs))
        version = self.latest(name)
        if version is None or version.manifest.get("inputs") != inputs:
            version = self._publish(
                name, lambda folder: None, {"inputs": inputs, "content": compute()}
            )
        return version.manifest["content"]

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a ``pyspark.ml`` model in Spark's native format."""
        self._publish(name, lambda folder: model.save(str(folder)), {})

    def load_model(self, name: str, model_class: type[MLReadable]) -> Any:
        return model_class.load(str(self.require(name).folder))

    def _attempts(self, name: str) -> list[str]:
        return [
            child
            for child in (self.root / name).child_names()
            if _VERSION_NAME.fullmatch(child)
        ]

    def _publish(
        self,
        name: str,
        write_data: Callable[[SharedPath], None],
        manifest: Mapping[str, Any],
    ) -> Version:
        attempts = self._attempts(name)
        version = f"v{int(attempts[-1][1:]) + 1 if attempts else 1:08d}"
        folder = self.root / f"{name}/{version}"
        write_data(folder)
        (folder / _MANIFEST).create_text(json.dumps(manifest))
        return Version(version, folder, manifest)

    def _table(self, version: Version) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(str(version.folder))
