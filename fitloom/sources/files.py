"""Path utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def count_files(df: DataFrame) -> int:
    """Count the DataFrame's input files. Unlike ``inputFiles``, this avoids fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


class SharedPath:
    """A file or directory on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(self._location)
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"Could not publish {self}")

    def create_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self._is_temporary = True

    def remove_temporary_folder(self) -> None:
        """Delete this temporary directory now. Raises ``PermissionError`` unless this instance created it."""
        if not self._is_temporary:
            raise PermissionError(f"{self} is no temporary folder of this run")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
        self._is_temporary = False
