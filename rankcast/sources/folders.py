"""Directory listings and small JSON files on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def digest(*parts: object) -> str:
    """Return a short hash of the values. Their ``repr`` must be stable across runs."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def rows_digest(df: DataFrame) -> str:
    """Hash a DataFrame's column names and contents, independent of row order."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    return digest(df.columns, *df.agg(count("*"), checksum).first())


def files_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of each file under ``paths`` without opening it."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return rows_digest(files_df.select("path", "length", "modificationTime"))


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def holds_file(self, name: str) -> bool:
        return self._files.isFile(self._path(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def check_replaceable(self) -> None:
        """Raise if the directory contains non-hidden entries other than Spark part files."""
        unexpected = [name for name in self.names() if not name.startswith("part-")]
        if unexpected:
            raise FileExistsError(
                f"{self._root.toString()} holds {unexpected[0]}, which no job wrote"
            )

    def fingerprint(self, name: str) -> list[int]:
        """Return an entry's size, file count and modification time for change detection."""
        summary = self._files.getContentSummary(self._path(name))
        modified_at = self._files.getFileStatus(self._path(name)).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), modified_at]

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories this run created."""
        self._files.deleteOnExit(self._root)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._path(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())

    def _path(self, name: str):
        return self._root.suffix(f"/{name}")
