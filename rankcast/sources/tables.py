"""Versioned Parquet tables with append-only updates and atomic commits."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from rankcast.operators.joins import join_summary, semi_join
from rankcast.racing import RACE_KEYS
from rankcast.session import materialize
from rankcast.sources.folders import Folder, digest

_MIN_SEGMENTS_TO_COMPACT = 4


@dataclass(frozen=True)
class _TableVersion:
    """Version manifest. ``segments`` maps directory names, oldest first, to sizes in bytes."""

    key: Sequence[str]
    number: int = 0
    last_batch: int = -1
    segments: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A single-writer, merge-on-read table whose rows are replaced by a non-null ``key``.

    An update appends a segment with the changed keys and their new rows, if any, then commits a
    small manifest listing the segments. A failure before the commit leaves the table unchanged.
    A segment is compacted only once the later segments together reach its size, so update cost is
    proportional to the change and the segment count stays logarithmic. Old versions stay readable.

    Rows are distributed across files by the first key column. With ``rebalance`` disabled, that
    shuffle is deferred until compaction, which suits large, already evenly partitioned inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = RACE_KEYS,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._data = f"{path}/data"
        self._schema = schema
        self._rebalance = rebalance
        self._versions = Folder(spark, f"{path}/versions")
        self._current = _TableVersion(key)
        if manifest_files := self._versions.names():
            self._current = _TableVersion(
                **self._versions.read_json(manifest_files[-1])
            )
        self._key = list(self._current.key)

    @property
    def exists(self) -> bool:
        return self._current.number > 0

    @property
    def stamp(self) -> str:
        """Fingerprint of the latest version, unique across versions and tables. Reads no rows."""
        return digest(*self._current.segments)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Versions start at 1."""
        if version is None:
            return self._resolved(list(self._current.segments))
        return self._resolved(
            list(self._versions.read_json(_version_file_name(version))["segments"])
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` on its columns. Sorted files allow page skipping."""
        return semi_join(self.read(), keys_df) if self.exists else self.read()

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._publish(self._write(rows), batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert by applying ``merge_fn`` to the changes plus the existing rows for their keys."""
        keys_df = changes_df.select(*self._key).distinct()
        if self.exists:
            changes_df = changes_df.unionByName(
                self.lookup(keys_df).select(*changes_df.columns)
            )
        self.replace(keys_df, merge_fn(changes_df), batch_id)

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete rows matching ``keys_df`` and insert ``rows``, whose keys must be in ``keys_df``.

        An already committed ``batch_id`` is skipped, so streaming replays are idempotent.
        """
        if not self.exists:
            self.overwrite(rows, batch_id)
        elif batch_id is None or batch_id > self._current.last_batch:
            new_segment = self._write(rows, keys_df)
            if not self._part("keys", *new_segment).isEmpty():
                self._publish(
                    self._compacted(self._current.segments | new_segment), batch_id
                )

    def revise(
        self,
        existing_df: DataFrame,
        updated_df: DataFrame,
        batch_id: int | None = None,
        scope_df: DataFrame | None = None,
    ) -> None:
        """Replace ``existing_df`` with ``updated_df`` (one row per key), writing only the diff.

        If given, ``scope_df`` holds a subset of the key columns and limits changes to matching rows.
        """

        def filter_to_scope(rows: DataFrame) -> DataFrame:
            return (
                rows
                if scope_df is None
                else join_summary(rows, scope_df, scope_df.columns, "semi")
            )

        if not self.exists:
            return self.overwrite(filter_to_scope(updated_df), batch_id)
        values = struct(*(name for name in self._schema.names if name not in self._key))
        joined_df = existing_df.select(*self._key, values.alias("stored")).join(
            updated_df.select(*self._key, values.alias("fresh")), self._key, "full"
        )
        changes_df = materialize(
            filter_to_scope(
                joined_df.filter("stored IS DISTINCT FROM fresh").drop("stored")
            )
        )
        upserts_df = changes_df.dropna(subset="fresh").select(*self._key, "fresh.*")
        return self.replace(changes_df.select(*self._key), upserts_df, batch_id)

    def unused_folders(self) -> list[str]:
        """List directories the latest version doesn't reference, for a retention job to expire."""
        all_segments = Folder(self._spark, self._data).names()
        return [
            f"{self._data}/{name}"
            for name in all_segments
            if name not in self._current.segments
        ]

    def _part(self, part: str, segment: str) -> DataFrame:
        columns = self._key if part == "keys" else self._schema.names
        schema = StructType([self._schema[name] for name in columns])
        return self._spark.read.schema(schema).parquet(f"{self._data}/{segment}/{part}")

    def _numbered(
        self, part: str, segments: Sequence[str], first: int = 0
    ) -> DataFrame:
        segment_dfs = (
            self._part(part, segment).withColumn("segment", lit(index))
            for index, segment in enumerate(segments[first:], first)
        )
        return reduce(DataFrame.union, segment_dfs)

    def _resolved(self, segments: Sequence[str]) -> DataFrame:
        """Read the segments, dropping rows whose key is updated or deleted in a later segment."""
        if not segments:
            return self._spark.createDataFrame([], self._schema).limit(0)
        if len(segments) == 1:
            return self._part("rows", *segments)
        changed_df = self._numbered("keys", segments, first=1)
        changed_df = changed_df.toDF(
            *(f"changed_{name}" for name in changed_df.columns)
        )
        conditions = [col(name) == col(f"changed_{name}") for name in self._key]
        conditions.append(col("segment") < col("changed_segment"))
        return (
            self._numbered("rows", segments)
            .join(changed_df, conditions, "anti")
            .drop("segment")
        )

    def _write(
        self, rows: DataFrame, keys_df: DataFrame | None = None, rewritten: bool = False
    ) -> dict[str, int]:
        """Write a new segment, split into files by data volume, and return its name and size."""
        segment = uuid.uuid4().hex
        output_df = rows.select(*self._schema.names)
        if self._rebalance or rewritten:
            output_df = output_df.hint("rebalance", self._key[0])
        output_df.sortWithinPartitions(*self._key).write.parquet(
            f"{self._data}/{segment}/rows"
        )
        if keys_df is not None:
            keys_df.select(*self._key).write.parquet(f"{self._data}/{segment}/keys")
        size, _, _ = Folder(self._spark, self._data).fingerprint(segment)
        return {segment: size}

    def _compacted(self, segments: dict[str, int]) -> dict[str, int]:
        names = list(segments)
        sizes = list(segments.values())
        for first in range(len(names) - _MIN_SEGMENTS_TO_COMPACT + 1):
            if sum(sizes[first + 1 :]) >= sizes[first]:
                keys_df = None
                if first:
                    keys_df = (
                        self._numbered("keys", names, first).drop("segment").distinct()
                    )
                merged_segment = self._write(
                    self._resolved(names[first:]), keys_df, rewritten=True
                )
                return dict(zip(names[:first], sizes)) | merged_segment
        return segments

    def _publish(self, segments: dict[str, int], batch_id: int | None) -> None:
        last_batch = self._current.last_batch if batch_id is None else batch_id
        version = _TableVersion(
            self._key, self._current.number + 1, last_batch, segments
        )
        self._versions.add_json(_version_file_name(version.number), asdict(version))
        self._current = version


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, raising ``FileNotFoundError`` if it doesn't exist."""
    table = StoredTable(spark, path, schema)
    if not table.exists:
        raise FileNotFoundError(f"no table is stored at {path}")
    return table.read()


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"
