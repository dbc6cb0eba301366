"""An LSM-style index of line hashes, stored as sorted runs that can persist across applications."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rankcast.session import new_scratch_dir, get_shuffle_partitions
from rankcast.sources.folders import Folder

# Two independent 64-bit hashes avoid collisions even with 10^12 distinct lines.
HASH_COLUMNS = ["high", "low"]


class SortedRuns:
    """An append-only set of line hashes and their ``owner``, stored as disjoint sorted runs.

    Runs are Parquet tables with identical bucketing and sort order, so a sort-merge join never
    shuffles them. Once a level has ``fanout`` runs, they are compacted into one run at the next
    level, which keeps the run count logarithmic in the number of batches.

    With a ``path``, the index resumes from the state stored there; only one application may write
    to it at a time. A batch is committed when its run manifest is published, so an interruption
    never leaves a partial batch. Without a path, the index is kept in the shared scratch directory
    until the application exits.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, *, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._fanout = fanout
        self._is_scratch = path is None
        self._path = new_scratch_dir(spark) if path is None else path.rstrip("/")
        self._versions = Folder(spark, f"{self._path}/versions")
        self._scans: dict[str, DataFrame] = {}

        manifest_files = self._versions.names()
        initial_state = {
            "buckets": min(get_shuffle_partitions(spark), 100_000),
            "levels": [[]],
        }
        state = (
            self._versions.read_json(manifest_files[-1])
            if manifest_files
            else initial_state
        )
        self._version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        self._buckets = state["buckets"]
        self._levels = state["levels"]

    @property
    def levels(self) -> list[list[DataFrame]]:
        return [list(map(self._scan, level)) for level in self._levels]

    @property
    def runs(self) -> list[DataFrame]:
        return [run_df for level in reversed(self.levels) for run_df in level]

    def unseen(self, hashes_df: DataFrame) -> DataFrame:
        """Return the rows whose hash is not in the index."""
        for run_df in self.runs:
            hashes_df = hashes_df.join(run_df.hint("merge"), HASH_COLUMNS, "anti")
        return hashes_df

    def entries(self, hashes_df: DataFrame) -> DataFrame:
        """Return the index entries for a batch's distinct hashes. Call after adding the batch."""
        matched_dfs = (
            run_df.hint("merge").join(hashes_df, HASH_COLUMNS, "semi")
            for run_df in self.runs
        )
        return reduce(DataFrame.union, matched_dfs)

    def add(self, hashes_df: DataFrame) -> None:
        """Write the new entries in a batch of distinct hashes as a run, then compact full levels."""
        levels = [list(level) for level in self._levels]
        levels[0].append(self._write(self.unseen(hashes_df)))
        for level_idx, level in enumerate(levels):
            if len(level) >= self._fanout:
                if level_idx + 1 == len(levels):
                    levels.append([])
                merged_df = reduce(DataFrame.union, map(self._scan, level))
                levels[level_idx + 1].append(self._write(merged_df))
                level.clear()
        state = {"buckets": self._buckets, "levels": levels}
        self._versions.add_json(f"{self._version + 1:012d}.json", state)
        self._version, self._levels = self._version + 1, levels
        if self._is_scratch:
            Folder(self._spark, self._path).remove_at_exit()

    def unused_folders(self) -> list[str]:
        """Return the paths of compacted or uncommitted runs, for a retention job to expire."""
        active_runs = {name for level in self._levels for name in level}
        stored_runs = Folder(self._spark, f"{self._path}/runs").names()
        return [self._run_path(name) for name in stored_runs if name not in active_runs]

    def _run_path(self, name: str) -> str:
        return f"{self._path}/runs/{name}"

    def _write(self, hashes_df: DataFrame) -> str:
        name = uuid.uuid4().hex
        writer = hashes_df.repartition(self._buckets, *HASH_COLUMNS).write.format(
            "parquet"
        )
        writer = writer.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(*HASH_COLUMNS)
        writer.saveAsTable(f"line_run_{name}", path=self._run_path(name))
        self._scans[name] = self._detached(f"line_run_{name}")
        return name

    def _scan(self, name: str) -> DataFrame:
        if name not in self._scans:
            table = f"line_run_{uuid.uuid4().hex}"
            self._spark.sql(
                f"""CREATE TABLE {table} (high bigint, low bigint, owner bigint) USING parquet
                CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets:d} BUCKETS
                LOCATION :path""",
                {"path": self._run_path(name)},
            )
            self._scans[name] = self._detached(table)
        return self._scans[name]

    def _detached(self, table: str) -> DataFrame:
        # Spark stores bucketing metadata only in the catalog. The DataFrame and its files remain
        # valid after the table is dropped.
        run_df = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return run_df
