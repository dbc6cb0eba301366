"""Run streaming queries in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rankcast.sources.feeds import stream_feed


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval. If ``every`` is set, the job runs until it is stopped."""

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
        return stream_feed(spark, data_dir, feed, self.files_per_batch)


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    config: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``job_dir``."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{job_dir}/offsets")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for one micro-batch. Lost blocks are recomputed from the batch's files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
