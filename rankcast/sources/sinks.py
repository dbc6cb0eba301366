"""Write job output and log its metrics in a single pass."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, lit

from rankcast.sources.csv_files import read_csv, write_csv
from rankcast.sources.folders import Folder

log = logging.getLogger(__name__)


def store_parquet(rows: DataFrame, path: str, **metrics: Column) -> DataFrame:
    """Overwrite ``path`` with Parquet, log the aggregate ``metrics`` and read the data back."""
    Folder(rows.sparkSession, path).check_replaceable()
    _write_and_log_metrics(
        rows, path, metrics, lambda df: df.write.mode("overwrite").parquet(path)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_csv(
    rows: DataFrame, path: str, separator: str = ",", **metrics: Column
) -> DataFrame:
    """Overwrite ``path`` with CSV, log the aggregate ``metrics`` and read the data back."""
    _write_and_log_metrics(
        rows, path, metrics, lambda df: write_csv(df, path, separator)
    )
    return read_csv(rows.sparkSession, path, rows.schema, separator)


def _write_and_log_metrics(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    write_fn: Callable[[DataFrame], None],
) -> None:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    write_fn(rows.observe(observation, count(lit(1)).alias("rows"), *metric_columns))
    log.info("wrote %s: %s", path, format_metrics(observation.get))


def format_metrics(metrics: dict[str, object]) -> str:
    """Format metrics as a single log line of ``name=value`` pairs."""
    return ", ".join(
        f"{name}={value:.4f}" if isinstance(value, float) else f"{name}={value}"
        for name, value in metrics.items()
    )
