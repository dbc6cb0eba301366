"""Input feed readers. Each feed is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankcast.sources.folders import Folder
from rankcast.sources.schemas import FEED_SCHEMAS


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read with an explicit schema. Raise on missing columns, which Spark would fill with nulls."""
    actual_columns = spark.read.parquet(path).columns
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, feed_path(data_dir, name), FEED_SCHEMAS[name])


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a streaming file source, regardless of file age."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, data_dir).holds_file(f"{name}.parquet"):
        # Spark can stream a single file only if its path is a glob pattern.
        name = "{" + name + "}"
    return reader.parquet(feed_path(data_dir, name))
