"""Split CSV files of any size into records in parallel, with support for multiline fields.

A line break ends a record only if an even number of quotes precede it in the file. Quotes are
counted per file block, and a cumulative sum over the blocks determines whether each line starts
inside a quoted field. Only the lines of multiline records are then grouped and concatenated.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)

from rankcast.operators.joins import join_summary
from rankcast.session import materialize

_BLOCK_KEYS = ("file", "block")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-empty ``record``, with ``is_header`` marking the first record of each file.

    Quotes must either enclose a field or be escaped by doubling inside one. Lines may end with LF
    or CRLF; CRLF inside a field is normalized to LF. An unclosed quote raises ``ValueError``.
    """
    lines_df = materialize(_read_numbered_lines(spark, path))
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(F.sum("toggles").alias("own"))
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = materialize(
        blocks_df.withColumn("opening", F.sum("own").over(file_window) - col("own"))
    )
    if (
        unclosed := blocks_df.groupBy("file")
        .sum("own")
        .filter("`sum(own)` % 2 = 1")
        .first()
    ):
        raise ValueError(f"{unclosed.file} has a quote that is never closed")

    lines_df = join_summary(lines_df, blocks_df, _BLOCK_KEYS).withColumn(
        "before", expr("opening + before")
    )
    is_single_line = expr("before % 2 = 0 AND toggles = 0")
    sorted_lines = sort_array(collect_list(struct("block", "line", "value")))["value"]
    multiline_df = (
        lines_df.filter(~is_single_line)
        .groupBy("file", expr("before DIV 2"))
        .agg(
            array_join(sorted_lines, "\n").alias("value"),
            F.max("is_header").alias("is_header"),
        )
    )
    columns = ("value", "is_header")
    records_df = (
        lines_df.filter(is_single_line)
        .select(*columns)
        .union(multiline_df.select(*columns))
    )
    normalized_value = regexp_replace("value", r"\r(?=\n|\z)", "")
    record = when(col("value").endswith("\r"), normalized_value).otherwise(col("value"))
    return records_df.select(record.alias("record"), "is_header").filter("record != ''")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with quote parity (``toggles``) and its sum over prior block lines (``before``)."""
    quote_count = length("value") - length(replace("value", lit('"')))
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        (quote_count % 2).alias("toggles"),
        "value",
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    return lines_df.withColumns(
        {
            "before": F.sum("toggles").over(block_window) - col("toggles"),
            "is_header": (col("block") == 0) & (row_number().over(block_window) == 1),
        }
    )
