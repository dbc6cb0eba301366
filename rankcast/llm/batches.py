"""Handing whole texts to Python in Arrow batches, a bounded chunk at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.llm.frames import text_or_empty, with_struct_fields
from rankcast.llm.words import sizes_to_offsets

CHUNK_BYTES = 1 << 20

# What a row or an entry of a list counts for, so that a chunk of tiny texts is bounded too.
_OBJECT_BYTES = 256


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list]:
    """Regroup rows into lists of columns that hold about ``chunk_bytes`` of texts and lists.

    A row is never cut, so a chunk can be larger by its last row.
    """
    parts, room = [], chunk_bytes
    for batch in batches:
        offsets = sizes_to_offsets(_estimate_row_sizes(batch))
        start = 0
        while start < len(batch):
            end = min(int(np.searchsorted(offsets, offsets[start] + room)), len(batch))
            parts.append(batch[start:end])
            room = room - (offsets[end] - offsets[start])
            start = end
            if room <= 0:
                yield _batches_to_columns(parts)
                parts, room = [], chunk_bytes
    if parts:
        yield _batches_to_columns(parts)


def annotate(
    docs: DataFrame,
    text_col: str,
    ddl: str,
    compute: Callable[..., Sequence],
    *others: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``ddl``, which ``compute`` derives from one chunk at a time.

    It is given the texts in UTF-8, with null as empty, and then the values of the ``others``.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def annotations(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, rows), chunk_bytes
        ):
            yield _to_record_batch(compute(*chunk), arrow_schema).to_struct_array()

    annotations.__name__ = compute.__name__
    # Spark would evaluate a deterministic function a second time for a filter on its result.
    function = arrow_udf(annotations, schema).asNondeterministic()
    return with_struct_fields(
        docs, function(struct(*_build_input_columns(text_col, others))), schema.names
    )


def map_chunks(
    docs: DataFrame,
    text_col: str,
    ddl: str,
    compute: Callable[[Iterator[list]], Iterator[Sequence]],
    *others: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``annotate``, but ``compute`` turns all chunks of a task into any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(iter_chunks(batches, chunk_bytes)):
            if len(columns):
                yield _to_record_batch(columns, arrow_schema)

    rows.__name__ = compute.__name__
    return docs.select(*_build_input_columns(text_col, others)).mapInArrow(rows, ddl)


def flatten_list_column(
    column: pa.ChunkedArray | pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """The length of each list in a column of lists, and all their values."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return sizes, column.flatten().to_numpy(zero_copy_only=False)


def _estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _OBJECT_BYTES)
    for column in batch.columns:
        if column.type in (pa.binary(), pa.large_binary()):
            sizes += pc.binary_length(column).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += column.value_lengths().fill_null(0).to_numpy() * np.int64(
                _OBJECT_BYTES
            )
    return sizes


def _batches_to_columns(parts: list[pa.RecordBatch]) -> list[list]:
    return [column.to_pylist() for column in pa.Table.from_batches(parts).columns]


def _build_input_columns(text_col: str, others: Sequence[Column | str]) -> list[Column]:
    columns = [text_or_empty(text_col).cast("binary")]
    columns += [col(other) if isinstance(other, str) else other for other in others]
    return [column.alias(f"input_{at}") for at, column in enumerate(columns)]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
