"""Range-partition the ordered rows of skewed keys into blocks that can be processed in parallel.

A size-limited set of *boundary samples* is collected from the data. A key with many samples is
considered skewed and is split at every few samples. Sampling affects only how work is partitioned,
never the results.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    from_json,
    get,
    isnull,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from rankcast.session import get_shuffle_partitions

BoundarySamples = Sequence[Mapping[str, object]]

BLOCK_COLUMN = "_block"
ROWS_PER_SAMPLE = 4096
SAMPLES_PER_BLOCK = 8


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ascending ``order`` (no ties or nulls allowed)."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.order


def get_sample_budget(spark: SparkSession) -> int:
    """Return the sample count for four blocks per shuffle partition, and at least 4,096 blocks.

    The block count thus scales with the partition count, and an unsplit key is at most about a
    quarter of an average task's rows or one minimum-size block.
    """
    return SAMPLES_PER_BLOCK * max(4096, 4 * get_shuffle_partitions(spark))


def draw_landmarks(
    df: DataFrame,
    id_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
    spacing: int = ROWS_PER_SAMPLE,
    at_most: int | None = None,
) -> BoundarySamples:
    """Sample ``id_cols`` and ``extra_cols`` from about one row in ``spacing``, up to ``at_most``.

    Rows are selected by a hash of ``id_cols``, which Spark can evaluate during the scan. The
    samples can be reused for any timeline whose columns they contain, even on a subset of the rows.
    """
    row_hash = xxhash64(*id_cols)
    sampled_df = (
        df.filter(row_hash.between(-(2**63 // spacing), 2**63 // spacing - 1))
        .groupBy(pmod(row_hash, lit(at_most or get_sample_budget(df.sparkSession))))
        .agg(min_by(struct(*id_cols, *extra_cols), row_hash).alias("landmark"))
        .select("landmark.*")
    )
    return [row.asDict() for row in sampled_df.collect()]


def find_skewed_keys(
    boundary_samples: BoundarySamples, keys: Sequence[str]
) -> dict[tuple, BoundarySamples]:
    """Map each value of ``keys`` that is estimated to exceed one block to its boundary samples."""
    samples_by_key = defaultdict(list)
    for sample in boundary_samples:
        samples_by_key[tuple(sample[name] for name in keys)].append(sample)
    return {
        key: samples
        for key, samples in samples_by_key.items()
        if len(samples) > SAMPLES_PER_BLOCK
    }


def build_key_prefilter(keys: Sequence[str], key_values: Collection[tuple]) -> Column:
    """Match ``key_values`` column by column to allow pushdown. A few other keys may also match."""
    condition = lit(True)
    for name, values in zip(keys, map(set, zip(*key_values))):
        in_values = col(name).isin(sorted(values - {None}))
        condition &= in_values | isnull(name) if None in values else in_values
    return condition


class TimelineBlocks:
    """Range partitioning of a timeline into blocks. Falsy if no key is large enough to split."""

    def __init__(self, timeline: Timeline, boundary_samples: BoundarySamples):
        self._timeline = timeline
        self._large = find_skewed_keys(boundary_samples, timeline.keys)

        # In Spark's sort order. Each key has a start boundary, inner boundaries and an end marker.
        self._cuts = []
        for key in sorted(
            self._large, key=lambda key: [(part is not None, part) for part in key]
        ):
            positions = sorted(
                tuple(sample[name] for name in timeline.order)
                for sample in self._large[key]
            )
            for position in [(), *positions[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]]:
                self._cuts.append(
                    dict(zip(timeline.columns, key + position), _end=False)
                )
            self._cuts.append(dict(zip(timeline.keys, key), _end=True))

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``: increasing from 1 in timeline order for skewed keys, else 0."""
        sort_key = struct(
            *self._timeline.keys, lit(False).alias("_end"), *self._timeline.order
        )
        boundaries_schema = ArrayType(df.select(sort_key).schema[0].dataType)
        block_id = col(BLOCK_COLUMN)

        # Binary search for the number of boundaries at or before the row. Each step is a projection
        # (which, unlike a lambda, supports codegen) and embeds only the boundaries it can probe.
        df = df.withColumn(BLOCK_COLUMN, lit(0))
        for power in reversed(range(len(self._cuts).bit_length())):
            stride = 2**power
            boundaries_json = json.dumps(
                self._cuts[stride - 1 :: 2 * stride], default=str
            )
            boundary = get(
                from_json(lit(boundaries_json), boundaries_schema),
                shiftright(block_id, power + 1),
            )
            df = df.withColumn(
                BLOCK_COLUMN, block_id + when(boundary <= sort_key, stride).otherwise(0)
            )

        end_marker_ids = [i for i, bound in enumerate(self._cuts, 1) if bound["_end"]]
        return df.withColumn(
            BLOCK_COLUMN, when(block_id.isin(end_marker_ids), 0).otherwise(block_id)
        )

    def of_large_keys(self, df: DataFrame) -> DataFrame:
        """Return only the rows of skewed keys, with ``BLOCK_COLUMN`` added."""
        assigned_df = self.assign(
            df.filter(build_key_prefilter(self._timeline.keys, self._large))
        )
        # Use explode rather than a filter, into which Spark would inline the whole binary search.
        return assigned_df.withColumn(
            BLOCK_COLUMN, explode(array_remove(array(BLOCK_COLUMN), 0))
        )
