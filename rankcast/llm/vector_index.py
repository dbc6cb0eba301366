"""Exact index of labelled vectors for inner-product range search.

Spark builds the root of a GNAT by assigning every row to the nearest of a few split points and
aggregating the distance ranges. Each subtree of the root, a *cell*, is hash-partitioned by id into
shards of bounded size, which spreads out duplicate vectors. A task builds a shard's lower levels.

A query first probes one shard of its most promising cell. Those results narrow its search annulus,
and it is then routed only to the cells that the annulus may still intersect. Queries are sent to a
shard in blocks of bounded size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from rankcast.llm import gnat
from rankcast.llm.batches import flatten_list_column
from rankcast.llm.frames import lottery
from rankcast.llm.words import expand_group_indices, to_list_array, sizes_to_offsets
from rankcast.session import materialize, get_shuffle_partitions

# Unique key of a query. One vector may be queried with several score ranges, each with its own tag.
QUERY_KEY = ("id", "tag")

# The root's split points and ranges are serialized with every task, so their number is capped.
_MAX_CELLS = 256

# Number of queries that traverse a shard's tree together.
_QUERY_BATCH_SIZE = 4096

_RESULT_SCHEMA = pa.schema(dict.fromkeys((*QUERY_KEY, "found_id", "score"), pa.int64()))


@dataclass(frozen=True)
class TreeShape:
    """Size limits that bound task memory. They do not affect results."""

    fanout: int = 16
    leaf_size: int = 256
    shard_rows: int = 32_768
    block_queries: int = 32_768


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. ``rows`` has a ``cell`` column, and ``shards`` is the shard count per cell."""

    rows: DataFrame
    space: gnat.VectorSpace
    root: gnat.Splits
    shards: Sequence[int]
    shape: TreeShape

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per query, as ``found_id`` with their ``score`` and ``rank``.

        ``queries`` has ``id``, ``tag``, ``label``, ``vector`` and the inclusive integer score
        bounds ``low`` and ``high``. Rows are filtered and ordered as in ``TopKRangeSearch``.
        """
        routed_df = self._routed(queries).filter(size("cells") > 0).drop("cells")
        queries = materialize(routed_df.withColumnRenamed("likeliest", "home"))
        probe_shard = _assign_cell_partition("id", self.shards, "home")
        probe_df = queries.withColumns({"cell": col("home"), "shard": probe_shard})
        probe_results_df = materialize(self._search_shards(probe_df, k, same_label))

        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        narrowed_df = queries.join(
            probe_results_df.groupBy(*QUERY_KEY).agg(kth_score), list(QUERY_KEY), "left"
        )
        narrowed_df = narrowed_df.withColumn("low", greatest("low", "floor")).drop(
            "floor"
        )
        remaining_df = (
            materialize(self._routed(narrowed_df))
            .withColumn("cell", explode("cells"))
            .withColumn(
                "shard", explode(sequence(lit(0), _lookup_by_cell(self.shards) - 1))
            )
            .filter((col("cell") != col("home")) | (col("shard") != probe_shard))
        )
        candidates_df = probe_results_df.union(
            self._search_shards(remaining_df, k, same_label)
        )
        rank_window = Window.partitionBy(*QUERY_KEY).orderBy(desc("score"), "found_id")
        return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    def _routed(self, queries: DataFrame) -> DataFrame:
        """Add the ``cells`` that each query's annulus may intersect, and the ``likeliest`` cell."""
        space, root = self.space, self.root

        @arrow_udf("cells array<int>, likeliest int")
        def route(vectors: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
            query_matrix = _to_padded_matrix(vectors, space)
            annuli = space.annuli(
                gnat.squared_norms(query_matrix), low.to_numpy(), high.to_numpy()
            )
            bounds = root.reach(space.level(query_matrix))
            intersects = bounds.meets(annuli)
            cells = to_list_array(
                sizes_to_offsets(intersects.sum(1)),
                np.nonzero(intersects)[1].astype(np.int32),
            )
            best_cells = pa.array(bounds.likeliest(annuli), pa.int32())
            return pa.StructArray.from_arrays(
                [cells, best_cells], ["cells", "likeliest"]
            )

        # Mark the UDF nondeterministic, or Spark would re-evaluate it for a filter on its result.
        routes = route.asNondeterministic()("vector", "low", "high")
        return queries.withColumn("route", routes).select(*queries.columns, "route.*")

    def _search_shards(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each query's top ``k`` rows in every ``cell`` and ``shard`` it is routed to."""
        space, shape = self.space, self.shape

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            results = [_RESULT_SCHEMA.empty_table()]
            if len(shard) and len(query_block):
                rows = _to_labelled_vectors(shard, space)
                lifted_vectors = space.lifted(rows.vectors)
                row_indices = np.arange(len(shard))
                tree = gnat.build_subtree(
                    lifted_vectors, row_indices, shape.fanout, shape.leaf_size
                )
                for batch in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                    score_range = (batch["low"].to_numpy(), batch["high"].to_numpy())
                    query_vectors = _to_labelled_vectors(batch, space)
                    search = gnat.TopKRangeSearch(
                        space, rows, query_vectors, score_range, k, same_label
                    )
                    search.visit(tree, np.arange(len(batch)))
                    results.append(_build_result_table(batch, search))
            return pa.concat_tables(results)

        block_counts = [0] * len(self.shards)
        for cell, num_queries in queries.groupBy("cell").count().collect():
            block_counts[cell] = math.ceil(
                num_queries / self.shards[cell] / shape.block_queries
            )
        queries = queries.withColumn(
            "block", _assign_cell_partition(struct(*QUERY_KEY), block_counts)
        )
        replicated_df = (
            self.rows.filter(_lookup_by_cell(block_counts) > 0)
            .withColumn("shard", _assign_cell_partition("id", self.shards))
            .withColumn(
                "block", explode(sequence(lit(0), _lookup_by_cell(block_counts) - 1))
            )
        )
        # Tiles are small but compute-heavy, so repartition explicitly to prevent coalescing.
        tile_key = ("cell", "shard", "block")
        num_tiles = int(np.dot(block_counts, self.shards))
        num_partitions = max(
            min(get_shuffle_partitions(queries.sparkSession), num_tiles),
            num_tiles // 4,
            1,
        )
        grouped_inputs = (
            df.select(*tile_key, "id", "label", "vector", *extra_cols)
            .repartition(num_partitions, *tile_key)
            .groupBy(*tile_key)
            for df, extra_cols in (
                (replicated_df, ()),
                (queries, ("tag", "low", "high")),
            )
        )
        output_schema = "id bigint, tag bigint, found_id bigint, score bigint"
        return (
            next(grouped_inputs)
            .cogroup(next(grouped_inputs))
            .applyInArrow(search_shard, output_schema)
        )


def squared_norm(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def build_index(vectors: DataFrame, shape: TreeShape = TreeShape()) -> VectorIndex:
    """Index every row of a materialized DataFrame with a unique ``id``, ``label`` and ``vector``.

    All three columns must be integer-valued and non-null, and there must be at least one row. Only
    the root's split points come from a sample, of three rows per cell.
    """
    num_rows, dimensions, max_squared_norm = vectors.agg(
        count("*"), F.max(size("vector")), F.max(squared_norm("vector"))
    ).first()
    space = gnat.VectorSpace(dimensions, math.sqrt(max_squared_norm))
    num_cells = min(max(shape.fanout, num_rows // shape.shard_rows), _MAX_CELLS)
    sample = vectors.orderBy(lottery("id"), "id").limit(3 * num_cells).toArrow()
    split_points = gnat.sample_farthest_points(
        space.lifted(_to_padded_matrix(sample["vector"], space)), num_cells
    )

    def compute_split_distances(column: pa.Array) -> np.ndarray:
        return gnat.pairwise_distances(
            space.lifted(_to_padded_matrix(column, space)), split_points
        )

    @arrow_udf("int")
    def find_nearest_split(column: pa.Array) -> pa.Array:
        return pa.array(compute_split_distances(column).argmin(1), pa.int32())

    def compute_distance_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_dist, max_dist = _init_empty_ranges(len(split_points))
        for batch in batches:
            cells = batch["cell"].to_numpy()
            distances = compute_split_distances(batch["vector"])
            np.minimum.at(min_dist.T, cells, distances)
            np.maximum.at(max_dist.T, cells, distances)
        indices = np.flatnonzero(np.isfinite(min_dist))
        yield pa.record_batch(
            {
                "at": indices,
                "low": min_dist.flat[indices],
                "high": max_dist.flat[indices],
            }
        )

    assigned_df = materialize(vectors.withColumn("cell", find_nearest_split("vector")))
    partial_ranges_df = assigned_df.mapInArrow(
        compute_distance_ranges, "at bigint, low double, high double"
    )
    indices, low, high = (
        partial_ranges_df.groupBy("at")
        .agg(F.min("low"), F.max("high"))
        .toArrow()
        .columns
    )
    min_dist, max_dist = _init_empty_ranges(len(split_points))
    min_dist.flat[indices.to_numpy()], max_dist.flat[indices.to_numpy()] = (
        low.to_numpy(),
        high.to_numpy(),
    )
    cell_sizes = dict(assigned_df.groupBy("cell").count().collect())
    shard_counts = [
        math.ceil(cell_sizes.get(cell, 1) / shape.shard_rows)
        for cell in range(len(split_points))
    ]
    return VectorIndex(
        assigned_df,
        space,
        gnat.Splits(split_points, min_dist, max_dist),
        shard_counts,
        shape,
    )


def _init_empty_ranges(num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full((num_cells, num_cells), np.inf), np.full(
        (num_cells, num_cells), -np.inf
    )


def _lookup_by_cell(values: Sequence[int], cell_col: str = "cell") -> Column:
    return lit(list(values))[col(cell_col)]


def _assign_cell_partition(
    key: Column | str, partition_counts: Sequence[int], cell_col: str = "cell"
) -> Column:
    """Hash ``key`` to one of the partitions of the row's cell."""
    return pmod(xxhash64(key), _lookup_by_cell(partition_counts, cell_col)).cast("int")


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, space: gnat.VectorSpace
) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    sizes, values = flatten_list_column(vectors)
    matrix = np.zeros((len(sizes), space.dimensions), np.int32)
    matrix[expand_group_indices(sizes)] = values
    return matrix


def _to_labelled_vectors(
    rows: pa.Table | pa.RecordBatch, space: gnat.VectorSpace
) -> gnat.LabelledVectors:
    ids = rows["id"].to_numpy()
    labels = rows["label"].to_numpy()
    return gnat.LabelledVectors(ids, labels, _to_padded_matrix(rows["vector"], space))


def _build_result_table(
    queries: pa.RecordBatch, search: gnat.TopKRangeSearch
) -> pa.Table:
    hit_indices = np.nonzero(search.scores > gnat.LOWEST)
    keys = [queries[name].take(hit_indices[0]) for name in QUERY_KEY]
    return pa.table(
        [*keys, search.ids[hit_indices], search.scores[hit_indices]],
        schema=_RESULT_SCHEMA,
    )
