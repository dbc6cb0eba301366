"""Distributed connected components of an edge list. No component is collected on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from rankcast.llm.frames import fits_broadcast, skew_join
from rankcast.session import materialize


def connected_components(
    edges: DataFrame, initial_forest: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, root)`` for every non-root vertex, where a component's root is its smallest id.

    ``edges`` is a materialized table of two id columns, and ``initial_forest`` an earlier result to
    extend. Each round hooks every root onto its smallest neighbour, compresses paths by pointer
    jumping, and drops edges within a tree. The numbers of rounds and jumps are logarithmic. Rows
    hold only two ids and shuffles are salted, so heavily skewed component sizes are supported.
    """
    edges = edges.toDF("left", "right")
    forest = (
        edges.toDF("id", "root").limit(0) if initial_forest is None else initial_forest
    )
    edges = (
        edges.filter("left != right")
        if initial_forest is None
        else _find_cross_component_edges(edges, forest)
    )
    while not edges.isEmpty():
        parent_pointers = edges.groupBy(greatest("left", "right")).agg(
            F.min(least("left", "right"))
        )
        forest = _compress_paths(forest.union(parent_pointers))
        edges = _find_cross_component_edges(edges, forest)
    return forest


def with_roots(
    df: DataFrame,
    forest: DataFrame,
    id_col: str,
    root_col: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Set ``root_col`` to the root of each row's id. An id without edges is its own root.

    If ``id_col`` may be skewed, pass a column that varies within an id as ``spread_by``. The join
    is then salted by that column, unless the forest is small enough to broadcast.
    """
    roots = forest.toDF(id_col, "found_root")
    if spread_by is None or fits_broadcast(roots):
        joined = df.join(roots, id_col, "left")
    else:
        joined = skew_join(df, roots, id_col, "left", spread_by=spread_by)
    return joined.withColumn(root_col, coalesce("found_root", id_col)).drop(
        "found_root"
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    while True:
        with_grandparents = materialize(
            with_roots(forest, forest, "root", "further", spread_by="id")
        )
        forest = with_grandparents.select("id", col("further").alias("root"))
        if with_grandparents.filter("further != root").isEmpty():
            return forest


def _find_cross_component_edges(edges: DataFrame, forest: DataFrame) -> DataFrame:
    edges = with_roots(edges, forest, "left", "left_root", spread_by="right")
    edges = with_roots(edges, forest, "right", "right_root", spread_by="left")
    edges = edges.selectExpr("left_root AS left", "right_root AS right")
    return materialize(edges.filter("left != right").distinct())
