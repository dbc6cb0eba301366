"""Trees that were grown from binned rows, as MLlib models, which score rows without Python."""

import json
import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql.functions import array, array_compact, col, lit, struct

from rankcast.models.base import FEATURE_VECTOR_COL, TrainingSet
from rankcast.session import new_scratch_dir, create_local_df
from rankcast.sources.folders import Folder


class Tree(NamedTuple):
    """The splits with the squared error that each removes, and per node its value and weight."""

    splits: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    weights: np.ndarray


def build_mllib_model(
    kind: type[Transformer], trees: Sequence[Tree], training: TrainingSet, **params: int
) -> Transformer:
    """MLlib takes finished trees only from a saved model, so they are written as one."""
    spark = training.rows.sparkSession
    uid = f"trees_{uuid.uuid4().hex[:12]}"
    columns = {
        "featuresCol": FEATURE_VECTOR_COL,
        "labelCol": training.label,
        "weightCol": "weight",
    }

    def metadata(name: str, **own: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": uid,
                "paramMap": {"impurity": "variance", **columns, **own},
                "defaultParamMap": {},
                "numFeatures": len(training.features),
                "numTrees": len(trees),
            }
        )

    path = new_scratch_dir(spark)
    of_tree = metadata("DecisionTreeRegressionModel")
    of_model = metadata(kind.__name__, **params)
    create_local_df(spark, [(of_model,)], "value string").write.text(f"{path}/metadata")
    Folder(spark, path).remove_at_exit()
    listed = [(number, of_tree, 1.0) for number in range(len(trees))]
    listed = create_local_df(
        spark, listed, "treeID int, metadata string, weights double"
    )
    listed.coalesce(1).write.parquet(f"{path}/treesMetadata")

    thresholds = training.binned.thresholds
    nodes = pa.concat_tables(
        _build_node_table(*numbered, thresholds) for numbered in enumerate(trees)
    )
    # Neither scores nor importances need a node's variance or number of rows, so none is summed.
    unknown = lit(math.nan)
    node = struct(
        *("id", "prediction", unknown.alias("impurity")),
        array("weight", col("weight") * col("prediction"), unknown).alias(
            "impurityStats"
        ),
        *(lit(-1).cast("bigint").alias("rawCount"), "gain", "leftChild", "rightChild"),
        struct(
            "featureIndex",
            array_compact(array("threshold")).alias("leftCategoriesOrThreshold"),
            lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    saved = spark.createDataFrame(nodes.combine_chunks()).select(
        "treeID", node.alias("nodeData")
    )
    saved.coalesce(1).write.parquet(f"{path}/data")
    return kind.load(path)


def _build_node_table(
    number: int, tree: Tree, thresholds: Sequence[np.ndarray]
) -> pa.Table:
    count, (parted, feature, last) = len(tree.values), tree.splits.T

    def of_splits(values: Sequence[float], kind: type) -> np.ndarray:
        column = np.full(count, -1, kind)
        column[parted] = values
        return column

    features = of_splits(feature, np.int32)
    cuts = of_splits([thresholds[own][at] for own, at in zip(feature, last)], float)
    return pa.table(
        {
            "treeID": np.full(count, number, np.int32),
            "id": np.arange(count, dtype=np.int32),
            "prediction": tree.values,
            "weight": tree.weights,
            "gain": of_splits(tree.gains / tree.weights[parted], float),
            "leftChild": of_splits(np.arange(1, count, 2), np.int32),
            "rightChild": of_splits(np.arange(2, count, 2), np.int32),
            "featureIndex": features,
            "threshold": pa.array(cuts, mask=features < 0),
        }
    )
