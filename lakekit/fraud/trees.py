"""Regression trees over binned features, and their conversion to a Spark ML model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from lakekit.session import new_scratch_path
from lakekit.sources.datasets import create_summary_df

# Sentinel that indexes the last bin of the last feature. No value exceeds it, so all rows go left.
NO_SPLIT = -1

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class Bins:
    """Bins indexed consecutively across features, each with a `feature` index and `upper` bound."""

    def __init__(self, bin_edges: Sequence[np.ndarray]):
        bin_counts = [len(edges) + 1 for edges in bin_edges]
        self.starts = np.cumsum([0, *bin_counts])
        self.feature = np.repeat(np.arange(len(bin_counts)), bin_counts)
        self.upper = np.concatenate([np.append(edges, np.inf) for edges in bin_edges])

    @property
    def feature_count(self) -> int:
        return len(self.starts) - 1

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index within its feature. `values` has one row per feature."""
        upper_bounds = np.split(self.upper, self.starts[1:-1])
        return np.array(list(map(np.searchsorted, upper_bounds, values)), np.uint8)


@dataclass(frozen=True)
class Tree:
    """A tree in level order: rows above bin `splits[n]` go to node 2n + 2, the rest to 2n + 1.

    `values` holds each bottom-level node's contribution to a row's margin.
    """

    splits: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    gains: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    values: np.ndarray | None = None

    @property
    def depth(self) -> int:
        return len(self.splits).bit_length()

    def level(self, depth: int) -> np.ndarray:
        return self.splits[2**depth - 1 : 2 ** (depth + 1) - 1]

    def leaves(self) -> np.ndarray:
        """Return the reachable leaves as indices into the bottom level, counted from the left."""
        nodes = np.zeros(1, np.intp)
        for depth in range(self.depth):
            nodes = np.concatenate(
                [2 * nodes, 2 * nodes[self.level(depth)[nodes] != NO_SPLIT] + 1]
            )
        return nodes


def to_spark_model(
    spark: SparkSession, trees: list[Tree], bins: Bins
) -> GBTClassificationModel:
    """Convert the trees to a Spark ML model, so that scoring runs entirely in the JVM.

    Spark ML only accepts prebuilt trees from a saved model, so they are written to the shared
    scratch directory and loaded back.
    """

    def build_metadata(class_name: str, **extra: int) -> str:
        ids = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": class_name.rpartition(".")[2],
        }
        param_maps = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            {**ids, "timestamp": 0, "sparkVersion": "4.1.0", **param_maps, **extra}
        )

    sizes = {"numFeatures": bins.feature_count, "numTrees": len(trees)}
    model_metadata = [
        {"value": build_metadata("classification.GBTClassificationModel", **sizes)}
    ]
    tree_metadata = {
        "metadata": build_metadata("regression.DecisionTreeRegressionModel"),
        "weights": 1.0,
    }
    tree_rows = [{"treeID": tree_id, **tree_metadata} for tree_id in range(len(trees))]
    node_rows = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, bins)
    ]
    model_path = new_scratch_path(spark, "trees")
    create_summary_df(spark, model_metadata, "value string").write.text(
        f"{model_path}/metadata"
    )
    trees_df = create_summary_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    trees_df.write.parquet(f"{model_path}/treesMetadata")
    create_summary_df(spark, node_rows, _NODE_SCHEMA).write.parquet(
        f"{model_path}/data"
    )
    return GBTClassificationModel.load(model_path)


def _serialize_nodes(tree: Tree, bins: Bins) -> list[dict]:
    """Serialize nodes in preorder, each with weight 1 as gains are already summed over rows."""
    nodes = []

    def add_subtree(index: int) -> int:
        while index < len(tree.splits) and tree.splits[index] == NO_SPLIT:
            index = 2 * index + 1
        node = {
            "id": len(nodes),
            "impurity": 0.0,
            "impurityStats": [1.0, 0.0, 0.0],
            "rawCount": 1,
        }
        nodes.append(node)
        if index < len(tree.splits):
            feature = bins.feature[tree.splits[index]]
            threshold = [bins.upper[tree.splits[index]]]
            node.update(prediction=0.0, gain=float(tree.gains[index]))
            node.update(
                leftChild=add_subtree(2 * index + 1),
                rightChild=add_subtree(2 * index + 2),
            )
        else:
            feature, threshold = -1, []
            node.update(prediction=tree.values[index - len(tree.splits)], gain=-1.0)
            node.update(leftChild=-1, rightChild=-1)
        node["split"] = (int(feature), threshold, -1)
        return node["id"]

    add_subtree(0)
    return nodes
