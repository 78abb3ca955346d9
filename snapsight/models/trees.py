"""Decision trees stored as node arrays, for vectorized traversal of batches of rows."""

import json
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, greatest, lit, struct, when

from snapsight.sources.literals import create_small_dataframe
from snapsight.workspace import new_scratch_path

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row goes to node ``right - 1`` if feature ``slot`` is at most the threshold ``border``, and to
# ``right`` otherwise. A leaf's ``right`` points to itself and its ``border`` is NaN. ``classes``
# holds the weighted negative and positive counts of the node's training ``rows``.
NODE_DTYPE = np.dtype(
    [
        ("slot", "i4"),
        ("right", "i4"),
        ("border", "f8"),
        ("rows", "i8"),
        ("classes", "f8", 2),
    ]
)

_MLLIB_PACKAGE = "org.apache.spark.ml.classification"


class FittedForest(RandomForestClassificationModel):
    """An MLlib forest model that creates the Python wrappers for its trees lazily.

    PySpark reads every attribute that is not a plain property while it looks for parameters. For
    ``trees`` that costs about 60 JVM calls per tree, or seconds per fit.
    """

    @property
    def trees(self):
        return super().trees


def make_leaves(class_counts: np.ndarray, offset: int = 0) -> np.ndarray:
    """Create one leaf per pair of class counts, with node indices starting at ``offset``."""
    leaves = np.zeros(len(class_counts), NODE_DTYPE)
    leaves["border"], leaves["rows"], leaves["classes"] = (
        np.nan,
        class_counts.sum(axis=1),
        class_counts,
    )
    leaves["right"] = offset + np.arange(len(class_counts))
    return leaves


def nodes_by_level(tree: np.ndarray) -> list[np.ndarray]:
    """Return the reachable node indices per level, from the root down, with siblings adjacent."""
    levels = [np.array([0])]
    while len(parents := levels[-1][tree["right"][levels[-1]] != levels[-1]]):
        levels.append((tree["right"][parents, None] - [1, 0]).ravel())
    return levels


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert one or more equal-length arrays to a matrix of shape (features, rows)."""
    return np.ascontiguousarray(
        features.flatten().to_numpy().reshape(len(features), -1).T
    )


def traverse_tree(
    tree: np.ndarray,
    depth: int,
    matrix: np.ndarray,
    rows: np.ndarray,
    start: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the nodes that ``rows`` of a feature matrix reach ``depth`` steps from ``start``."""
    feature_offsets = tree["slot"].astype(np.intp) * matrix.shape[1]
    thresholds = tree["border"].copy()
    right = tree["right"].astype(np.intp)
    nodes = np.full(len(rows), start, np.intp)
    for _ in range(depth):
        matrix_idx = feature_offsets.take(nodes)
        matrix_idx += rows
        goes_left = matrix.take(matrix_idx) <= thresholds.take(nodes)
        nodes = right.take(nodes)
        nodes -= goes_left
    return nodes


def votes(spark: SparkSession, trees: Sequence[np.ndarray], features: Column) -> Column:
    """Return a struct of ``negative`` and ``positive`` leaf probabilities, summed over trees."""
    probs = (
        tree["classes"] / tree["classes"].sum(axis=1, keepdims=True) for tree in trees
    )
    depths = (len(nodes_by_level(tree)) - 1 for tree in trees)
    broadcast_trees = spark.sparkContext.broadcast(
        list(zip(trees, depths, map(np.nan_to_num, probs)))
    )

    @arrow_udf("negative double, positive double")
    def count_votes(batch: pa.Array) -> pa.Array:
        rows = np.arange(len(batch))
        sums = np.zeros((len(batch), 2))
        if len(batch):
            matrix = to_feature_matrix(batch)
            for tree, depth, node_probs in broadcast_trees.value:
                sums += node_probs.take(
                    traverse_tree(tree, depth, matrix, rows), axis=0
                )
        return pa.StructArray.from_arrays(list(sums.T.copy()), ["negative", "positive"])

    return count_votes(features)


def prune_tree(tree: np.ndarray) -> np.ndarray:
    """Return a copy that collapses subtrees whose leaves all predict one class, as MLlib does."""
    tree = tree.copy()
    right = tree["right"]
    predictions = tree["classes"].argmax(axis=1)
    for level in reversed(nodes_by_level(tree)):
        parents = level[right[level] != level]
        left_child = right[parents] - 1
        right_child = right[parents]
        are_leaves = (right[left_child] == left_child) & (
            right[right_child] == right_child
        )
        redundant = parents[
            are_leaves & (predictions[left_child] == predictions[right_child])
        ]
        right[redundant], tree["border"][redundant] = redundant, np.nan
    return _to_level_order(tree)


def to_mllib(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    num_features: int,
    classifier: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Convert trees to an MLlib model with ``classifier``'s params, via MLlib's on-disk format."""
    path = new_scratch_path(spark, "forest")
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }

    def build_metadata(class_name: str, param_map: dict, **sizes: int) -> str:
        header = {
            "class": f"{_MLLIB_PACKAGE}.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        param_fields = {
            "uid": classifier.uid,
            "paramMap": param_map,
            "defaultParamMap": {},
        }
        return json.dumps({**header, **param_fields, **sizes})

    sizes = {"numFeatures": num_features, "numClasses": 2, "numTrees": len(trees)}
    forest_metadata = build_metadata("RandomForestClassificationModel", params, **sizes)
    create_small_dataframe(
        spark, [{"value": forest_metadata}], "value string"
    ).write.text(f"{path}/metadata")
    tree_metadata = build_metadata("DecisionTreeClassificationModel", {})
    create_small_dataframe(
        spark,
        [
            {"treeID": i, "metadata": tree_metadata, "weights": 1.0}
            for i in range(len(trees))
        ],
        "treeID int, metadata string, weights double",
    ).write.parquet(f"{path}/treesMetadata")
    node_table = pa.concat_tables(map(_to_mllib_nodes, range(len(trees)), trees))
    nodes_df = spark.createDataFrame(node_table.combine_chunks())
    node_data = struct(*nodes_df.columns[1:]).alias("nodeData")
    nodes_df.select("treeID", node_data).coalesce(1).write.parquet(f"{path}/data")
    return load_forest(spark, path)


def load_forest(spark: SparkSession, path: str) -> FittedForest:
    """Load an MLlib forest and its params, bypassing PySpark's loader, which wraps every tree."""
    forest = FittedForest(
        RandomForestClassificationModel.read().session(spark)._jread.load(path)
    )
    forest._transfer_params_from_java()
    return forest


def read_trees(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Read a saved MLlib forest as node arrays. All categorical features must be 0 or 1."""
    split_value = get("nodeData.split.leftCategoriesOrThreshold", 0)
    is_categorical = col("nodeData.split.numCategories") > 0
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID",
        *(f"nodeData.{name}" for name in ("id", "leftChild", "rightChild", "rawCount")),
        col("nodeData.impurityStats").alias("classes"),
        greatest("nodeData.split.featureIndex", lit(0)).alias("slot"),
        when(is_categorical, 0.5).otherwise(split_value).alias("border"),
        (is_categorical & (split_value == 1)).alias("is_mirrored"),
    )
    nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    return [
        _from_mllib_nodes(nodes[root:end])
        for root, end in zip(roots, [*roots[1:], len(nodes)])
    ]


def _from_mllib_nodes(nodes: pa.Table) -> np.ndarray:
    children = np.column_stack(
        [nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()]
    )
    children = np.where(
        nodes["is_mirrored"].to_numpy()[:, None], children[:, ::-1], children
    )
    is_internal = children[:, 0] >= 0
    order = np.append(0, children[is_internal])
    tree = make_leaves(to_feature_matrix(nodes["classes"].combine_chunks()).T)
    tree["slot"], tree["border"] = nodes["slot"].to_numpy(), nodes["border"].to_numpy()
    tree["rows"] = nodes["rawCount"].to_numpy()
    tree["right"] = order.argsort()[
        np.where(is_internal, children[:, 1], tree["right"])
    ]
    return tree[order]


def _to_level_order(tree: np.ndarray) -> np.ndarray:
    reachable = np.concatenate(nodes_by_level(tree))
    new_indices = np.zeros(len(tree), int)
    new_indices[reachable] = np.arange(len(reachable))
    reordered = tree[reachable]
    reordered["right"] = new_indices[reordered["right"]]
    return reordered


def _to_mllib_nodes(number: int, tree: np.ndarray) -> pa.Table:
    """Convert a tree to rows in MLlib's on-disk format, which numbers the nodes in pre-order."""
    right = tree["right"]
    class_counts = tree["classes"]
    left = right - 1
    is_internal = right != np.arange(len(tree))
    parents_by_level = [level[is_internal[level]] for level in nodes_by_level(tree)]
    subtree_sizes = np.ones(len(tree), np.int32)
    ids = np.zeros(len(tree), np.int32)
    for parents in reversed(parents_by_level):
        subtree_sizes[parents] += (
            subtree_sizes[left[parents]] + subtree_sizes[right[parents]]
        )
    for parents in parents_by_level:
        ids[left[parents]] = ids[parents] + 1
        ids[right[parents]] = ids[parents] + 1 + subtree_sizes[left[parents]]

    weight = class_counts.sum(axis=1)
    gini = 2 * class_counts.prod(axis=1) / weight**2
    gain = gini - (gini[left] * weight[left] + gini[right] * weight[right]) / weight
    thresholds = pa.ListArray.from_arrays(
        np.append(0, is_internal.cumsum()), tree["border"][is_internal]
    )
    impurity_stats = pa.ListArray.from_arrays(
        2 * np.arange(len(tree) + 1), class_counts.ravel()
    )
    split = {
        "featureIndex": np.where(is_internal, tree["slot"], -1),
        "leftCategoriesOrThreshold": thresholds,
        "numCategories": np.full(len(tree), -1, np.int32),
    }
    return pa.table(
        {
            "treeID": np.full(len(tree), number, np.int32),
            "id": ids,
            "prediction": class_counts.argmax(axis=1).astype(float),
            "impurity": gini,
            "impurityStats": impurity_stats,
            "rawCount": tree["rows"].copy(),
            "gain": np.where(is_internal, gain, -1.0),
            "leftChild": np.where(is_internal, ids[left], -1),
            "rightChild": np.where(is_internal, ids[right], -1),
            "split": pa.StructArray.from_arrays(list(split.values()), list(split)),
        }
    )
