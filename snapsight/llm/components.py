"""Distributed connected components for graphs too large for one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from snapsight.operators.joins import lookup_join
from snapsight.workspace import materialize_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node ``id`` with ``component``, the smallest id in its connected component.

    Edges are (``left``, ``right``) pairs. Component roots (the smallest ids) and isolated nodes
    are omitted from the result.

    Each batch of edges is first contracted to star graphs. Every node then takes its smallest
    neighbour as its parent. In each pointer-jumping iteration, a node is repointed to its
    grandparent and its other edges move to its parent. The edge count never grows, and the
    algorithm converges when only stars rooted at the smallest ids remain.
    """
    pairs = input_edges.select(
        col("left").cast("long"), col("right").cast("long")
    ).dropna()
    edges = materialize_as_parquet(
        pairs.mapInArrow(_contract, "id long, lower long").distinct()
    )
    changed = not edges.isEmpty()
    while changed:
        edges = materialize_as_parquet(_pointer_jump(edges))
        changed = not edges.filter("moved").isEmpty()
    return edges.select("id", col("lower").alias("component"))


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "id"
) -> DataFrame:
    """Add each row's ``component`` by joining on ``node_col``, defaulting to the node's own id."""
    roots = components.select(
        col("id").alias(node_col), col("component").alias("_root")
    )
    joined = lookup_join(df, roots, [node_col])
    return joined.withColumn("component", coalesce("_root", node_col)).drop("_root")


def min_connected_rows(src: np.ndarray, dst: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    root = np.arange(num_rows)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def star_edges(left: pa.Array, right: pa.Array) -> list[np.ndarray]:
    """Contract edges within a task. Return the non-root ids and their components' smallest ids."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[min_connected_rows(*endpoints.reshape(2, -1), len(ids))]
    return [ids[roots < ids], roots[roots < ids]]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(star_edges(*batch.columns), ["id", "lower"])
        for batch in batches
    )


def _pointer_jump(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy(col("id").alias("via")).agg(F.min("lower").alias("parent"))
    parent_edges = parents.select(col("via").alias("id"), col("parent").alias("via"))
    reverse_edges = edges.select(col("lower").alias("id"), col("id").alias("via"))
    endpoints = edges.select(explode(array("id", "lower")).alias("via"))
    joined = lookup_join(
        parent_edges.unionByName(reverse_edges), parents, ["via"], key_source=endpoints
    )
    return (
        joined.withColumn("lower", coalesce("parent", "via"))
        .filter(col("id") != col("lower"))
        .groupBy("id", "lower")
        .agg(F.max(col("parent").isNotNull()).alias("moved"))
    )
