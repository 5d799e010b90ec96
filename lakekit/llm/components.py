"""Connected components for arbitrarily large graphs, using contraction in bounded-size tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.staging import Store
from lakekit.llm.tasks import prepare_workers
from lakekit.llm.words import mix64

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, store: Store, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to `root`, its component's representative node.

    Each task contracts its partition of the edges into stars. The roots of stars that share a node
    are connected, and this smaller graph is contracted recursively. Roots are chosen by hash, so
    even a long chain shrinks by a constant fraction per level. The edges of high-degree nodes are
    distributed evenly across partitions.
    """
    prepare_workers(edges.sparkSession)
    edges = store(edges.select("a", "b"))
    num_partitions = math.ceil(edges.count() / links_per_task)
    partitioned_edges = (
        edges.repartition(num_partitions) if num_partitions > 1 else edges.coalesce(1)
    )
    stars = store(
        partitioned_edges.mapInArrow(
            _contract_to_stars, "node bigint, root bigint, priority bigint"
        )
    )
    if num_partitions <= 1:
        return stars.select("node", "root")
    parents = store(
        stars.groupBy("node").agg(F.min_by("root", "priority").alias("parent"))
    )
    cross_star_edges = stars.join(parents, "node").filter(
        F.col("root") != F.col("parent")
    )
    contracted_edges = (
        cross_star_edges.select("root", "parent").toDF("a", "b").distinct()
    )
    roots = connected_components(contracted_edges, store, links_per_task)
    return store(
        replace_with_roots(parents, "parent", roots).withColumnRenamed("parent", "root")
    )


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving isolated nodes unchanged."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(df.columns)


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable via edges (`a`, `b`) for each node in `range(num_nodes)`."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"], batch["b"]], axis=1).ravel() for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints)
    priorities, first_indices, local_ids = np.unique(
        mix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_local_roots(len(first_indices), local_ids[::2], local_ids[1::2])
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )
