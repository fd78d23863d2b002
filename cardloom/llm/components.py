"""Connected components of an edge list, computed by iterative graph contraction.

Each task finds the components of its local edges. Every node is then assigned the lowest-ranked
root proposed by any task, and the edges between different roots form the next, smaller graph.
Roots are ranked by a hash that is reseeded each iteration, so even a long chain shrinks by a
constant factor per iteration. No task needs to hold an entire component or all edges of a node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.skew import find_hot_keys, salted_join
from cardloom.llm.words import mix64
from cardloom.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (`node`, `other`: non-null bigints) to its component's `root`.

    The root is an arbitrary member of the component. Edges are undirected and may be duplicated.
    """
    edges = materialize_as_parquet(edges.select("node", "other"), "links")
    iterations = []
    while not iterations or not edges.isEmpty():
        assignments = materialize_as_parquet(
            _select_best_roots(edges, seed=len(iterations)), "moves"
        )
        hot_keys = find_hot_keys(assignments, "node")
        iterations.append((assignments.select("node", "root"), hot_keys))
        edges = materialize_as_parquet(_contract_edges(edges, *iterations[-1]), "links")

    roots, _ = iterations.pop()
    for assignments, hot_keys in reversed(iterations):
        children = assignments.select(
            F.col("node").alias("follower"), F.col("root").alias("node")
        )
        roots = salted_join(
            children, roots, "node", hot_keys, F.col("follower"), "left"
        ).select(
            F.col("follower").alias("node"), F.coalesce("root", "node").alias("root")
        )
    return roots


def find_local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index reachable from each node via the edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _select_best_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its new `root` and an upper bound on the `rows` that join to it."""
    symmetric_edges = edges.union(edges.select("other", "node")).hint(
        "rebalance", "node"
    )
    candidates = symmetric_edges.mapInArrow(
        partial(_propose_roots, seed),
        "node bigint, root bigint, rank bigint, rows bigint",
    )
    return candidates.groupBy("node").agg(
        F.min_by("root", "rank").alias("root"), F.sum("rows").alias("rows")
    )


def _propose_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        ranks, first_indices, local_ids = np.unique(
            mix64(endpoints.view(np.uint64) + np.uint64(seed)).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = find_local_roots(*np.split(local_ids, 2), len(nodes))
        row_counts = np.bincount(np.concatenate([local_ids, roots]))
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[roots],
                "rank": ranks[roots],
                "rows": row_counts,
            }
        )


def _contract_edges(
    edges: DataFrame, assignments: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Replace each endpoint with its root, dropping self-loops and duplicate edges."""
    for _ in ("node", "other"):
        edges = salted_join(
            edges, assignments, "node", hot_keys, F.col("other")
        ).select(F.col("other").alias("node"), F.col("root").alias("other"))
    sorted_endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*sorted_endpoints).distinct()
