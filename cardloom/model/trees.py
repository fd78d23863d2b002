"""Parse fitted MLlib regression trees into plain data, and prune, serialize and evaluate them."""

import heapq
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.stacking import literal_table

ROOT = 1

_NODE_SCHEMA = (
    "tree int, node int, value double, slot int, threshold double, codes array<int>"
)
_DEBUG_STRING_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)|Predict: (\S+)"
)


@dataclass(frozen=True)
class Node:
    """A leaf with a `value`, or a split on the feature at index `slot`.

    Rows go left if the feature is at most `threshold` or, for a categorical feature, in `codes`.
    """

    value: float | None = None
    slot: int | None = None
    threshold: float | None = None
    codes: list[int] | None = None


# Nodes keyed by ID. The children of node `n` are `2n` and `2n + 1`.
Tree = Mapping[int, Node]


def read_tree(model: DecisionTreeRegressionModel) -> Tree:
    """Parse an MLlib tree from its debug string, since PySpark does not expose the nodes."""
    tree, stack = {}, [ROOT]
    for slot, threshold, codes, value in _DEBUG_STRING_NODE_PATTERN.findall(
        model.toDebugString
    ):
        node_id = stack.pop()
        if value:
            tree[node_id] = Node(float(value))
            continue
        if threshold:
            tree[node_id] = Node(slot=int(slot), threshold=float(threshold))
        else:
            tree[node_id] = Node(
                slot=int(slot), codes=[int(float(c)) for c in codes.split(",")]
            )
        stack += [2 * node_id + 1, 2 * node_id]
    if stack or len(tree) != model.numNodes:
        raise RuntimeError(
            "this version of MLlib describes its trees in an unknown way"
        )
    return tree


def goes_left(node: Node) -> str:
    """Return a SQL predicate on the `bins` array that matches rows going to the left child."""
    condition = (
        f"IN ({', '.join(map(str, node.codes))})"
        if node.codes
        else f"<= {node.threshold!r}D"
    )
    return f"bins[{node.slot}] {condition}"


def leaf_sql(
    tree: Tree,
    test: Callable[[Node], str],
    leaf_exprs: Mapping[int, str],
    node_id: int = ROOT,
) -> str:
    """Build SQL that selects a row's leaf expression. `test` returns each left-branch predicate."""
    node = tree[node_id]
    if node.slot is None:
        return leaf_exprs[node_id]
    left, right = (
        leaf_sql(tree, test, leaf_exprs, 2 * node_id + side) for side in (0, 1)
    )
    return f"if({test(node)}, {left}, {right})"


def leaves(tree: Tree) -> dict[int, float]:
    """Return the leaf values keyed by node ID."""
    return {node_id: node.value for node_id, node in tree.items() if node.slot is None}


def scale_tree(tree: Tree, factor: float) -> Tree:
    """Return the tree with every leaf value multiplied by `factor`."""
    return {
        **tree,
        **{node_id: Node(value * factor) for node_id, value in leaves(tree).items()},
    }


def prune_tree(tree: Tree, leaf_counts: Mapping[int, int], limit: int) -> Tree:
    """Prune a tree to at most `limit` leaves, greedily keeping the highest-gain splits.

    The result matches the tree that leaf-wise (best-first) rather than level-wise growth produces.
    """
    counts = dict(leaf_counts)
    means = leaves(tree)
    gains = {}
    for node_id in sorted(tree.keys() - means.keys(), reverse=True):
        left, right = 2 * node_id, 2 * node_id + 1
        counts[node_id] = counts[left] + counts[right]
        means[node_id] = (
            means[left] * counts[left] + means[right] * counts[right]
        ) / counts[node_id]
        gains[node_id] = (
            (means[left] - means[right]) ** 2
            * counts[left]
            * counts[right]
            / counts[node_id]
        )

    pruned = {ROOT: Node(means[ROOT])}
    split_heap = [(0.0, ROOT)]
    for _ in range(min(limit - 1, len(gains))):
        _, node_id = heapq.heappop(split_heap)
        pruned[node_id] = tree[node_id]
        for child in (2 * node_id, 2 * node_id + 1):
            pruned[child] = Node(means[child])
            if child in gains:
                heapq.heappush(split_heap, (-gains[child], child))
    return pruned


def unbin_thresholds(tree: Tree, edges: Sequence[Sequence[float]]) -> Tree:
    """Convert a tree's split thresholds from bin indices to raw feature values."""
    return {
        node_id: (
            node
            if node.threshold is None
            else replace(node, threshold=edges[node.slot][int(node.threshold)])
        )
        for node_id, node in tree.items()
    }


def trees_to_dataframe(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Serialize trees to a DataFrame with one row per node."""
    rows = [
        (t, n, *astuple(node))
        for t, tree in enumerate(trees)
        for n, node in tree.items()
    ]
    return literal_table(spark, rows, _NODE_SCHEMA)


def trees_from_dataframe(nodes_df: DataFrame) -> list[Tree]:
    """Deserialize trees from the output of `trees_to_dataframe`."""
    trees = {}
    for row in nodes_df.toArrow().to_pylist():
        tree = trees.setdefault(row.pop("tree"), {})
        node_id = row.pop("node")
        tree[node_id] = Node(**row)
    return [trees[index] for index in sorted(trees)]


def forest_sums(
    forests: Sequence[Sequence[Tree]], features: Column, only: Column | None = None
) -> Column:
    """Return an array with the sum of each forest's tree predictions for a feature vector.

    If `only` holds a forest index, just that forest is evaluated for the row; other sums are 0.

    Thousands of trees are too many for one SQL expression, so a UDF evaluates them in batches with
    NumPy. The UDF does not depend on this package, so executors do not need it installed.
    """
    raw_forests = [
        [{n: astuple(node) for n, node in tree.items()} for tree in forest]
        for forest in forests
    ]

    def add_predictions(
        tree: dict, matrix: np.ndarray, row_indices: np.ndarray, sums: np.ndarray
    ) -> None:
        stack = [(ROOT, row_indices)]
        while stack:
            node_id, rows = stack.pop()
            value, slot, threshold, codes = tree[node_id]
            if slot is None:
                sums[rows] += value
                continue
            feature_values = matrix[rows, slot]
            left_mask = (
                np.isin(feature_values, codes) if codes else feature_values <= threshold
            )
            stack += [
                (2 * node_id, rows[left_mask]),
                (2 * node_id + 1, rows[~left_mask]),
            ]

    def predict_batch(vectors: pa.Array, forest_indices: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        sums = np.zeros((len(matrix), len(raw_forests)))
        for index, forest in enumerate(raw_forests):
            row_indices = np.flatnonzero(
                forest_indices.fill_null(index).to_numpy() == index
            )
            for tree in forest:
                add_predictions(tree, matrix, row_indices, sums[:, index])
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * len(raw_forests), sums.ravel()
        )

    return F.arrow_udf(predict_batch, "array<double>")(
        vector_to_array(features), F.lit(only).cast("int")
    )
