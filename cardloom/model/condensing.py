"""Fit shallow MLlib trees on pre-aggregated, weighted rows, with the same result as a full fit.

MLlib scans every feature of every row three times before its first split, although only a few
candidate splits can win. This module first builds label histograms per leaf, feature and bin to
rank the candidates, then aggregates rows that fall on the same side of every top candidate. No rows
are dropped, and a tree level is accepted only if the histograms show that no other split could win.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.model import trees
from cardloom.model.inputs import TrainingSet
from cardloom.model.trees import ROOT, Node, Tree

# Deeper trees have so many candidate splits that aggregation barely reduces the row count.
MAX_DEPTH = 3

# MLlib samples features per split. If it samples none of the top features, retry with more.
_TOP_INPUT_COUNTS = (3, 8)
# Gains within this fraction of the largest squared label may differ only by rounding error.
_TIE_TOLERANCE = 1e-13
# Up to this batch size, the row count and label sum can be packed into a single double.
_ROWS_PER_BATCH = 2**14

# (feature index, threshold). Categorical features have no threshold and always keep all categories.
_Split = tuple[int, float | None]


class _SplitCandidate(NamedTuple):
    """A candidate split, its variance reduction, and its left child's row count and label sum."""

    split: _Split
    gain: float
    left: list[float]


def fit_tree(
    estimator: RandomForestRegressor,
    sample_df: DataFrame,
    training: TrainingSet,
    largest_label: float,
) -> Tree | None:
    """Fit a tree with `estimator` on rows with packed `bins` and an integer-valued `label`.

    Return None if a tie or an early leaf requires fitting on the unaggregated rows.
    """
    condenser = _Condenser(estimator, sample_df, training, largest_label)
    tree = condenser.head_start()
    while tree and _depth(tree) < estimator.getMaxDepth():
        tree = condenser.deepened(tree)
    return tree


class _Condenser:
    """Grows one tree using histograms of row counts and label sums per feature and bin."""

    def __init__(
        self,
        estimator: RandomForestRegressor,
        sample_df: DataFrame,
        training: TrainingSet,
        largest_label: float,
    ) -> None:
        self._learner = estimator
        self._sample = sample_df
        self._largest_label = largest_label
        self._layout = training.layout
        self._packing = training.packing
        self._slack = _TIE_TOLERANCE * largest_label**2
        self._bounds = np.cumsum([0, *(len(edges) + 1 for edges in training.edges)])
        (self._totals,) = self._bin_totals({ROOT: Node(0.0)}, [ROOT])
        self._by_input = np.split(self._totals, self._bounds[1:-1])
        self._root_cuts = self._ranked_cuts(self._totals)

    def head_start(self) -> Tree:
        """Grow the first levels in one fit: up to two if MLlib samples the best root feature."""
        feature_fraction = float(self._learner.getFeatureSubsetStrategy())
        slot, threshold = self._root_cuts[0].split if self._root_cuts else (None, None)
        if (
            self._learner.getMaxDepth() < 2
            or feature_fraction <= 0.5
            or threshold is None
        ):
            return {ROOT: Node(0.0)}
        expected = Node(slot=slot, threshold=threshold)
        candidates = {ROOT: self._root_cuts, **self._leaf_cuts(_build_stump(expected))}
        selected = {
            s
            for ranked in candidates.values()
            for s in _select_top_splits(ranked, _TOP_INPUT_COUNTS[0])
        }
        tree = self._fit_merged(2, selected)

        def is_best(node_id: int) -> bool:
            return _is_best_split(
                tree[node_id], candidates[node_id], selected, self._slack
            )

        if not is_best(ROOT):
            return {ROOT: Node(0.0)}
        return (
            tree
            if tree[ROOT] == expected and all(map(is_best, candidates))
            else _build_stump(tree[ROOT])
        )

    def deepened(self, tree: Tree) -> Tree | None:
        """Grow the tree by one level, or return None if aggregated rows cannot determine it."""
        candidates, depth = self._leaf_cuts(tree), _depth(tree) + 1
        if not all(candidates.values()):
            return None
        fixed_nodes = {
            node_id: node for node_id, node in tree.items() if node_id not in candidates
        }
        selected = {(node.slot, node.threshold) for node in fixed_nodes.values()}
        tolerance = self._slack
        for top_k in _TOP_INPUT_COUNTS:
            selected.update(
                s
                for ranked in candidates.values()
                for s in _select_top_splits(ranked, top_k)
            )
            tree = self._fit_merged(depth, selected)
            if any(tree.get(node_id) != node for node_id, node in fixed_nodes.items()):
                return None
            candidates = {
                n: c
                for n, c in candidates.items()
                if not _is_best_split(tree[n], c, selected, tolerance)
            }
            if not candidates:
                return tree
        return None

    def _leaf_cuts(self, tree: Tree) -> dict[int, list[_SplitCandidate]]:
        """Rank each leaf's splits, using histogram subtraction for one leaf on the larger side."""
        root = tree[ROOT]
        if root.slot is None:
            return {ROOT: self._root_cuts}
        bin_counts = self._by_input[root.slot][:, 0]
        left_count = bin_counts[root.codes or slice(int(root.threshold) + 1)].sum()
        *scanned, derived = sorted(
            trees.leaves(tree), reverse=bool(2 * left_count > bin_counts.sum())
        )
        histograms = self._bin_totals(tree, scanned)
        by_leaf = {
            **dict(zip(scanned, histograms, strict=True)),
            derived: self._totals - histograms.sum(axis=0),
        }
        return {
            leaf: self._ranked_cuts(histogram) for leaf, histogram in by_leaf.items()
        }

    def _bin_totals(self, tree: Tree, leaves: Sequence[int]) -> np.ndarray:
        """Compute the row count and label sum per feature and bin for each of the given leaves."""
        bounds = self._bounds
        dtype = self._packing.kind
        num_leaves = len(leaves)
        count_scale = 4.0 * _ROWS_PER_BATCH * self._largest_label

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            # Arrow stores binary values contiguously, which allows a zero-copy read.
            _, offset_buffer, data_buffer = batch["bins"].buffers()
            offsets = np.frombuffer(
                offset_buffer, "i4" if batch["bins"].type == pa.binary() else "i8"
            )
            start, end = offsets[batch["bins"].offset :][[0, len(batch)]]
            bins = np.frombuffer(data_buffer[start:end], dtype).reshape(len(batch), -1)
            leaf_index = batch["place"].to_numpy()
            weight = batch["label"].to_numpy() + count_scale
            sums = []
            for bin_ids, size in zip(bins.T, np.diff(bounds) * num_leaves, strict=True):
                indices = (
                    bin_ids
                    if num_leaves == 1
                    else bin_ids.astype(np.intp) * num_leaves + leaf_index
                )
                sums.append(np.bincount(indices, weight, minlength=size))
            packed_totals = np.concatenate(sums).reshape(-1, num_leaves).T
            counts = np.rint(packed_totals / count_scale)
            return np.stack([counts, packed_totals - counts * count_scale], axis=-1)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((num_leaves, bounds[-1], 2))
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    totals += compute_histograms(batch.slice(start, _ROWS_PER_BATCH))
            yield pa.record_batch({"totals": [totals.tobytes()]})

        leaf_indices = {
            n: str(leaves.index(n) if n in leaves else -1) for n in trees.leaves(tree)
        }
        leaf_index_sql = trees.leaf_sql(tree, self._packing.goes_left, leaf_indices)
        # Coalesce to one partition per core so the collected size does not grow with the row count.
        partials = (
            self._sample.selectExpr("bins", "label", f"{leaf_index_sql} AS place")
            .filter("place >= 0")
            .coalesce(self._sample.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(aggregate_partition, "totals binary")
            .collect()
        )
        zeros = np.zeros(num_leaves * bounds[-1] * 2)
        return sum((np.frombuffer(row.totals) for row in partials), zeros).reshape(
            num_leaves, -1, 2
        )

    def _ranked_cuts(self, totals: np.ndarray) -> list[_SplitCandidate]:
        """Return a leaf's candidate splits that meet the minimum child size, by descending gain."""
        candidates = []
        min_rows = self._learner.getMinInstancesPerNode()
        for slot, (start, end) in enumerate(pairwise(self._bounds)):
            histogram = totals[start:end]
            bins = np.flatnonzero(histogram[:, 0])
            if self._layout.names[slot] in self._layout.levels:
                bins = bins[
                    np.argsort(histogram[bins, 1] / histogram[bins, 0], kind="stable")
                ]
                thresholds = [None] * len(bins)
            else:
                # Each threshold is midway to the next bin that is non-empty in any leaf.
                nonempty_bins = np.flatnonzero(self._by_input[slot][:, 0])
                next_bins = nonempty_bins[
                    np.searchsorted(nonempty_bins, bins[:-1], side="right")
                ]
                thresholds = ((bins[:-1] + next_bins) / 2).tolist()
            left_stats, (count, label_sum) = histogram[bins[:-1]].cumsum(
                axis=0
            ), histogram.sum(axis=0)
            left_count, left_sum = left_stats.T
            gains = (left_sum - left_count * label_sum / count) ** 2 / (
                left_count * (count - left_count)
            )
            valid = np.flatnonzero(
                np.minimum(left_count, count - left_count) >= min_rows
            ).tolist()
            gains, left_stats = gains.tolist(), left_stats.tolist()
            candidates += [
                _SplitCandidate((slot, thresholds[i]), gains[i], left_stats[i])
                for i in valid
            ]
        return sorted(candidates, key=lambda candidate: -candidate.gain)

    def _fit_merged(self, depth: int, selected: Collection[_Split]) -> Tree:
        """Group rows by category and side of each selected split, then fit a weighted tree."""
        layout = self._layout
        packer = self._packing
        thresholds = defaultdict(list)
        for slot, threshold in sorted(
            split for split in selected if split[1] is not None
        ):
            thresholds[slot].append(threshold)
        categorical_slots = list(map(layout.names.index, layout.levels))
        keys = {slot: f"hex({packer.cell(slot)})" for slot in categorical_slots}
        values = {slot: f"int(conv(key_{slot}, 16, 10))" for slot in categorical_slots}
        for slot, slot_thresholds in thresholds.items():
            predicates = (
                packer.goes_left(Node(slot=slot, threshold=t)) for t in slot_thresholds
            )
            keys[slot], values[slot] = (
                " + ".join(f"if({p}, 0, 1)" for p in predicates),
                f"key_{slot}",
            )
        groups = self._sample.groupBy(
            *(F.expr(f"{sql} AS key_{n}") for n, sql in keys.items())
        )
        aggregated_df = groups.agg(
            F.expr("count(*) AS size"), F.expr("sum(label) AS total")
        )

        # MLlib rejects a dataset with fewer rows than a categorical feature has codes.
        max_codes = max(map(layout.code_count, layout.levels), default=0)
        used_codes = max(
            (
                np.count_nonzero(self._by_input[slot][:, 0])
                for slot in categorical_slots
            ),
            default=0,
        )
        if (
            2 * used_codes < max_codes
            and 2 * len(aggregated_df.take(max_codes)) < max_codes
        ):
            return {ROOT: Node(0.0)}

        # Two weighted, consecutive integer labels keep a group's sum exact; its mean would not.
        features_sql = ", ".join(
            values.get(slot, "0") for slot in range(len(layout.names))
        )
        remainder = "pmod(total, size)"
        floor = f"(total - {remainder}) / size"
        weighted_df = aggregated_df.select(
            F.expr(
                f"stack(2, {floor}, size - {remainder}, {floor} + 1, {remainder})"
            ).alias("label", "weight"),
            layout.vector(F.expr(f"array({features_sql})")),
        )
        min_rows = self._learner.getMinInstancesPerNode()
        row_count = self._by_input[0][:, 0].sum()
        estimator = self._learner.copy().setParams(
            maxDepth=depth,
            weightCol="weight",
            minInstancesPerNode=1,
            minWeightFractionPerNode=float((min_rows - 0.5) / row_count),
        )
        return trees.unbin_thresholds(
            trees.read_tree(estimator.fit(weighted_df).trees[0]), thresholds
        )


def _depth(tree: Tree) -> int:
    return max(tree).bit_length() - 1


def _build_stump(root: Node) -> Tree:
    return {ROOT: root, 2 * ROOT: Node(0.0), 2 * ROOT + 1: Node(0.0)}


def _select_top_splits(
    candidates: Sequence[_SplitCandidate], top_k: int
) -> list[_Split]:
    """Return the best split of the `top_k` best features, and of features with an equivalent one.

    Dozens of features can be missing in the same rows, so tie-breaking has to be left to MLlib.
    """
    best_by_slot = {}
    for candidate in candidates:
        best_by_slot.setdefault(candidate.split[0], candidate)
    left_stats = [candidate.left for candidate in best_by_slot.values()][:top_k]
    return [
        candidate.split
        for candidate in best_by_slot.values()
        if candidate.left in left_stats
    ]


def _is_best_split(
    node: Node,
    candidates: Sequence[_SplitCandidate],
    selected: Collection[_Split],
    tolerance: float,
) -> bool:
    """Check whether the split chosen from `selected` would also win among all `candidates`."""

    def is_selected(candidate: _SplitCandidate) -> bool:
        return candidate.split in selected or candidate.split[1] is None

    best = next((c for c in candidates if c.split == (node.slot, node.threshold)), None)
    if best is None or best.gain <= tolerance:
        return False
    tied_or_better = [c for c in candidates if c.gain >= best.gain - tolerance]
    # If a selected split had a higher gain but lost, its feature was not sampled for this node.
    better = (c for c in tied_or_better if c.gain > best.gain + tolerance)
    unsampled_slots = {c.split[0] for c in better if is_selected(c)}
    return all(
        c.split[0] in unsampled_slots or (is_selected(c) and c.left == best.left)
        for c in tied_or_better
    )
