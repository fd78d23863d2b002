"""Training, early stopping, persistence and prediction for a gradient-boosted tree model.

Each round fits one MLlib tree to the current residuals, so metrics are available after every round
without refitting. Training is deterministic for given data and settings, regardless of the cluster:
rows are sampled by a hash of their key, and residuals are quantized to integers so that their sums
are exact in any order.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count, islice
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.model import condensing, trees
from cardloom.model.inputs import InputLayout, TrainingSet
from cardloom.model.settings import TreeSettings
from cardloom.model.trees import ROOT, Node, Tree
from cardloom.workspace import checkpoint

logger = logging.getLogger(__name__)

# Checkpoint the residuals once the trees added since the last checkpoint total this many nodes.
_NODES_PER_CHECKPOINT = 250
# MLlib samples `maxBins` squared rows to find split points, and that count must fit in 32 bits.
_MAX_BINS = 46_340
# Size (rows x features) at which condensing outweighs its job overhead. The tree is unaffected.
_CONDENSE_FROM_CELLS = 10_000_000
# MLlib's approximate per-row overhead, expressed as an equivalent number of features.
_CELLS_PER_ROW = 20
# Total tasks per core across concurrent fits. Oversubscribed because each pauses for query planning.
_SHARED_TASKS_PER_CORE = 1.5
# At this many cells per task, startup overhead is negligible.
_CELLS_PER_SHARED_TASK = 100_000_000


@dataclass(frozen=True)
class BoostedModel:
    """An additive tree ensemble with a `base` score and the layout used to prepare its features."""

    layout: InputLayout
    base: float
    trees: list[Tree]

    def predict(self, features_df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column computed from each row's `features`."""
        score = self.base + trees.forest_sums([self.trees], F.col("features"))[0]
        return features_df.withColumn(name, score)

    def on_inputs(self, layout: InputLayout) -> "BoostedModel":
        """Return the model remapped to `layout`, which must include every feature used in a split."""
        slots = {
            self.layout.names.index(name): slot
            for slot, name in enumerate(layout.names)
        }
        slots[None] = None
        remapped_trees = [
            {
                node_id: replace(node, slot=slots[node.slot])
                for node_id, node in tree.items()
            }
            for tree in self.trees
        ]
        return BoostedModel(layout, self.base, remapped_trees)

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature."""
        slot_counts = Counter(
            node.slot for tree in self.trees for node in tree.values()
        )
        return {
            name: slot_counts[index] for index, name in enumerate(self.layout.names)
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a new folder. Metadata is written last so that a partial save cannot be loaded."""
        nodes = trees.trees_to_dataframe(spark, self.trees)
        nodes.coalesce(1).write.parquet(filesystem.join(folder, "nodes"))
        metadata = {"base": self.base, "inputs": asdict(self.layout)}
        filesystem.write_json(spark, filesystem.join(folder, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        """Load a saved model."""
        metadata = filesystem.read_json(spark, filesystem.join(folder, "model.json"))
        nodes = spark.read.parquet(filesystem.join(folder, "nodes"))
        return cls(
            InputLayout(**metadata["inputs"]),
            metadata["base"],
            trees.trees_from_dataframe(nodes),
        )


@dataclass(frozen=True)
class LearningCurve:
    """Train and validation RMSE after each boosting round."""

    train_rmse: list[float]
    valid_rmse: list[float]

    @property
    def best_round(self) -> int:
        """The earliest round (1-based) with the lowest validation error."""
        return self.valid_rmse.index(min(self.valid_rmse)) + 1

    def rows(self) -> list[tuple[int, float, float]]:
        """Round number, train RMSE and validation RMSE."""
        errors = zip(self.train_rmse, self.valid_rmse, strict=True)
        return [(round_num, *pair) for round_num, pair in enumerate(errors, start=1)]


def find_stopping_round(errors: Sequence[float], patience: int) -> int | None:
    """Return the first round `patience` rounds past the best, or None. Ties are not improvements."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index >= patience:
            return index + 1
    return None


def train_gbt(training: TrainingSet, settings: TreeSettings) -> BoostedModel:
    """Train on all rows for `settings.max_rounds` rounds."""
    booster = _Booster(training, "false", settings)
    ensemble = []
    for round_num, result in enumerate(
        islice(booster.rounds(), settings.max_rounds), start=1
    ):
        logger.info("round %d, train RMSE %.5f", round_num, result.train_rmse)
        ensemble.append(result.tree)
    return BoostedModel(training.layout, booster.base, ensemble)


def train_with_early_stopping(
    training: TrainingSet,
    holdout_sql: str,
    settings: TreeSettings,
    name: str = "model",
    parallelism: int = 1,
) -> tuple[BoostedModel, LearningCurve]:
    """Train until validation RMSE has not improved for `patience` rounds, and keep the best round.

    Rows matching the SQL predicate `holdout_sql` are used for validation instead of training.
    `parallelism` is the number of concurrent fits on the cluster and does not affect the result.
    """
    booster = _Booster(training, holdout_sql, settings, parallelism)
    ensemble = []
    curve = LearningCurve([], [])
    for tree, *errors in islice(booster.rounds(), settings.max_rounds):
        ensemble.append(tree)
        curve.train_rmse.append(errors[0])
        curve.valid_rmse.append(errors[1])
        log_format = "%s: round %d, train RMSE %.5f, validation RMSE %.5f"
        logger.info(log_format, name, len(ensemble), *errors)
        if find_stopping_round(curve.valid_rmse, settings.patience):
            break
    logger.info("%s: best round is %d", name, curve.best_round)
    return (
        BoostedModel(training.layout, booster.base, ensemble[: curve.best_round]),
        curve,
    )


class _BoostingRound(NamedTuple):
    tree: Tree
    train_rmse: float
    valid_rmse: float | None


class _Booster:
    """Tracks the residuals of one training run and updates them after each boosting round."""

    def __init__(
        self,
        training: TrainingSet,
        holdout_sql: str,
        settings: TreeSettings,
        parallelism: int = 1,
    ) -> None:
        self._training = training
        self._settings = settings
        cells = training.row_count * (len(training.layout.names) + _CELLS_PER_ROW)
        is_shallow = 0 < settings.max_depth <= condensing.MAX_DEPTH
        self._condenses = is_shallow and cells >= _CONDENSE_FROM_CELLS
        df = training.packed if self._condenses else training.rows
        if self._condenses and parallelism > 1:
            # Each pass runs newly generated code, which is slow until JIT-compiled. Coalescing
            # means fewer tasks pay the warm-up cost, and frees the remaining cores for other fits.
            cores = df.sparkSession.sparkContext.defaultParallelism
            tasks_per_fit = math.ceil(_SHARED_TASKS_PER_CORE * cores / parallelism)
            df = df.coalesce(
                max(tasks_per_fit, math.ceil(cells / _CELLS_PER_SHARED_TASK))
            )
        self._goes_left = (
            training.packing.goes_left if self._condenses else trees.goes_left
        )
        train_df = df.filter(f"NOT ({holdout_sql})")
        # Decimal sums do not depend on row order.
        (mean,) = train_df.selectExpr("avg(try_cast(label AS decimal(34, 12)))").first()
        self.base = float(mean or 0)
        self._rows = df.selectExpr(
            "draw",
            "bins",
            f"{holdout_sql} AS held_out",
            f"label - {self.base!r}D AS residual",
        )

    def rounds(self) -> Iterator[_BoostingRound]:
        """Lazily fit one tree per iteration, yielding it with the train and validation RMSE."""
        stats = self._measure(next_round=1)
        nodes_since_checkpoint = 0
        for round_num in count(1):
            tree = trees.scale_tree(
                self._grow(round_num, stats), self._settings.learning_rate
            )
            values = {leaf: f"{value!r}D" for leaf, value in trees.leaves(tree).items()}
            residual_sql = f"residual - {trees.leaf_sql(tree, self._goes_left, values)} AS residual"
            self._rows = self._rows.selectExpr("draw", "bins", "held_out", residual_sql)
            nodes_since_checkpoint += len(tree)
            if nodes_since_checkpoint >= _NODES_PER_CHECKPOINT:
                self._rows, nodes_since_checkpoint = checkpoint(self._rows), 0
            stats = self._measure(round_num + 1)
            errors = map(_rounded_sqrt, (stats.train_error, stats.valid_error))
            yield _BoostingRound(
                trees.unbin_thresholds(tree, self._training.edges), *errors
            )

    def _is_drawn(self, round_num: int) -> str:
        threshold = round(self._settings.row_share * 2**32)
        row_hash = f"pmod(xxhash64(draw, {self._settings.seed}, {round_num}), {2**32})"
        return f"NOT held_out AND {row_hash} < {threshold}"

    def _measure(self, next_round: int) -> Row:
        """Compute train and validation MSE, and the next sample's size and max absolute residual."""
        is_sampled = self._is_drawn(next_round)
        return self._rows.selectExpr(
            "avg(residual * residual) FILTER (WHERE NOT held_out) AS train_error",
            "avg(residual * residual) FILTER (WHERE held_out) AS valid_error",
            f"max(abs(residual)) FILTER (WHERE {is_sampled}) AS largest",
            f"count_if({is_sampled}) AS drawn",
        ).collect()[0]

    def _grow(self, round_num: int, stats: Row) -> Tree:
        """Fit a tree on bin indices. Its leaves hold the mean residuals of this round's sample."""
        settings = self._settings
        layout = self._training.layout
        if not stats.largest:
            return {ROOT: Node(0.0)}
        # Quantize to this many bits so that even the sum of squares is exact in a double.
        bits = (52 - stats.drawn.bit_length()) // 2
        scale = math.ldexp(1, math.frexp(stats.largest)[1] - bits)
        sample = self._rows.filter(self._is_drawn(round_num)).selectExpr(
            "bins", f"rint(residual / {scale!r}D) AS label"
        )
        max_cardinality = max([2, *map(layout.code_count, layout.levels)])
        if stats.drawn < max(2 * settings.min_leaf_rows, max_cardinality):
            return {ROOT: Node(sample.agg(F.avg("label")).first()[0] * scale)}

        # With this many bins MLlib scans every row for split points, so rare bins are not missed.
        num_bins = max(math.isqrt(stats.drawn), *map(len, self._training.edges)) + 1
        estimator = RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            maxDepth=settings.max_depth,
            maxBins=max(min(num_bins, _MAX_BINS), max_cardinality),
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(float(settings.feature_share)),
            seed=settings.seed * 1_000_003 + round_num,
        )
        tree = self._fit(estimator, sample, largest_label=2**bits)
        if len(leaves := trees.leaves(tree)) > settings.max_leaves:
            leaf_id = F.expr(
                trees.leaf_sql(tree, self._goes_left, {n: str(n) for n in leaves})
            )
            leaf_counts = dict(sample.groupBy(leaf_id).count().collect())
            tree = trees.prune_tree(tree, leaf_counts, settings.max_leaves)
        return trees.scale_tree(tree, scale)

    def _fit(
        self, estimator: RandomForestRegressor, sample: DataFrame, largest_label: int
    ) -> Tree:
        """Fit an MLlib tree on condensed rows if they determine it, otherwise on the full sample."""
        if self._condenses:
            if tree := condensing.fit_tree(
                estimator, sample, self._training, largest_label
            ):
                return tree
            sample = sample.withColumn("bins", self._training.packing.unpacked())
        model = estimator.fit(sample.select("label", self._training.bin_vector))
        return trees.read_tree(model.trees[0])


def _rounded_sqrt(mean_square: float | None) -> float | None:
    """Return the square root, rounded to 12 significant digits.

    Rounding prevents floating-point noise from summation order from looking like an improvement.
    """
    return None if mean_square is None else float(f"{math.sqrt(mean_square):.12g}")
