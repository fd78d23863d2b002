"""Cross-validation that retains its fold models for out-of-fold and averaged predictions.

MLlib's `CrossValidator` averages a metric over folds and refits one model. This module pools the
error over all rows instead and returns the fold models.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.concurrency import map_concurrently
from cardloom.model.boosting import (
    BoostedModel,
    LearningCurve,
    train_with_early_stopping,
)
from cardloom.model.inputs import InputLayout, TrainingSet, build_feature_matrix
from cardloom.model.reports import rmse
from cardloom.model.settings import TreeSettings
from cardloom.model.trees import forest_sums
from cardloom.operators.folds import FOLD_COLUMN
from cardloom.workspace import checkpoint

logger = logging.getLogger(__name__)

FoldModels = Mapping[int, BoostedModel]


@dataclass(frozen=True)
class CrossValidation:
    """Models keyed by held-out fold, with their out-of-fold predictions and pooled RMSE."""

    models: FoldModels
    out_of_fold: DataFrame
    rmse: float

    @classmethod
    def of(cls, models: FoldModels, oof_df: DataFrame) -> "CrossValidation":
        """Build the result from materialized out-of-fold predictions and log the pooled RMSE."""
        pooled_rmse = oof_df.agg(rmse()).first()[0]
        logger.info("cross-validated RMSE: %.5f", pooled_rmse)
        return cls(models, oof_df, pooled_rmse)


def fit_fold(
    training: TrainingSet, fold: int, settings: TreeSettings, concurrent_fits: int = 1
) -> tuple[BoostedModel, LearningCurve]:
    """Train on all other folds, using `fold` as the validation set for early stopping.

    `concurrent_fits` is the number of fits sharing the cluster.
    """
    if training.row_count < max(fold, 2):
        raise ValueError(
            f"{training.row_count} labelled rows are too few to hold out fold {fold}"
        )
    return train_with_early_stopping(
        training, f"{FOLD_COLUMN} = {fold}", settings, f"fold {fold}", concurrent_fits
    )


def fit_folds(
    training: TrainingSet, num_folds: int, settings: TreeSettings
) -> FoldModels:
    """Fit all fold models concurrently."""
    folds = range(1, num_folds + 1)
    spark = training.packed.sparkSession
    models = map_concurrently(
        spark, lambda fold: fit_fold(training, fold, settings, num_folds)[0], folds
    )
    return dict(zip(folds, models, strict=True))


def cross_validate(
    training: TrainingSet, num_folds: int, settings: TreeSettings
) -> CrossValidation:
    """Fit all folds and compute an out-of-fold prediction for every row."""
    models = fit_folds(training, num_folds, settings)
    return CrossValidation.of(models, checkpoint(predict_held_out(models, training)))


def predict_held_out(
    models: FoldModels, training: TrainingSet, predicate: str = "true"
) -> DataFrame:
    """Run `oof_predict` on rows matching a SQL predicate, reading only the features in use."""
    layout, pruned_models = _prune_unused_inputs(models)
    return oof_predict(
        pruned_models,
        build_feature_matrix(training.table.filter(predicate), layout, training.kept),
    )


def oof_predict(models: FoldModels, features_df: DataFrame) -> DataFrame:
    """Replace `features` with `prediction`, evaluating only the model that held out each row."""
    index = F.coalesce(
        *(F.when(F.col(FOLD_COLUMN) == fold, i) for i, fold in enumerate(models))
    )
    passthrough_cols = features_df.drop("features").columns
    return features_df.select(
        *passthrough_cols, _scores(models, only=index)[index].alias("prediction")
    )


def fold_average_predict(
    models: FoldModels, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score a wide table: `prediction_<fold>` per model and the unweighted mean as `prediction`."""
    layout, *other_layouts = (model.layout for model in models.values())
    if any(other != layout for other in other_layouts):
        raise ValueError("the fold models were fitted on different inputs")
    layout.require_in(df)
    layout, models = _prune_unused_inputs(models)
    scores = {
        f"prediction_{fold}": F.col("_scores")[index]
        for index, fold in enumerate(models)
    }
    return (
        build_feature_matrix(df, layout, keep)
        .withColumn("_scores", _scores(models))
        .withColumns({**scores, "prediction": sum(scores.values()) / len(models)})
        .drop("features", "_scores")
    )


def _prune_unused_inputs(models: FoldModels) -> tuple[InputLayout, FoldModels]:
    """Return a layout of the features used in any split, and the models remapped to it."""
    full_layout = next(iter(models.values())).layout
    used = [
        name
        for m in models.values()
        for name, splits in m.split_counts().items()
        if splits
    ]
    layout = full_layout.only(used or full_layout.names[:1])
    return layout, {fold: model.on_inputs(layout) for fold, model in models.items()}


def _scores(models: FoldModels, only: Column | None = None) -> Column:
    """Return an array of per-model predictions, serializing `features` to Python only once."""
    sums = forest_sums(
        [model.trees for model in models.values()], F.col("features"), only
    )
    base_scores = F.lit([model.base for model in models.values()])
    return F.zip_with(base_scores, sums, lambda base, total: base + total)
