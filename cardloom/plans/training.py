"""Training and scoring pipelines that fit models on card features and write predictions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.concurrency import run_concurrently
from cardloom.functions.names import find_duplicate_names
from cardloom.model import reports
from cardloom.model.boosting import BoostedModel, train_gbt
from cardloom.model.cross_validation import (
    CrossValidation,
    cross_validate,
    fold_average_predict,
)
from cardloom.model.fold_folder import FoldCheckpointStore
from cardloom.model.inputs import InputLayout, TrainingSet, build_feature_matrix
from cardloom.model.settings import TreeSettings
from cardloom.operators.cleaning import select_features
from cardloom.operators.encoding import fit_levels
from cardloom.operators.folds import FOLD_COLUMN
from cardloom.operators.joins import left_join_copartitioned, merge_features
from cardloom.operators.stacking import literal_table
from cardloom.plans import habits, spending
from cardloom.plans.cards import (
    ACTIVATION_COLUMN,
    CARD_SET,
    KEY_TYPE,
    OUTLIER_COLUMN,
    union_card_sets,
    labelled,
    load_entities,
    filter_card_set,
    with_folds,
)
from cardloom.plans.presets import AS_OF, CARD_ATTRIBUTES, CATEGORICAL_ATTRIBUTES, FOLDS
from cardloom.schemas import CARD_KEY, LABEL
from cardloom.sources.feature_folder import (
    FeatureBuild,
    find_duplicate_keys,
    scan_feature_dir,
    write_table_groups,
)
from cardloom.sources.tables import write_partitioned, write_predictions, write_table
from cardloom.workspace import checkpoint, materialize_as_parquet

logger = logging.getLogger(__name__)

FeatureTables = Mapping[str, DataFrame]

NON_FEATURE_COLUMNS = (
    CARD_SET,
    CARD_KEY,
    ACTIVATION_COLUMN,
    LABEL,
    OUTLIER_COLUMN,
    FOLD_COLUMN,
)
CARD_FEATURE_COLUMNS = (*CARD_ATTRIBUTES, "elapsed_time")


def with_features(
    cards: DataFrame, tables: FeatureTables, as_of: date = AS_OF
) -> DataFrame:
    """Add the card age to raw cards and join all feature tables.

    The feature set 2 table uses `card_set` as an additional join key. Its card age and encoded
    attributes replace the corresponding card columns.
    """
    card_keyed_tables = [
        table for name, table in tables.items() if name != habits.TABLE_NAME
    ]
    joined_df = merge_features(load_entities(cards, as_of), card_keyed_tables, CARD_KEY)
    if habits.TABLE_NAME not in tables:
        return joined_df
    joined_df = left_join_copartitioned(
        joined_df.drop(*CARD_FEATURE_COLUMNS),
        tables[habits.TABLE_NAME],
        CARD_KEY,
        CARD_SET,
    )
    if duplicate_columns := find_duplicate_names(joined_df.columns):
        raise ValueError(f"feature names clash: {', '.join(duplicate_columns)}")
    return joined_df


def write_feature_sets(
    train: DataFrame,
    test: DataFrame,
    history: DataFrame,
    new: DataFrame,
    folder: str,
    as_of: date = AS_OF,
    file_format: str = "parquet",
    resume: bool = False,
) -> FeatureBuild:
    """Write the six spending tables and the feature set 2 table to one feature folder."""

    def build_feature_set_2() -> FeatureTables:
        return {
            habits.TABLE_NAME: habits.feature_table(train, test, history, new, as_of)
        }

    spending_groups = spending.table_groups(
        history, new, replace(spending.FULL_CONFIG, as_of=as_of)
    )
    spark = train.sparkSession
    groups = {**spending_groups, (habits.TABLE_NAME,): build_feature_set_2}
    return write_table_groups(
        spark, groups, folder, file_format, {"as_of": str(as_of)}, resume
    )


def model_table(
    cards: DataFrame, tables: FeatureTables, as_of: date = AS_OF
) -> DataFrame:
    """Materialize the output of `with_features` as Parquet for repeated reads during training.

    The table is partitioned by `card_set` when that column is present, so training reads only
    train cards and scoring reads only test cards.
    """
    partition_column = CARD_SET if CARD_SET in cards.columns else None
    return materialize_as_parquet(
        with_features(cards, tables, as_of),
        "model-table",
        dictionary=False,
        by=partition_column,
    )


def input_layout(
    train: DataFrame, categorical_columns: Sequence[str] = CATEGORICAL_ATTRIBUTES
) -> InputLayout:
    """Fit an input layout with all feature columns of a model table and their category levels."""
    return InputLayout.fit(
        train, select_features(train, NON_FEATURE_COLUMNS), categorical_columns
    )


def training_set(train: DataFrame, layout: InputLayout | None = None) -> TrainingSet:
    """Build a training set from a model table of labelled cards, using all features by default."""
    passthrough_columns = [
        name for name in (FOLD_COLUMN, OUTLIER_COLUMN) if name in train.columns
    ]
    return TrainingSet.of(
        train, layout or input_layout(train), CARD_KEY, LABEL, passthrough_columns
    )


def write_matrices(
    train: DataFrame, test: DataFrame, tables: FeatureTables, path: str
) -> DataFrame:
    """Write the `features` vectors for raw cards to a new table partitioned by card set.

    Each row also includes its label, feature count, missing value count and category codes.
    """
    features_df = with_features(union_card_sets(train, test), tables)
    layout = InputLayout(
        select_features(features_df, NON_FEATURE_COLUMNS),
        fit_levels(train, CATEGORICAL_ATTRIBUTES),
    )
    metadata_columns = [
        CARD_SET,
        CARD_KEY,
        F.col(LABEL).alias("label"),
        F.lit(len(layout.names)).cast("bigint").alias("input_count"),
        layout.missing_count().alias("missing_count"),
        *(layout.code(name).alias(f"{name}_code") for name in layout.levels),
    ]
    return write_partitioned(
        build_feature_matrix(features_df, layout, metadata_columns), path, CARD_SET
    )


def fit_model(train: DataFrame, settings: TreeSettings) -> BoostedModel:
    """Fit one model on a labelled model table, without cross-validation or early stopping."""
    return train_gbt(training_set(train), settings)


def score_cards(
    model: BoostedModel, table: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score a model table with one model and return the `keep` columns plus `prediction`."""
    return model.predict(build_feature_matrix(table, model.layout, keep)).drop(
        "features"
    )


def load_feature_tables(spark: SparkSession, feature_folder: str) -> FeatureTables:
    """Load all tables in a feature folder, raising `ValueError` if any has duplicate keys."""
    tables = scan_feature_dir(spark, feature_folder, KEY_TYPE)
    composite_key = F.concat_ws(" in ", CARD_KEY, CARD_SET).alias(CARD_KEY)
    key_tables = {
        name: df.select(composite_key) if name == habits.TABLE_NAME else df
        for name, df in tables.items()
    }
    if duplicate := find_duplicate_keys(key_tables, CARD_KEY).first():
        raise ValueError(
            f"{duplicate.feature_table} lists {duplicate[CARD_KEY]} more than once"
        )
    return tables


def cv_train_score(
    train: DataFrame,
    test: DataFrame,
    feature_folder: str,
    results_folder: str,
    settings: TreeSettings,
    model_folder: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run stratified cross-validation on stored features and write timestamped results.

    If `model_folder` is set, folds are checkpointed there for resuming training or scoring later.
    """
    spark = train.sparkSession
    train_with_folds, tables = run_concurrently(
        spark,
        lambda: with_folds(labelled(train)),
        lambda: load_feature_tables(spark, feature_folder),
    )
    features_df = model_table(union_card_sets(train_with_folds, test), tables, as_of)
    timestamp_suffix = datetime.now(timezone.utc).strftime("_%Y%m%dT%H%M%S.%fZ")
    return _cross_validate_and_write(
        features_df, settings, results_folder, timestamp_suffix, model_folder
    )


def raw_to_predictions(
    train: DataFrame,
    test: DataFrame,
    history: DataFrame,
    new: DataFrame,
    results_folder: str,
    settings: TreeSettings,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run unstratified cross-validation on the lite features and overwrite previous results."""
    cards = union_card_sets(with_folds(labelled(train), stratified=False), test)
    tables = spending.feature_parts(
        history, new, replace(spending.LITE_CONFIG, as_of=as_of)
    )
    return _cross_validate_and_write(
        model_table(cards, tables, as_of), settings, results_folder
    )


def score_with_saved_folds(
    table: DataFrame, model_folder: str, results_folder: str
) -> DataFrame:
    """Score the output of `with_features` with saved fold models and write the mean prediction.

    Labels are not required.
    """
    models = FoldCheckpointStore(table.sparkSession, model_folder).models()
    predictions_df = checkpoint(fold_average_predict(models, table, [CARD_KEY]))
    write_predictions(predictions_df, CARD_KEY, results_folder)
    return predictions_df


def baseline_predictions(
    train: DataFrame, test: DataFrame, results_folder: str
) -> DataFrame:
    """Predict the mean label of cards with the same attributes and write the test predictions."""
    cards = union_card_sets(labelled(train), test)
    predictions_df = checkpoint(
        reports.predict_peer_mean(cards, CARD_ATTRIBUTES, LABEL).select(
            CARD_SET, CARD_KEY, LABEL, "prediction"
        )
    )
    write_predictions(filter_card_set(predictions_df, "test"), CARD_KEY, results_folder)
    return predictions_df.withColumn(
        "pooled_rmse", predictions_df.agg(reports.rmse(LABEL)).scalar()
    )


def _cross_validate_and_write(
    table: DataFrame,
    settings: TreeSettings,
    results_folder: str,
    suffix: str = "",
    model_folder: str | None = None,
) -> DataFrame:
    """Cross-validate and write the `score`, `importances` and `predictions` tables.

    Return out-of-fold predictions for train cards and fold-averaged predictions for test cards.
    """
    spark = table.sparkSession
    train_set = training_set(filter_card_set(table, "train"))
    outlier_count = train_set.table.filter(F.col(OUTLIER_COLUMN) == 1).count()
    logger.info(
        "%d outliers and %d other cards",
        outlier_count,
        train_set.row_count - outlier_count,
    )

    if model_folder:
        fold_store = FoldCheckpointStore(spark, model_folder)
        fold_store.fit(train_set, FOLDS, settings)
        cv_result = CrossValidation.of(fold_store.models(), fold_store.out_of_fold())
    else:
        cv_result = cross_validate(train_set, FOLDS, settings)

    test_predictions_df = checkpoint(
        fold_average_predict(
            cv_result.models, filter_card_set(table, "test"), [CARD_KEY]
        )
    )
    report_tables = {
        "score": literal_table(spark, [(cv_result.rmse,)], "cv_rmse double"),
        "importances": reports.compute_fold_importance(spark, cv_result.models),
    }
    for name, report_df in report_tables.items():
        write_table(
            report_df.coalesce(1), results_folder, name + suffix, "csv", replace=True
        )
    path = write_predictions(
        test_predictions_df, CARD_KEY, results_folder, "predictions" + suffix
    )
    logger.info("predictions are in %s", path)

    oof_predictions_df = cv_result.out_of_fold.withColumnRenamed("label", LABEL)
    return union_card_sets(oof_predictions_df, test_predictions_df).select(
        CARD_SET,
        CARD_KEY,
        FOLD_COLUMN,
        LABEL,
        "prediction",
        F.lit(cv_result.rmse).alias("cv_rmse"),
    )
