"""Queries for fold assignment, model inputs, training, scoring and model comparison.

Queries that train trees accept `settings`. The default, `QUICK_SETTINGS`, stops after eight
shallow trees so that training finishes in seconds. Pass `TreeSettings()` for a full run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.concurrency import run_concurrently
from cardloom.model import cross_validation, reports
from cardloom.model.fold_folder import FoldCheckpointStore
from cardloom.model.inputs import TrainingSet
from cardloom.model.settings import QUICK_SETTINGS, TreeSettings
from cardloom.operators import cleaning
from cardloom.operators.folds import FOLD_COLUMN
from cardloom.operators.joins import merge_features, sieve_for
from cardloom.operators.stacking import literal_table
from cardloom.plans import cards, experiments, spending, training
from cardloom.plans.cards import CARD_SET, OUTLIER_COLUMN
from cardloom.plans.presets import FOLDS
from cardloom.queries.shared import (
    all_cards_table,
    feature_tables,
    saved_model,
    feature_shuffle_partitions,
)
from cardloom.schemas import CARD_KEY, LABEL
from cardloom.sources.tables import InputFolder
from cardloom.workspace import checkpoint, new_work_folder

TUNED_DEPTHS = (3, 9)
TUNED_LEAF_SIZES = (20, 149)


def kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train cards to five shuffled folds of equal size."""
    train_df = InputFolder(spark, data_dir).train().select(CARD_KEY, LABEL)
    return cards.with_folds(train_df, stratified=False).select(CARD_KEY, FOLD_COLUMN)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train cards to five shuffled folds, stratified by the outlier flag."""
    train_df = InputFolder(spark, data_dir).train().select(CARD_KEY, LABEL)
    return cards.with_folds(train_df).select(CARD_KEY, OUTLIER_COLUMN, FOLD_COLUMN)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the key, the label and the 191 model features for labelled cards."""
    inputs = InputFolder(spark, data_dir)
    features_df = training.with_features(
        cards.labelled(inputs.train()), feature_tables(inputs)
    )
    return features_df.select(
        CARD_KEY,
        LABEL,
        *cleaning.select_features(features_df, training.NON_FEATURE_COLUMNS),
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test feature matrices and return each card's row metadata."""
    inputs = InputFolder(spark, data_dir)
    matrices_df = training.write_matrices(
        inputs.train(),
        inputs.test(),
        feature_tables(inputs),
        new_work_folder(spark, "matrices"),
    )
    return matrices_df.drop("features")


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, range, dispersion and label correlation for the 187 spending features."""
    inputs = InputFolder(spark, data_dir)
    labels_df = cards.labelled(inputs.train()).select(CARD_KEY, LABEL)
    features_df = merge_features(labels_df, feature_tables(inputs).values(), CARD_KEY)
    return reports.screen_features(
        features_df, cleaning.select_features(features_df, labels_df.columns), LABEL
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean label of cards with the same attributes, as a baseline for models."""
    inputs = InputFolder(spark, data_dir)
    results_folder = new_work_folder(spark, "results")
    return training.baseline_predictions(inputs.train(), inputs.test(), results_folder)


def train_gbt(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train one model on all labelled cards, save and reload it, then score every card."""
    features_df = all_cards_table(InputFolder(spark, data_dir))
    model = saved_model(cards.filter_card_set(features_df, "train"), settings)
    predictions_df = checkpoint(
        training.score_cards(model, features_df, [CARD_SET, CARD_KEY, LABEL])
    )
    return predictions_df.withColumn(
        "train_rmse", predictions_df.agg(reports.rmse(LABEL)).scalar()
    )


def early_stopping(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train with early stopping, validating on fold 1, and return the learning curve."""
    model, curve = cross_validation.fit_fold(
        _training_set(spark, data_dir), 1, settings
    )
    model.save(spark, new_work_folder(spark, "model"))
    best_round = curve.best_round
    stopping_params = (settings.patience, settings.max_rounds)
    return literal_table(
        spark,
        [
            (round_no, *rmse_values, round_no == best_round, *stopping_params)
            for round_no, *rmse_values in curve.rows()
        ],
        "round_no bigint, train_rmse double, valid_rmse double, is_best boolean, "
        "patience bigint, max_rounds bigint",
    )


def cv_train_score(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Build the feature folder, cross-validate on its features and score the test cards."""
    inputs = InputFolder(spark, data_dir)
    feature_folder = new_work_folder(spark, "features")
    results_folder = new_work_folder(spark, "results")
    spending.build_feature_folder(inputs.history(), inputs.new(), feature_folder)
    return training.cv_train_score(
        inputs.train(), inputs.test(), feature_folder, results_folder, settings
    )


def store_train_score(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Write both feature sets, cross-validate on only the stored features and score all cards."""
    inputs = InputFolder(spark, data_dir)
    train_df, test_df = inputs.train(), inputs.test()
    feature_folder = new_work_folder(spark, "features")
    results_folder = new_work_folder(spark, "results")
    model_folder = new_work_folder(spark, "folds")
    training.write_feature_sets(
        train_df, test_df, inputs.history(), inputs.new(), feature_folder
    )
    predictions_df = training.cv_train_score(
        train_df, test_df, feature_folder, results_folder, settings, model_folder
    )

    fold_store = FoldCheckpointStore(spark, model_folder)
    fold_rounds = [
        (fold, curve.best_round, len(curve.valid_rmse))
        for fold, curve in fold_store.curves().items()
    ]
    fold_rounds_df = literal_table(
        spark, fold_rounds, "fold bigint, best_round bigint, rounds_fitted bigint"
    )
    return predictions_df.join(
        F.broadcast(fold_rounds_df), FOLD_COLUMN, "left"
    ).selectExpr(
        *predictions_df.drop("cv_rmse").columns,
        f"{len(fold_store.input_names())}L AS input_count",
        "best_round",
        "rounds_fitted",
        f"{settings.patience}L AS patience",
        f"{settings.max_rounds}L AS max_rounds",
        "cv_rmse",
    )


def raw_to_predictions(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Run end to end from the four raw inputs to test predictions, using the lite features."""
    inputs = InputFolder(spark, data_dir)
    raw_tables = inputs.train(), inputs.test(), inputs.history(), inputs.new()
    with feature_shuffle_partitions(inputs):
        return training.raw_to_predictions(
            *raw_tables, new_work_folder(spark, "results"), settings
        )


def fold_average_predict(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train and save five fold models, then score the test cards and average the predictions."""
    inputs = InputFolder(spark, data_dir)
    train_df = cards.with_folds(cards.labelled(inputs.train()))
    with feature_shuffle_partitions(inputs):
        features_df = training.model_table(
            cards.union_card_sets(train_df, inputs.test()), feature_tables(inputs)
        )
    model_folder = new_work_folder(spark, "folds")
    results_folder = new_work_folder(spark, "results")
    train_set = training.training_set(cards.filter_card_set(features_df, "train"))
    FoldCheckpointStore(spark, model_folder).fit(train_set, FOLDS, settings)
    return training.score_with_saved_folds(
        cards.filter_card_set(features_df, "test"), model_folder, results_folder
    )


def resume_cv_training(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train two folds, resume from the checkpoint and return the out-of-fold predictions."""
    train_set = _training_set(spark, data_dir)
    model_folder = new_work_folder(spark, "folds")
    FoldCheckpointStore(spark, model_folder).fit(
        train_set, FOLDS, settings, only=[1, 2]
    )
    resumed_store = FoldCheckpointStore(spark, model_folder)
    resumed_store.fit(train_set, FOLDS, settings)
    oof_predictions_df = resumed_store.out_of_fold()
    return oof_predictions_df.select(
        CARD_KEY,
        FOLD_COLUMN,
        "fitted_in_run",
        F.col("label").alias(LABEL),
        "prediction",
        oof_predictions_df.agg(reports.rmse()).scalar().alias("cv_rmse"),
    )


def oof_predict(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return the out-of-fold prediction for each labelled card."""
    train_set = _training_set(spark, data_dir)
    return cross_validation.cross_validate(train_set, FOLDS, settings).out_of_fold


def rmse(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Compute the pooled out-of-fold RMSE and the baseline RMSE of always predicting the mean."""
    return oof_predict(spark, data_dir, settings).agg(
        F.count("*").alias("card_count"),
        F.stddev_pop("label").alias("baseline_rmse"),
        reports.rmse().alias("cv_rmse"),
    )


def cv_error_report(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Report the out-of-fold error by fold and outlier class, along with the pooled score."""
    oof_predictions_df = oof_predict(spark, data_dir, settings)
    return reports.build_error_report(
        oof_predictions_df, FOLD_COLUMN, OUTLIER_COLUMN, "card_count"
    )


def fold_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Compute split-count feature importance for each fold model."""
    models = cross_validation.fit_folds(_training_set(spark, data_dir), FOLDS, settings)
    return reports.compute_fold_importance(spark, models)


def mean_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Average each feature's split count across folds."""
    return reports.mean_importance(fold_importance(spark, data_dir, settings))


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return per-fold split counts for the top 1,000 features, with their mean and rank."""
    return reports.get_top_importances(fold_importance(spark, data_dir, settings))


def compare_feature_sets(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Compare models trained on card attributes only, on each feature set and on both sets."""
    inputs = InputFolder(spark, data_dir)
    return experiments.compare_feature_sets(
        inputs.train(), **inputs.logs(), settings=settings
    )


def prune_features(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Drop the less important half of the features twice, reporting the error and features used."""
    return experiments.prune_features(
        _model_table_with_folds(spark, data_dir), settings
    )


def tune_parameters(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Run a grid search over tree depth and leaf size, reporting the error of each combination."""
    features_df = _model_table_with_folds(spark, data_dir)
    return experiments.tune_parameters(
        features_df, settings, TUNED_DEPTHS, TUNED_LEAF_SIZES
    )


def _model_table_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputFolder(spark, data_dir)
    train_df = cards.labelled(inputs.train())

    def build_train_features() -> training.FeatureTables:
        filter_to_train_cards = sieve_for(train_df, CARD_KEY)
        return spending.feature_parts(
            filter_to_train_cards(inputs.history()), filter_to_train_cards(inputs.new())
        )

    train_with_folds, tables = run_concurrently(
        spark, lambda: cards.with_folds(train_df), build_train_features
    )
    with feature_shuffle_partitions(inputs):
        return training.model_table(train_with_folds, tables)


def _training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return training.training_set(_model_table_with_folds(spark, data_dir))
