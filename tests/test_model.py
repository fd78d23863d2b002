"""Check model inputs, boosting and cross-validation on synthetic data with a known signal."""

import logging
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardloom.model import boosting, cross_validation, inputs, reports, trees
from cardloom.model.boosting import BoostedModel, LearningCurve
from cardloom.model.fold_folder import FoldCheckpointStore
from cardloom.model.inputs import (
    MISSING_SENTINEL,
    InputLayout,
    TrainingSet,
    build_feature_matrix,
)
from cardloom.model.settings import TreeSettings
from tests.support import (
    collect_by_key,
    get_file_mtimes,
    count_plan_nodes,
    rows_of,
    table,
)

NUM_FOLDS = 3
SETTINGS = TreeSettings(
    max_depth=3, min_leaf_rows=5, learning_rate=0.5, max_rounds=5, patience=2
)
FEATURE_COLUMNS = ["x.1", "colour", "gap", "constant"]
SCHEMA = (
    "id int, fold int, `x.1` double, colour string, gap double, constant int, y double"
)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate labels from a numeric feature, the middle of three category levels, and whether `gap` is null."""
    rng = random.Random(4)
    records = []
    for row_id in range(450):
        x = rng.random()
        colour = rng.choice("bgr")
        gap = rng.choice([None, -5.0, 0.0, 5.0])
        label = 4 * x + 3 * (colour == "g") + 3 * (gap is None) + rng.gauss(0, 0.3)
        records.append((row_id, row_id % NUM_FOLDS + 1, x, colour, gap, 1, label))
    return table(spark, SCHEMA, *records)


def make_training_set(rows, feature_names=tuple(FEATURE_COLUMNS)):
    return TrainingSet.of(
        rows, InputLayout.fit(rows, feature_names), "id", "y", ["fold"]
    )


@pytest.fixture(scope="module")
def training(rows):
    return make_training_set(rows)


@pytest.fixture(scope="module")
def validation(training):
    return cross_validation.cross_validate(training, NUM_FOLDS, SETTINGS)


def test_missing_and_unseen_inputs_do_not_collide_with_valid_values(spark, training):
    edge_cases_df = table(
        spark,
        SCHEMA,
        (1, 1, -1e12, "g", None, 1, None),
        (2, 1, 1e-17, "?", float("nan"), 1, None),
    )
    matrix_df = build_feature_matrix(
        edge_cases_df, training.layout, ["id", training.layout.missing_count()]
    )
    assert [
        (row[1], list(row.features)) for row in matrix_df.orderBy("id").collect()
    ] == [
        (1, [-1e12, 2, MISSING_SENTINEL, 1]),
        (1, [1e-17, 0, MISSING_SENTINEL, 1]),
    ]


def test_training_accepts_all_null_categorical_feature(rows):
    training_set = make_training_set(
        rows.withColumn("colour", F.lit(None).cast("string"))
    )
    model = boosting.train_gbt(training_set, replace(SETTINGS, max_rounds=1))
    assert model.split_counts()["colour"] == 0


@pytest.fixture(scope="module")
def many_rows(spark):
    """Generate labels from two numeric features (one of tiny magnitude) and whether `rare` is null."""
    return spark.range(30_000).selectExpr(
        "id",
        "1 AS fold",
        "pmod(xxhash64(id, 1), 1000) / 100 AS wide",
        "pmod(xxhash64(id, 2), 1000) * 1e-15 AS tiny",
        "if(id % 200 = 0, NULL, pmod(xxhash64(id, 3), 1000)) AS rare",
        "sin(wide) + tiny * 3e12 + if(rare IS NULL, 100, 0) AS y",
    )


def fit_model(rows, settings):
    return boosting.train_gbt(
        make_training_set(rows, ["wide", "tiny", "rare"]), settings
    )


def test_model_is_independent_of_partitioning(many_rows, monkeypatch):
    settings = replace(SETTINGS, max_rounds=3)
    models = []
    for rows_per_task, num_partitions in [(1_000_000, 1), (1000, 7)]:
        monkeypatch.setattr(inputs, "_MIN_ROWS_PER_TASK", rows_per_task)
        monkeypatch.setattr(boosting, "_NODES_PER_CHECKPOINT", rows_per_task // 50)
        models.append(fit_model(many_rows.repartition(num_partitions), settings))
    assert models[0] == models[1]


def test_trees_use_default_depth_leaf_limit_and_learning_rate(many_rows):
    settings = TreeSettings(max_rounds=1, min_leaf_rows=40)
    model = fit_model(many_rows.filter("rare IS NOT NULL"), settings)
    (leaves,) = map(trees.leaves, model.trees)
    assert len(leaves) == 111
    assert 6 < max(leaves).bit_length() - 1 <= 9
    assert 1 < max(map(abs, leaves.values())) / 0.005 < 2.6
    assert model.split_counts()["tiny"] > 0


def test_split_isolates_rare_missing_values(many_rows):
    settings = replace(
        SETTINGS, max_depth=1, max_rounds=1, learning_rate=1, feature_share=1
    )
    model = fit_model(many_rows, settings)
    predictions_df = model.predict(
        build_feature_matrix(many_rows, model.layout, ["rare"])
    )
    actual = rows_of(
        predictions_df.selectExpr("rare IS NULL", "round(prediction, -1)").distinct()
    )
    assert actual == [(False, 0), (True, 100)]


def test_pruning_keeps_highest_gain_splits():
    split = trees.Node(slot=0, threshold=0.5)
    leaves = {
        node_id: trees.Node(value)
        for node_id, value in enumerate([0, 1, 5, 9], start=4)
    }
    tree = {1: split, 2: split, 3: split} | leaves
    pruned = trees.prune_tree(tree, {4: 30, 5: 10, 6: 10, 7: 10}, limit=3)
    assert trees.leaves(pruned) == {2: 0.25, 6: 5, 7: 9}


def test_bin_edges_ignore_floating_point_noise():
    exact = np.array([0, 0, 0.3, 0.3, 1, MISSING_SENTINEL])
    noisy = np.array([0, 1e-17, 0.3, 0.1 + 0.2, 1 - 1e-16, MISSING_SENTINEL])
    edges = inputs.compute_bin_edges(exact, 32)
    assert inputs.compute_bin_edges(noisy, 32) == edges
    assert np.searchsorted(edges, noisy).tolist() == [1, 1, 2, 2, 3, 0]


def test_early_stopping_does_not_count_ties_as_improvement():
    errors = [5, 4, 4, 4.5, 3]
    assert boosting.find_stopping_round(errors, patience=2) == 4
    assert boosting.find_stopping_round(errors, patience=3) is None
    assert LearningCurve(errors[:4], errors[:4]).best_round == 2


def test_each_round_is_fitted_once_and_logged_before_the_next(
    training, caplog, monkeypatch
):
    def read_tree_spy(fitted_model):
        logged_round_counts.append(caplog.text.count("validation RMSE"))
        return read_tree(fitted_model)

    read_tree = trees.read_tree
    logged_round_counts = []
    monkeypatch.setattr(trees, "read_tree", read_tree_spy)
    caplog.set_level(logging.INFO, "cardloom")
    settings = replace(
        SETTINGS, max_depth=1, learning_rate=0.9, patience=1, max_rounds=64
    )
    model, curve = cross_validation.fit_fold(training, 1, settings)

    assert 4 < len(curve.valid_rmse) == curve.best_round + 1 < 64
    assert logged_round_counts == list(range(len(curve.valid_rmse)))
    assert len(model.trees) == curve.best_round
    held_out_df = model.predict(training.matrix.filter("fold = 1"))
    assert held_out_df.agg(reports.rmse()).first()[0] == pytest.approx(
        min(curve.valid_rmse)
    )
    assert caplog.text.count("validation RMSE") == len(curve.valid_rmse)


def test_each_row_is_scored_out_of_fold(training, validation):
    oof_predictions = collect_by_key(validation.out_of_fold, "id")
    assert len(oof_predictions) == 450
    for fold, model in validation.models.items():
        for row in model.predict(
            training.matrix.filter(F.col("fold") == fold)
        ).collect():
            assert oof_predictions[row.id].prediction == row.prediction
    assert validation.rmse < 0.4 * training.matrix.agg(F.stddev_pop("label")).first()[0]


def test_all_folds_are_scored_in_one_python_udf_pass(rows, training, validation):
    oof_df = cross_validation.oof_predict(validation.models, training.matrix)
    averaged_df = cross_validation.fold_average_predict(validation.models, rows, ["id"])
    assert (
        count_plan_nodes(oof_df, "ArrowEvalPython")
        == count_plan_nodes(averaged_df, "ArrowEvalPython")
        == 1
    )


def test_forest_sums_evaluates_only_selected_forest_per_row(training):
    forests = [[{trees.ROOT: trees.Node(value)}] for value in (5.0, 7.0)]
    sums = trees.forest_sums(
        forests, F.col("features"), only=F.expr("nullif(fold, 3) - 1")
    )
    actual = rows_of(training.matrix.select("fold", sums).distinct())
    assert actual == [(1, [5, 0]), (2, [0, 7]), (3, [5, 7])]


def test_held_out_labels_do_not_leak_into_training(rows, training):
    settings = replace(SETTINGS, max_rounds=1)
    corrupted_df = rows.withColumn(
        "y", F.when(F.col("fold") == 1, 1e6).otherwise(F.col("y"))
    )
    predictions = [
        rows_of(
            cross_validation.fit_fold(training_set, 1, settings)[0].predict(
                training.matrix
            )
        )
        for training_set in (training, make_training_set(corrupted_df.repartition(5)))
    ]
    assert predictions[0] == predictions[1]


def test_fold_predictions_are_averaged_and_require_all_features(rows, validation):
    unlabelled_df = rows.drop("y", "fold")
    for row in cross_validation.fold_average_predict(
        validation.models, unlabelled_df, []
    ).collect():
        assert row.prediction == pytest.approx(sum(row[:NUM_FOLDS]) / NUM_FOLDS)
    with pytest.raises(ValueError, match="lacks these model inputs: gap"):
        cross_validation.fold_average_predict(
            validation.models, unlabelled_df.drop("gap"), []
        )


def test_importance_counts_every_split(spark, validation):
    actual = collect_by_key(
        reports.compute_fold_importance(spark, validation.models), "fold", "feature"
    )
    for fold, model in validation.models.items():
        num_splits = sum(len(tree) // 2 for tree in model.trees)
        assert (
            sum(actual[fold, name].importance for name in FEATURE_COLUMNS) == num_splits
        )
        assert actual[fold, "constant"][2:] == (0, num_splits)


def test_save_and_load_preserves_predictions(
    spark, rows, training, validation, tmp_path
):
    model = validation.models[1]
    model.save(spark, str(tmp_path))
    loaded_model = BoostedModel.load(spark, str(tmp_path))
    columns = ["`x.1`", "gap", "constant", "colour", "id"]
    reordered_df = build_feature_matrix(
        rows.select(*columns), loaded_model.layout, ["id"]
    )
    assert rows_of(
        loaded_model.predict(reordered_df).select("id", "prediction")
    ) == rows_of(model.predict(training.matrix).select("id", "prediction"))


def test_resumed_folds_match_uninterrupted_run(
    spark, rows, training, validation, tmp_path
):
    fold_store = FoldCheckpointStore(spark, str(tmp_path))
    fold_store.fit(training, NUM_FOLDS, SETTINGS, only=[2])
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match=r"folds \[1, 3\] .* not finished"):
        fold_store.models()
    for training_set, settings, mismatch in [
        (training, replace(SETTINGS, seed=1), "settings"),
        (make_training_set(rows, FEATURE_COLUMNS[:2]), SETTINGS, "inputs"),
        (make_training_set(rows.withColumn("gap", -F.col("gap"))), SETTINGS, "rows"),
    ]:
        with pytest.raises(ValueError, match=f"cannot resume .* other {mismatch}"):
            fold_store.fit(training_set, NUM_FOLDS, settings)

    fold_store.fit(training, NUM_FOLDS, SETTINGS)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    oof_df = fold_store.out_of_fold()
    assert rows_of(oof_df.select("fold", "fitted_in_run").distinct()) == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
    assert rows_of(oof_df.drop("fitted_in_run")) == rows_of(validation.out_of_fold)


def test_errors_are_pooled_not_averaged_over_folds(spark):
    schema = "fold int, rare int, label double, prediction double"
    predictions_df = table(
        spark, schema, (1, 0, 1, 1), (1, 0, 3, 3), (2, 0, 1, 3), (2, 0, 3, 1)
    )
    assert rows_of(reports.build_error_report(predictions_df, "fold", "rare", "n")) == [
        (1, 0, 2, 4, 0.0, 0.0, 2**0.5, 1.0),
        (2, 0, 2, 4, 0.0, 2.0, 2**0.5, 1.0),
    ]


def test_peer_mean_is_null_without_other_labelled_rows(spark):
    cards_df = table(spark, "id int, kind int, y double", (1, None, 4.0), (2, 7, None))
    predictions_df = reports.predict_peer_mean(cards_df, ["kind"], "y")
    assert rows_of(predictions_df.select("id", "prediction")) == [(1, None), (2, 4.0)]
