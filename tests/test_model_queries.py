"""Check the training queries' invariants and held-out accuracy on real tables."""

import math
import statistics
from collections import Counter

import pytest

from cardloom.model.settings import TreeSettings
from cardloom.plans import spending
from cardloom.queries import equivalent_sql, modelling
from cardloom.sources.tables import InputFolder
from cardloom.workspace import checkpoint
from tests.sql_comparison import run_sql
from tests.support import collect_by_key

# A model beats the baseline if its RMSE is below this fraction of the label's standard deviation.
MAX_ERROR_RATIO = 0.97


@pytest.fixture(scope="module", autouse=True)
def features_built_once(spark, medium_dir):
    """Compute the full spending features once and reuse them for every query under test."""
    build_features = spending.feature_parts
    tables = build_features(**InputFolder(spark, medium_dir).logs())
    cached_tables = {name: checkpoint(df) for name, df in tables.items()}

    def get_cached_features(history, new, recipe=spending.FULL_CONFIG):
        return (
            cached_tables
            if recipe == spending.FULL_CONFIG
            else build_features(history, new, recipe)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spending, "feature_parts", get_cached_features)
        yield


@pytest.fixture(scope="module")
def all_cards(medium_dir):
    return run_sql(equivalent_sql("load_cards"), medium_dir).to_pylist()


@pytest.fixture(scope="module")
def labels(all_cards):
    return {
        card["card_id"]: card["target"]
        for card in all_cards
        if card["target"] is not None
    }


@pytest.fixture(scope="module")
def spread(labels):
    return statistics.pstdev(labels.values())


@pytest.fixture(scope="module")
def test_ids(all_cards):
    return sorted(card["card_id"] for card in all_cards if card["card_set"] == "test")


def pooled_rmse(rows):
    return math.sqrt(
        statistics.fmean((row.prediction - row.target) ** 2 for row in rows)
    )


def assert_balanced_folds(folds):
    fold_sizes = Counter(folds)
    assert fold_sizes.keys() == {1, 2, 3, 4, 5}
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (modelling.cv_train_score, "cv_rmse"),
        (modelling.raw_to_predictions, "cv_rmse"),
        (modelling.store_train_score, "cv_rmse"),
        (modelling.train_gbt, "train_rmse"),
    ],
)
def test_query_scores_all_cards_and_beats_baseline(
    spark, medium_dir, labels, spread, test_ids, query, score
):
    rows = collect_by_key(query(spark, medium_dir), "card_set", "card_id").values()
    train_rows = [row for row in rows if row.card_set == "train"]
    assert {row.card_id: row.target for row in train_rows} == labels
    assert sorted(row.card_id for row in rows if row.target is None) == test_ids
    assert all(math.isfinite(row.prediction) for row in rows)
    (reported_rmse,) = {row[score] for row in rows}
    assert reported_rmse == pytest.approx(pooled_rmse(train_rows))
    assert reported_rmse < MAX_ERROR_RATIO * spread
    if query is not modelling.train_gbt:
        assert_balanced_folds(row.fold for row in train_rows)
    if query in (modelling.cv_train_score, modelling.store_train_score):
        assert_balanced_folds(row.fold for row in train_rows if row.target < -30)
        assert_balanced_folds(row.fold for row in train_rows if row.target >= -30)
    if query is modelling.store_train_score:
        assert {row.input_count for row in rows} == {270}
        assert all(
            r.rounds_fitted == min(r.best_round + r.patience, r.max_rounds)
            for r in train_rows
        )


def test_feature_matrix_counts_missing_inputs(spark, medium_dir, all_cards):
    actual = collect_by_key(
        modelling.feature_matrix(spark, medium_dir), "card_set", "card_id"
    )
    features = run_sql(equivalent_sql("feature_set_1"), medium_dir).to_pylist()
    null_counts = {
        (row["card_set"], row["card_id"]): list(row.values()).count(None)
        for row in features
    }
    assert len(actual) == len(all_cards)
    for card in all_cards:
        key = card["card_set"], card["card_id"]
        attributes = [
            card[name]
            for name in ("feature_1", "feature_2", "feature_3", "elapsed_time")
        ]
        assert actual[key][2:5] == (
            card["target"],
            191,
            null_counts[key] + attributes.count(None),
        )
        assert actual[key].feature_2_code == {1: 1, 2: 2, 3: 3}.get(
            card["feature_2"], 0
        )


def test_learning_curve_ends_at_early_stopping_round(spark, medium_dir):
    curve = sorted(modelling.early_stopping(spark, medium_dir).collect())
    (best,) = (row for row in curve if row.is_best)
    assert best == min(curve, key=lambda row: row.valid_rmse)
    last_round = min(best.round_no + best.patience, best.max_rounds)
    assert [row.round_no for row in curve] == list(range(1, last_round + 1))
    assert curve[-1].train_rmse < curve[0].train_rmse


def test_saved_fold_models_return_distinct_predictions_and_their_mean(
    spark, medium_dir, test_ids
):
    rows = modelling.fold_average_predict(spark, medium_dir).collect()
    card_ids, *fold_scores, mean_scores = zip(*rows, strict=True)
    assert sorted(card_ids) == test_ids
    assert len(set(fold_scores)) == 5
    assert all(len(set(column)) > 1 for column in fold_scores)
    assert list(mean_scores) == pytest.approx(
        [sum(scores) / 5 for scores in zip(*fold_scores, strict=True)]
    )


def test_resumed_training_scores_every_card_once(spark, medium_dir, labels, spread):
    rows = collect_by_key(
        modelling.resume_cv_training(spark, medium_dir), "card_id"
    ).values()
    assert {row.card_id: row.target for row in rows} == labels
    assert all(row.fitted_in_run == (1 if row.fold <= 2 else 2) for row in rows)
    assert_balanced_folds(row.fold for row in rows if row.target < -30)
    assert_balanced_folds(row.fold for row in rows if row.target >= -30)
    (reported_rmse,) = {row.cv_rmse for row in rows}
    assert reported_rmse == pytest.approx(pooled_rmse(rows))
    assert reported_rmse < MAX_ERROR_RATIO * spread


def test_error_report_totals_are_consistent(spark, medium_dir, labels, spread):
    rows = modelling.cv_error_report(spark, medium_dir).collect()
    assert sum(row.card_count for row in rows) == len(labels)
    expected_rmse = math.sqrt(
        sum(row.rmse**2 * row.card_count for row in rows) / len(labels)
    )
    for row in rows:
        assert (row.pooled_rmse, row.baseline_rmse) == pytest.approx(
            (expected_rmse, spread)
        )
        assert row.class_count == sum(
            r.card_count for r in rows if r.outliers == row.outliers
        )


def test_queries_apply_custom_tree_settings(spark, medium_dir, labels, spread):
    stump_settings = TreeSettings(max_depth=1, learning_rate=0.5, max_rounds=1)
    (metrics,) = modelling.rmse(spark, medium_dir, stump_settings).collect()
    assert (
        metrics[:2] == (len(labels), pytest.approx(spread)) and metrics.cv_rmse < spread
    )
    importances = modelling.mean_importance(spark, medium_dir, stump_settings).collect()
    assert sum(row.mean_importance for row in importances) == pytest.approx(1)


def test_features_are_ranked_by_mean_importance(spark, medium_dir):
    rows = collect_by_key(
        modelling.feature_importance(spark, medium_dir), "feature", "fold"
    )
    features = {feature for feature, _ in rows}
    means = {
        f: sum(rows[f, fold].importance for fold in range(1, 6)) / 5 for f in features
    }
    assert len(features) == 191
    assert max(means.values()) > 0
    for rank, feature in enumerate(
        sorted(means, key=lambda f: (-means[f], f)), start=1
    ):
        assert rows[feature, 1][-2:] == (means[feature], rank)


def test_purchase_features_beat_card_attributes(spark, medium_dir, spread):
    rows = collect_by_key(
        modelling.compare_feature_sets(spark, medium_dir), "feature_set"
    )
    input_counts = {name: row.input_count for name, row in rows.items()}
    assert input_counts == {"cards": 4, "set_1": 191, "set_2": 83, "both": 270}
    for name in ("set_1", "set_2", "both"):
        assert rows[name].cv_rmse < min(MAX_ERROR_RATIO * spread, rows["cards"].cv_rmse)
    (best,) = (row for row in rows.values() if row.is_best)
    assert best.cv_rmse == min(row.cv_rmse for row in rows.values())


def test_pruning_keeps_top_half_of_features_by_importance(spark, medium_dir, spread):
    rows = modelling.prune_features(spark, medium_dir).collect()
    assert len(rows) == 3 * 191
    assert all(row.cv_rmse < MAX_ERROR_RATIO * spread for row in rows)
    passes = [
        [row for row in rows if row.pass_no == n and row.in_use] for n in (1, 2, 3)
    ]
    assert [len(selected) for selected in passes] == [191, 96, 48]
    for before, after in zip(passes, passes[1:], strict=False):
        ranked = sorted(before, key=lambda row: (-row.mean_importance, row.feature))
        assert {row.feature for row in after} == {
            row.feature for row in ranked[: len(after)]
        }


def test_tuning_marks_lowest_rmse_as_best(spark, medium_dir, labels, spread):
    rows = collect_by_key(
        modelling.tune_parameters(spark, medium_dir), "max_depth", "min_leaf_cards"
    )
    assert rows.keys() == {(3, 20), (3, 149), (9, 20), (9, 149)}
    (best,) = (row for row in rows.values() if row.is_best)
    assert (
        best.cv_rmse
        == min(row.cv_rmse for row in rows.values())
        < MAX_ERROR_RATIO * spread
    )
    assert (best.card_count, best.baseline_rmse) == (len(labels), pytest.approx(spread))
