"""Training optimizations for large tables take effect without changing results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cardloom.model import boosting, cross_validation
from cardloom.model.inputs import InputLayout, TrainingSet
from cardloom.model.packing import BinPacker
from cardloom.model.settings import TreeSettings
from cardloom.model.trees import Node
from cardloom.workspace import materialize_as_parquet
from tests.support import get_query_plan, rows_of

SETTINGS = TreeSettings(max_depth=2, min_leaf_rows=20, learning_rate=0.5, max_rounds=2)


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(4000, numPartitions=2).selectExpr(
        "id",
        "id % 2 + 1 AS fold",
        "1 AS idle",
        *(f"pmod(xxhash64(id, '{name}'), 1000) / 100 AS {name}" for name in "abc"),
        "a + 0.9 * b + 0.8 * c AS y",
    )
    df = materialize_as_parquet(df, "rows")
    return TrainingSet.of(
        df, InputLayout.fit(df, ["idle", *"abc"]), "id", "y", ["fold"]
    )


@pytest.mark.parametrize(("edge_count", "size"), [(255, 1), (300, 2)])
def test_packed_bins_compare_like_bin_indices(spark, edge_count, size):
    packer = BinPacker([[0.5], (np.arange(edge_count) + 0.5).tolist()])
    values_df = spark.range(edge_count + 1).selectExpr(
        "id", "array(1D, double(id)) AS values"
    )
    splits = Node(slot=1, threshold=200.5), Node(slot=1, codes=[0, 128, edge_count])
    result_df = values_df.select("id", packer.pack("values").alias("bins")).select(
        "id",
        F.length("bins"),
        packer.unpacked(),
        *(F.expr(packer.goes_left(n)) for n in splits),
    )
    assert rows_of(result_df) == [
        (n, 2 * size, [1, n], n <= 200, n in splits[1].codes)
        for n in range(edge_count + 1)
    ]


def fit_condensed_model(training, settings, monkeypatch):
    """Train via the large-table code path; return the model and each MLlib fit's row count."""

    def spy_fit(estimator, df):
        row_counts.append(df.count())
        return fit(estimator, df)

    fit, row_counts = RandomForestRegressor.fit, []
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "_CONDENSE_FROM_CELLS", 0)
        patch.setattr(RandomForestRegressor, "fit", spy_fit)
        return boosting.train_gbt(training, settings), row_counts


def test_single_fit_grows_two_tree_levels(training, monkeypatch):
    model, row_counts = fit_condensed_model(
        training, replace(SETTINGS, feature_share=1), monkeypatch
    )
    assert list(map(len, model.trees)) == [7, 7]
    assert len(row_counts) == 2


def test_features_with_same_null_pattern_avoid_full_table_fit(spark, monkeypatch):
    feature_cols = [f"gap_{i}" for i in range(12)]
    df = spark.range(3000).selectExpr(
        "id",
        *(
            f"if(id % 3 = 0, NULL, pmod(xxhash64(id, '{name}'), 9)) AS {name}"
            for name in feature_cols
        ),
        "if(id % 3 = 0, 50D, id % 5) AS y",
    )
    training_set = TrainingSet.of(df, InputLayout.fit(df, feature_cols), "id", "y")
    stump_settings = replace(SETTINGS, max_depth=1, max_rounds=1)
    model, row_counts = fit_condensed_model(training_set, stump_settings, monkeypatch)
    assert model == boosting.train_gbt(training_set, stump_settings)
    assert row_counts == [4]


def test_model_is_unchanged_when_best_feature_is_not_sampled(training, monkeypatch):
    settings = replace(SETTINGS, feature_share=0.6, max_rounds=8)
    model, _ = fit_condensed_model(training, settings, monkeypatch)
    assert model == boosting.train_gbt(training, settings)


def test_scoring_prunes_unused_feature_columns(training):
    models = cross_validation.fit_folds(training, 2, SETTINGS)
    scores = cross_validation.predict_held_out(models, training)
    assert "idle" not in get_query_plan(scores)
    assert rows_of(scores) == rows_of(
        cross_validation.oof_predict(models, training.matrix)
    )
