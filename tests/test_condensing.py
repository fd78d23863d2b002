"""Tests that trees fitted on condensed rows match trees fitted on the full training set."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from cardloom.model import boosting
from cardloom.model.inputs import InputLayout, TrainingSet
from cardloom.model.settings import TreeSettings

NUM_ROWS = 6000
SETTINGS = TreeSettings(max_depth=2, min_leaf_rows=20, learning_rate=0.5, max_rounds=2)
NOISE_COLUMNS = [f"noise_{i}" for i in range(6)]


def make_training_set(spark, feature_names):
    """Build a training set whose label depends on `x`, `gap`, `colour`, `flag` and whether `gap` is null."""
    df = spark.range(NUM_ROWS).selectExpr(
        "id",
        "pmod(xxhash64(id, 1), 1000) / 100 AS x",
        "2 * x AS twin",
        "if(id % 7 = 0, NULL, pmod(xxhash64(id, 2), 20)) AS gap",
        "string(pmod(xxhash64(id, 3), 3)) AS colour",
        "id % 2 AS flag",
        "1 - flag AS mirror",
        *(f"pmod(xxhash64(id, '{name}'), 50) AS {name}" for name in NOISE_COLUMNS),
        "2 * sin(x) + coalesce(gap / 9, 4) + if(colour = '1', 3, 0) + flag AS y",
    )
    return TrainingSet.of(df, InputLayout.fit(df, feature_names), "id", "y")


@pytest.fixture
def condensed_fit(monkeypatch):
    """Provide a trainer that forces condensing and returns the model and each MLlib fit's row count."""

    def train(training_set, settings):
        def fit_spy(estimator, df):
            row_counts.append(df.count())
            return original_fit(estimator, df)

        original_fit = RandomForestRegressor.fit
        row_counts = []
        with monkeypatch.context() as patch:
            patch.setattr(boosting, "_CONDENSE_FROM_CELLS", 0)
            patch.setattr(RandomForestRegressor, "fit", fit_spy)
            return boosting.train_gbt(training_set, settings), row_counts

    return train


@pytest.mark.parametrize(
    "changes", [{}, {"max_depth": 3, "max_leaves": 6, "feature_share": 0.4}]
)
def test_condensing_produces_same_model_from_fewer_rows(spark, condensed_fit, changes):
    training_set = make_training_set(
        spark, ["x", "twin", "gap", "colour", "flag", *NOISE_COLUMNS]
    )
    model, row_counts = condensed_fit(training_set, replace(SETTINGS, **changes))
    assert model == boosting.train_gbt(training_set, replace(SETTINGS, **changes))
    assert sum(row_counts) / len(row_counts) < NUM_ROWS / 5


def test_tie_between_complementary_features_falls_back_to_all_rows(
    spark, condensed_fit
):
    training_set = make_training_set(spark, ["flag", "mirror"])
    stump_settings = replace(
        SETTINGS, max_depth=1, max_rounds=1, row_share=1, feature_share=1
    )
    model, row_counts = condensed_fit(training_set, stump_settings)
    assert model == boosting.train_gbt(training_set, stump_settings)
    assert row_counts[-1] == NUM_ROWS


def test_bin_totals_are_computed_without_copying_rows(
    spark, condensed_fit, monkeypatch
):
    def map_in_arrow_spy(df, function, schema):
        captured_functions.append(function)
        return original_map_in_arrow(df, function, schema)

    training_set = make_training_set(spark, ["flag", *NOISE_COLUMNS])
    original_map_in_arrow = type(training_set.packed).mapInArrow
    captured_functions = []
    monkeypatch.setattr(type(training_set.packed), "mapInArrow", map_in_arrow_spy)
    condensed_fit(training_set, replace(SETTINGS, max_depth=1, max_rounds=1))
    for data_type in (pa.binary(), pa.large_binary()):
        bins = pa.array([bytes(7)] + [bytes([1] * 7)] * NUM_ROWS, data_type)
        columns = {"bins": bins, "label": [2.0] * len(bins), "place": [0] * len(bins)}
        batch = pa.record_batch(columns).slice(1)
        tracemalloc.start()
        (output_batch,) = captured_functions[0]([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert np.frombuffer(output_batch["totals"][0].as_py())[:4].tolist() == [
            0,
            0,
            NUM_ROWS,
            2 * NUM_ROWS,
        ]
        assert peak_bytes < 40 * NUM_ROWS
