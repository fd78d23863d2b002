"""Folds fitted concurrently share cores and produce the same models as standalone fits."""

import pytest

from cardloom.model import boosting, cross_validation, inputs
from cardloom.model.fold_folder import FoldCheckpointStore
from cardloom.model.inputs import InputLayout, TrainingSet
from cardloom.model.settings import TreeSettings

NUM_FOLDS = 3
SETTINGS = TreeSettings(max_depth=2, min_leaf_rows=20, feature_share=1, max_rounds=1)


@pytest.mark.parametrize("in_folder", [False, True])
def test_concurrent_folds_limit_tasks_per_pass(spark, tmp_path, monkeypatch, in_folder):
    def spy_map_in_arrow(df, func, schema):
        task_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(inputs, "_MIN_ROWS_PER_TASK", 10)
    df = spark.range(900).selectExpr(
        "id", "id % 3 + 1 AS fold", "id % 31 AS x", "sqrt(x) AS y"
    )
    training = TrainingSet.of(df, InputLayout(["x"], {}), "id", "y", ["fold"])
    standalone_model, _ = cross_validation.fit_fold(training, 2, SETTINGS)

    map_in_arrow = type(df).mapInArrow
    task_counts = []
    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(boosting, "_CONDENSE_FROM_CELLS", 0)
    if in_folder:
        checkpoint_store = FoldCheckpointStore(spark, str(tmp_path))
        checkpoint_store.fit(training, NUM_FOLDS, SETTINGS)
        models = checkpoint_store.models()
    else:
        models = cross_validation.fit_folds(training, NUM_FOLDS, SETTINGS)
    assert models[2] == standalone_model
    assert max(task_counts) <= (spark.sparkContext.defaultParallelism + 1) // 2
