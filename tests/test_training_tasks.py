"""Training data is partitioned evenly so that no core sits idle during a boosting pass."""

from cardloom.model import inputs
from cardloom.model.inputs import InputLayout, TrainingSet


def test_file_count_is_multiple_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(inputs, "_MAX_CELLS_PER_TASK", 100)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(100 * (num_cores + 1)).selectExpr("id", "id AS x", "1D AS y")
    training = TrainingSet.of(df, InputLayout(["x"], {}), "id", "y")
    assert len(training.packed.inputFiles()) == 2 * num_cores
    assert training.packed.count() == df.count()
