"""Tests that bin edges are computed without materializing rows outside the sample."""

from cardloom.model import inputs
from cardloom.model.inputs import InputLayout, TrainingSet
from cardloom.workspace import materialize_as_parquet
from tests.support import get_query_plan


def test_wide_table_is_sampled_with_columnar_scans(spark, monkeypatch):
    feature_names = [f"x_{i}" for i in range(110)]
    feature_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 99)) AS {name}" for name in feature_names
    )
    df = materialize_as_parquet(
        spark.range(500, numPartitions=2).selectExpr("id", "1D AS y", *feature_exprs),
        "rows",
    )
    sample = (
        df.selectExpr("*", "xxhash64(id) AS draw").orderBy("draw").limit(50).toArrow()
    )

    def to_arrow_spy(source_df):
        plans.append(get_query_plan(source_df))
        return original_to_arrow(source_df)

    original_to_arrow, plans = type(df).toArrow, []
    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    monkeypatch.setattr(inputs, "EDGE_SAMPLE_ROWS", 50)
    edges = TrainingSet.of(df, InputLayout(feature_names, {}), "id", "y").edges
    assert edges == [
        inputs.compute_bin_edges(sample[name].to_numpy(), inputs.NUM_BINS)
        for name in feature_names
    ]
    assert ["Batched: true" in plan for plan in plans] == [True, True]
