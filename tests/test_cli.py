"""End-to-end CLI tests, from CSV inputs to written predictions."""

import pytest

from cardloom import schemas
from cardloom.cli import main
from cardloom.sources.tables import InputFolder, read_table, write_table
from tests.support import read_csv_headers, make_transactions, rows_of

SMALL_TREE_ARGS = "--quick --min-leaf-rows 10 --max-rounds 2"


def run(command):
    main(command.split())


def test_build_train_and_score_from_csv(spark, data_root, tmp_path, caplog):
    inputs = InputFolder(spark, str(data_root / "sf0.001"))
    raw_tables = {
        "train.csv": inputs.train(),
        "test.csv": inputs.test(),
        "historical_transactions.csv": inputs.history(),
        "new_merchant_transactions.csv": inputs.new(),
    }
    for name, df in raw_tables.items():
        write_table(df, str(tmp_path / "data"), name, "csv")
    path_args = f"--data {tmp_path}/data --features {tmp_path}/features"
    run(f"build-features {path_args} --habits --out {tmp_path}/summary")
    run(
        f"train {path_args} --models {tmp_path}/models --results {tmp_path}/trained {SMALL_TREE_ARGS}"
    )
    run(f"score {path_args} --models {tmp_path}/models --results {tmp_path}/scored")

    summary_df = spark.read.parquet(f"{tmp_path}/summary").select(
        "table_name", "feature_count"
    )
    assert dict(summary_df.collect()) == {
        "additional_fields": 16,
        "auth_mean": 1,
        "authorized": 48,
        "final_group": 26,
        "habits": 83,
        "history": 48,
        "new": 48,
    }
    habits_df = spark.read.parquet(f"{tmp_path}/features/habits")
    assert not [
        name for name in habits_df.columns if "target" in name or "outlier" in name
    ]
    importances_dir, predictions_dir, score_dir = sorted(
        (tmp_path / "trained").glob("*_2*Z")
    )
    assert read_csv_headers(importances_dir) == {"feature,fold,importance,fold_splits"}
    assert read_csv_headers(predictions_dir) == {"card_id,target"}
    assert read_csv_headers(score_dir) == {"cv_rmse"}
    trained_rows, scored_rows = (
        rows_of(read_table(spark, str(path), schemas.PREDICTIONS))
        for path in (predictions_dir, tmp_path / "scored" / "predictions")
    )
    assert trained_rows == scored_rows
    assert len(scored_rows) == inputs.test().count()
    for message in ("outliers and", "validation RMSE", "cross-validated RMSE"):
        assert message in caplog.text


def test_raw_files_are_validated_and_ingested(tmp_path, capsys):
    # A synthetic file with one malformed row.
    (tmp_path / "raw.csv").write_text("card_id,installments\nC_1,2\nC_2,two\n")
    run(f"validate --files {tmp_path}/raw.csv")
    assert "C_2,two|installments" in capsys.readouterr().out
    run(f"ingest-files --files {tmp_path}/raw.csv --store {tmp_path}/store")
    run(f"read-store transactions --store {tmp_path}/store")
    assert "C_1" in capsys.readouterr().out


def test_prepared_logs_are_written_to_requested_directory(spark, inputs, tmp_path):
    run(f"prepare-logs --data {inputs.folder} --to {tmp_path}")
    run(
        f"prepare-later late --purchases {inputs.path('late_transactions')} --to {tmp_path}"
    )
    history_df, late_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("history", "late")
    )
    assert (late_df.columns, late_df.count()) == (
        history_df.columns,
        inputs.late().count(),
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    make_transactions(spark, {}, {}).write.parquet(f"{tmp_path}/landing")
    run(f"stream period-stats --landing {tmp_path}/landing --store {tmp_path}/store")
    run(f"read-store period_stats --store {tmp_path}/store --out {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").first().installments_count == 2


@pytest.mark.usefixtures("spark")
def test_queries_are_run_by_name(awkward_dir, capsys):
    run(f"query value_range --data {awkward_dir}")
    assert "max_value" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query saved_model --data {awkward_dir}")


def test_predict_from_raw_uses_fixed_output_names(spark, inputs, tmp_path):
    run(
        f"predict-from-raw --data {inputs.folder} --results {tmp_path} {SMALL_TREE_ARGS}"
    )
    assert read_csv_headers(tmp_path / "importances") == {
        "feature,fold,importance,fold_splits"
    }
    predictions_df = read_table(
        spark, str(tmp_path / "predictions"), schemas.PREDICTIONS
    )
    assert rows_of(predictions_df.select("card_id")) == rows_of(
        inputs.test().select("card_id")
    )


def test_cards_are_profiled_and_validated(inputs, capsys):
    run(f"report --cards {inputs.path('train_cards')}")
    assert "cardinality" in capsys.readouterr().out
    with pytest.raises(ValueError, match="unreadable"):
        run(f"load-cards --data {inputs.folder} --strict")


def test_approval_stream_counts_card_in_both_sets_as_train(spark, inputs, tmp_path):
    make_transactions(spark, {"card_id": "C_in_both"}, {"card_id": None}).write.parquet(
        f"{tmp_path}/landing"
    )
    path_args = (
        f"--data {inputs.folder} --landing {tmp_path}/landing --store {tmp_path}/store"
    )
    run(f"stream-approval {path_args} --out {tmp_path}/out")
    daily_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows_of(daily_df.select("card_set", "transactions_count")) == [
        ("train", 1),
        ("unlisted", 1),
    ]
