"""Tests for file readers and writers. All CSV data is synthetic; some is deliberately malformed."""

import logging
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardloom import schemas
from cardloom.operators.cleaning import nans_to_nulls
from cardloom.plans import audits, cards, csv_import, ingest, spending
from cardloom.sources import csv_files, tables
from cardloom.sources.feature_folder import (
    FeatureBuild,
    scan_feature_dir,
    write_feature_tables,
)
from tests.support import (
    read_csv_headers,
    get_file_mtimes,
    make_transactions,
    rows_of,
    settings,
    table,
)

CARDS_CSV = """target,feature_3,feature_2,feature_1,note,card_id,first_active_month
-31.5,0,2,5,x,C_1,2017-12
NaN,1,,3,y,C_2,soon
"""


def write_files(folder, **contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_transactions_round_trip_through_csv(spark, inputs, tmp_path):
    # CSV cannot distinguish empty strings from nulls, so normalize them to null first.
    history = nans_to_nulls(inputs.history()).replace("", None)
    reordered_df = history.select(*sorted(history.columns))
    path = tables.write_table(reordered_df, str(tmp_path), "history", "csv")
    assert rows_of(tables.scan_transactions(spark, path)) == rows_of(history)


def test_cards_are_read_from_csv_by_column_name(spark, tmp_path, caplog):
    folder = tables.InputFolder(
        spark, write_files(tmp_path, train=CARDS_CSV, test=CARDS_CSV)
    )
    assert rows_of(cards.load_cards(folder.train(), folder.test())) == [
        ("test", "C_1", date(2017, 12, 1), 62, 5, 2, 0, None, None),
        ("test", "C_2", None, None, 3, None, 1, None, None),
        ("train", "C_1", date(2017, 12, 1), 62, 5, 2, 0, -31.5, 1),
        ("train", "C_2", None, None, 3, None, 1, None, 0),
    ]
    assert (
        "2 cards have an unreadable first_active_month, such as C_2: soon"
        in caplog.text
    )
    with pytest.raises(ValueError, match="unreadable"):
        cards.load_cards(folder.train(), folder.test(), strict=True)


def test_card_report_logs_key_uniqueness(inputs, caplog):
    caplog.set_level(logging.INFO, "cardloom")
    audits.card_table_report(inputs.train())
    assert "card_id is unique" in caplog.text
    assert caplog.text.count("preview:") == 4
    audits.card_table_report(inputs.train().union(inputs.train()))
    assert "card_id is not unique" in caplog.text


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("card_id\nC_1\n", "lacks these columns: target"),
        ("card_id,target\nC_1,high\n", "FAILED_READ_FILE"),
        ('card_id,target\n"C_\n1",2\n', "FAILED_READ_FILE"),
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, text, message):
    with pytest.raises(Exception, match=message):
        tables.read_table(
            spark, write_files(tmp_path, bad=text), schemas.PREDICTIONS
        ).collect()


def test_write_predictions_overwrites_only_previous_predictions(spark, tmp_path):
    output_dir = write_files(tmp_path, notes="keep me")
    for card_id in ("C_1", "C_2"):
        scored_df = table(spark, "prediction double, card_id string", (0.25, card_id))
        path = tables.write_predictions(scored_df, "card_id", output_dir)
    assert read_csv_headers(path) == {"card_id,target"}
    assert rows_of(tables.read_table(spark, path, schemas.PREDICTIONS)) == [
        ("C_2", 0.25)
    ]
    assert (tmp_path / "notes.csv").exists()


def test_external_data_is_not_overwritten(spark, tmp_path):
    write_files(tmp_path / "history", precious="keep me")
    with pytest.raises(FileExistsError):
        write_feature_tables({"history": spark.range(1)}, str(tmp_path))
    assert (tmp_path / "history" / "precious.csv").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_path_traversal_in_table_name_is_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        tables.write_table(spark.range(1), str(tmp_path / "inner" / "tables"), name)


def test_schema_inference_considers_all_values_in_all_files(spark, tmp_path, caplog):
    header = "whole,late.fraction,huge,word,blank\n"
    folder = write_files(
        tmp_path,
        first=header + "1,1,1,1,\nNaN,2,2,NaN,NaN\n\ntoo,short\n",
        second=header + '-3,2.5,9223372036854775808," 4",\n',
    )
    result_df = csv_files.scan_csv(spark, folder, skip_faulty=True)
    assert "skipping 1 faulty records, the first at line 5" in caplog.text
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert rows_of(result_df) == [
        (-3, 2.5, 2.0**63, " 4", None),
        (1, 1.0, 1.0, "1", None),
        (None, 2.0, 2.0, "NaN", None),
    ]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    file_lines = {
        name: [f"{name},{n}" for n in range(1, 501)] for name in ("a b+%", "c")
    }
    folder = write_files(
        tmp_path, **{name: "\n".join(lines) for name, lines in file_lines.items()}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert rows_of(csv_files.read_lines(spark, folder).drop("file_path")) == [
            (f"{name}.csv", line_no, text, [name, "1"])
            for name, lines in file_lines.items()
            for line_no, text in enumerate(lines, start=1)
        ]


def test_no_rows_are_lost_when_parallelism_changes_before_action(
    spark, store, tmp_path
):
    expected = [(f"C_{i:05}", i) for i in range(5000)]
    text = "card_id,city_id\n" + "".join(
        f"{card_id},{city_id}\n" for card_id, city_id in expected
    )
    folder = write_files(tmp_path / "raw", cities=text)
    keys_df = table(spark, "card_id string", *expected)

    def simulate_parallelism(num_partitions):
        split_conf = {"minPartitionNum": str(num_partitions), "openCostInBytes": "100"}
        return settings(
            spark,
            {f"spark.sql.files.{name}": value for name, value in split_conf.items()},
        )

    with simulate_parallelism(2):
        lines = csv_files.read_lines(spark, folder)
        results = [
            csv_files.scan_csv(spark, folder),
            cards.merge_feature_folder(keys_df, folder),
        ]
    with simulate_parallelism(5):
        ingest.ingest_files(lines, store)
        results.append(store.read(ingest.ACCEPTED_TABLE).select("card_id", "city_id"))
        assert list(map(rows_of, results)) == [expected] * 3


def test_missing_header_raises(spark):
    lines = table(
        spark, "file_name string, line_no bigint, line_text string", ("f", 2, "1")
    )
    with pytest.raises(Exception, match="no header line in f"):
        csv_files.attach_headers(lines).collect()


def test_short_records_are_padded_and_quoted_newlines_are_preserved(spark, tmp_path):
    folder = write_files(
        tmp_path, notes='id,"the\nnote"\n1,"two\n\n""lines"""\n2\n\n3,"a,b"\n'
    )
    result_df = csv_files.scan_csv(spark, folder)
    assert result_df.dtypes == [("id", "bigint"), ("the\nnote", "string")]
    assert rows_of(result_df) == [(1, 'two\n\n"lines"'), (2, None), (3, "a,b")]


@pytest.mark.parametrize("record", ["1,2,3", '1,"never closed'])
def test_malformed_record_raises(spark, tmp_path, record):
    with pytest.raises(
        ValueError, match="1 faulty records, the first at line 3 of .*bad.csv"
    ):
        csv_files.scan_csv(
            spark, write_files(tmp_path, bad=f"a,b\n0,0\n{record}\n4,5\n")
        )


def test_import_is_atomic_per_file(spark, tmp_path, caplog):
    raw_dir = write_files(
        tmp_path / "raw",
        bare="a,b\n",
        good='n,note\n1,"two\nlines"\n2\nNaN,x\n',
        long="a,b\n1,2\n1,2,3\n",
        unclosed='a,b\n1,"2\n3,4\n',
    )
    with pytest.raises(ValueError, match="long.csv .* refused for line 3"):
        csv_import.import_folder(spark, raw_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()

    report = csv_import.import_folder(spark, raw_dir, str(tmp_path / "out"))
    assert rows_of(
        report.select("file_name", "status", "first_faulty_line", "stored_rows")
    ) == [
        ("bare.csv", "loaded", None, 0),
        ("good.csv", "loaded", None, 3),
        ("long.csv", "refused", 3, 0),
        ("unclosed.csv", "refused", 2, 0),
    ]
    assert "unclosed.csv" in caplog.text
    imported_df = csv_import.read_imported(
        spark, str(tmp_path / "out"), report.first().source, "good.csv"
    )
    assert rows_of(imported_df) == [(1, "two\nlines"), (2, None), (None, "x")]


def test_files_with_same_name_are_both_ingested_and_not_reread(spark, store, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for day in ("d1", "d2", "d2"):
        if not (raw_dir / day).exists():
            write_files(raw_dir / day, purchases=f"card_id\nC_{day}\n")
        ingest.ingest_folder(str(raw_dir), store)
        # Change the content but preserve size and mtime, so only a reread would detect it.
        first_file = raw_dir / "d1" / "purchases.csv"
        mtime_ns = first_file.stat().st_mtime_ns
        first_file.write_text("card_id\nC_xx\n")
        os.utime(first_file, ns=(mtime_ns, mtime_ns))
    assert rows_of(store.read(ingest.ACCEPTED_TABLE).select("card_id")) == [
        ("C_d1",),
        ("C_d2",),
    ]


def test_large_files_are_split_into_parts_with_headers(spark, tmp_path):
    rows = [("f", 1, "n"), *(("f", n, str(n)) for n in range(9, 1, -1))]
    lines = table(spark, "file_name string, line_no bigint, line_text string", *rows)
    csv_files.write_csv_files(
        lines, str(tmp_path / "files"), ["file_name"], lines_per_piece=4
    )
    parts = sorted(path.read_text().split() for path in tmp_path.rglob("part-*"))
    assert parts == [["n", "2", "3"], ["n", "4", "5", "6", "7"], ["n", "8", "9"]]


def test_ingest_is_idempotent_and_quarantines_malformed_records(spark, store, tmp_path):
    first_csv = "card_id,month_lag\nC_1,-1\nC_1,-1\n\nC_2,soon\n"
    second_csv = "purchase_date,card_id\n2017-05-01 10:00:00,C_3\nC_4\n"
    for files in (
        {"first": first_csv},
        {},
        {"second": second_csv, "bare": "card_id\n"},
    ):
        folder = write_files(tmp_path / "raw", **files)
        ingest.ingest_folder(folder, store)

    purchase_date = datetime(2017, 5, 1, 10)
    accepted_df = store.read(ingest.ACCEPTED_TABLE)
    assert rows_of(accepted_df.select("card_id", "month_lag", "purchase_date")) == [
        ("C_1", -1, None),
        ("C_1", -1, None),
        ("C_3", None, purchase_date),
    ]
    assert rows_of(store.read(ingest.QUARANTINE_TABLE)) == [
        ("first.csv", 5, "month_lag", "C_2,soon"),
        ("second.csv", 3, "field_count", "C_4"),
    ]
    assert rows_of(ingest.read_ledger(store)) == [
        ("bare.csv", 0, 0, 0, None, None),
        ("first.csv", 2, 1, 1, None, None),
        ("second.csv", 1, 1, 0, purchase_date, purchase_date),
    ]


def test_feature_folder_supports_mixed_formats(spark, tmp_path, caplog):
    folder = write_files(tmp_path, visits="visits,card_id\n1,C_1\n2,C_1\n3,\n")
    (tmp_path / "README.txt").write_text("Not a table.")
    limits_df = table(spark, "card_id string, limit double", ("C_2", 0.5))
    write_feature_tables({"limits": limits_df}, folder)
    tables.write_table(limits_df.toDF("card_id", "ratio"), folder, "ratios", "csv")

    assert list(scan_feature_dir(spark, folder)) == ["limits", "ratios", "visits"]
    joined_df = cards.merge_feature_folder(
        table(spark, "card_id string", ("C_1",), ("C_2",)), folder
    )
    assert rows_of(joined_df) == [
        ("C_1", None, None, 1),
        ("C_1", None, None, 2),
        ("C_2", 0.5, 0.5, None),
    ]
    assert "visits lists 1 cards more than once, such as C_1" in caplog.text


def test_wide_csv_tables_can_be_joined_and_validated(spark, tmp_path):
    values = range(60)
    header = ",".join(f"f{n}" for n in values)
    row = ",".join(map(str, values))
    folder = write_files(tmp_path, wide=f"card_id,{header}\nC_1,{row}\n")
    keys_df = table(spark, "card_id string", ("C_1",))
    joined_df = cards.merge_feature_folder(keys_df, folder)
    assert rows_of(joined_df) == [("C_1", *values)]
    parsed_df = csv_files.parse_lines(
        csv_files.read_lines(spark, folder), joined_df.schema
    )
    accepted_df = parsed_df.filter(F.col("status") == csv_files.ACCEPTED).select(
        "record.*"
    )
    assert rows_of(keys_df.join(accepted_df, "card_id")) == [("C_1", *values)]


def test_numeric_card_ids_are_read_as_strings(spark, tmp_path):
    folder = write_files(
        tmp_path, visits="card_id,visits\n007,1\n7,2\n", empty="card_id,calls\n"
    )
    joined_df = cards.merge_feature_folder(
        table(spark, "card_id string", ("007",), ("C_1",)), folder
    )
    assert rows_of(joined_df) == [("007", None, 1), ("C_1", None, None)]


def test_failed_build_is_rejected_on_read_and_can_be_resumed(spark, tmp_path):
    folder, valid_df = str(tmp_path), spark.range(5)
    failing_df = valid_df.filter(F.assert_true(F.col("id") < 4).isNull())
    write_feature_tables({"a": valid_df.limit(1), "b": valid_df.limit(1)}, folder)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_feature_tables({"a": valid_df, "b": failing_df}, folder)
    with pytest.raises(ValueError, match="unfinished feature tables .*: b"):
        scan_feature_dir(spark, folder)
    with pytest.raises(ValueError, match="other tables or settings"):
        write_feature_tables(
            {"a": valid_df, "b": valid_df}, folder, settings={"day": "1"}, resume=True
        )

    mtimes_before = get_file_mtimes(tmp_path / "a")
    build = write_feature_tables({"a": failing_df, "b": valid_df}, folder, resume=True)
    assert rows_of(build.summary()) == [("a", 1, 0, 5), ("b", 2, 0, 5)]
    assert get_file_mtimes(tmp_path / "a") == mtimes_before


def test_tables_from_previous_build_do_not_count_as_finished(spark, tmp_path):
    write_feature_tables({"a": spark.range(1)}, str(tmp_path))
    assert FeatureBuild.start(spark, str(tmp_path), ["a"], {}).unfinished() == ["a"]


def test_resumed_build_skips_sources_of_finished_tables(spark, tmp_path):
    folder = str(tmp_path)
    valid_df = make_transactions(spark, {})
    failing_df = valid_df.repartition(1).filter(
        "assert_true(card_id IS NULL, 'unreadable') IS NULL"
    )
    with pytest.raises(Exception, match="unreadable"):
        spending.build_feature_folder(valid_df, failing_df, folder)
    runs = spending.build_feature_folder(
        failing_df, valid_df, folder, resume=True
    ).finished()
    assert [name for name, run in runs.items() if run == 2] == [
        "additional_fields",
        "new",
    ]
    assert len(runs) == 6


def test_resumed_build_does_not_recompute_finished_profiles(spark, tmp_path):
    folder = str(tmp_path)
    valid_df = make_transactions(spark, {}, {"authorized_flag": "N"})
    spending.build_feature_folder(valid_df, valid_df, folder)
    for name in ("auth_mean", "final_group"):
        tables.write_table(spark.range(0), folder, name, replace=True)
    failing_col = F.expr("if(card_id IS NULL, merchant_id, raise_error('unreadable'))")
    failing_merchant_df = valid_df.repartition(1).withColumn("merchant_id", failing_col)
    build = spending.build_feature_folder(
        failing_merchant_df, valid_df, folder, resume=True
    )
    rebuilt_df = build.summary().filter("built_in_run = 2")
    assert rows_of(rebuilt_df) == [("auth_mean", 2, 1, 1), ("final_group", 2, 26, 1)]
