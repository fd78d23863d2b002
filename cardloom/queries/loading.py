"""Queries that read and write raw CSV files, card tables, feature folders and predictions."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.concurrency import map_concurrently
from cardloom.operators.profiling import non_null_counts
from cardloom.operators.stacking import union_with_source
from cardloom.plans import cards, csv_import, ingest, spending, training
from cardloom.schemas import CARD_KEY, PREDICTIONS
from cardloom.sources import csv_files, feature_folder
from cardloom.sources.store import Store
from cardloom.sources.tables import InputFolder, read_table, write_table
from cardloom.workspace import checkpoint, new_work_folder

FEATURE_FILE_KEY = ["feature_table", "file_name"]

# Column types used to read the feature tables supplied by other teams.
SUPPLIED_TYPES = {
    "app_logins": "bigint",
    "app_minutes": "double",
    "limit_cents": "bigint",
    "utilization": "double",
    "risk_band": "string",
    "help_calls": "bigint",
    "satisfaction": "double",
    "retired_rating": "double",
}


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw transaction files, quarantine invalid records and return the typed valid rows."""
    lines_df = InputFolder(spark, data_dir).parquet("transaction_csv_lines")
    store = Store(spark, new_work_folder(spark, "ingest"))
    ingest.ingest_files(csv_files.attach_headers(lines_df), store)
    return store.read(ingest.ACCEPTED_TABLE)


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed transaction line and its rejection reason, without ingesting data."""
    lines_df = InputFolder(spark, data_dir).parquet("transaction_csv_lines")
    malformed_df = ingest.find_malformed_lines(csv_files.attach_headers(lines_df))
    return malformed_df.select("line_id", "file_name", "line_no", "reason", "line_text")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and return the schemas of the supplied feature tables, and write the typed tables."""
    lines_df = csv_files.attach_headers(
        InputFolder(spark, data_dir).parquet("feature_csv_lines"), FEATURE_FILE_KEY
    )
    schema_df = checkpoint(csv_files.infer_csv_schema(lines_df, ["feature_table"]))
    tables = csv_files.parse_typed_tables(lines_df, schema_df, "feature_table")
    folder = new_work_folder(spark, "typed-features")
    map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return schema_df


def import_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import transaction and feature files without a declared schema and return record counts."""
    inputs = InputFolder(spark, data_dir)
    tables = {
        name: inputs.parquet(name)
        for name in ("transaction_csv_lines", "feature_csv_lines")
    }
    lines_df = csv_files.attach_headers(
        union_with_source(tables, "source"), ["source", "file_name"]
    )
    report_df = csv_import.import_records(lines_df, new_work_folder(spark, "imported"))
    counts_df = report_df.drop("header", "first_faulty_line", "table")
    return counts_df.withColumnRenamed("source", "source_table")


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load train and test cards with activation dates, ages and the outlier flag."""
    inputs = InputFolder(spark, data_dir)
    return cards.load_cards(inputs.train(), inputs.test())


def load_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load test cards with activation dates and ages."""
    return cards.load_entities(InputFolder(spark, data_dir).test())


def merge_feature_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all cards to every supplied feature table."""
    inputs = InputFolder(spark, data_dir)
    keys_df = cards.union_card_sets(inputs.train(), inputs.test()).select(
        cards.CARD_SET, CARD_KEY
    )
    joined_df = cards.merge_feature_folder(
        keys_df, _write_supplied_features(inputs), SUPPLIED_TYPES
    )
    return joined_df.select(*keys_df.columns, *SUPPLIED_TYPES)


def scan_feature_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the supplied feature tables and their columns with non-null counts."""
    folder = _write_supplied_features(InputFolder(spark, data_dir))
    tables = feature_folder.scan_feature_dir(spark, folder, skip_faulty=True)
    counts_by_table = {name: non_null_counts(table) for name, table in tables.items()}
    return union_with_source(counts_by_table, "feature_table")


def write_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six spending tables to a feature folder and return a summary of its contents."""
    inputs = InputFolder(spark, data_dir)
    folder = new_work_folder(spark, "features")
    return spending.build_feature_folder(
        inputs.history(), inputs.new(), folder
    ).summary()


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline test predictions to CSV and read them back."""
    inputs = InputFolder(spark, data_dir)
    results = InputFolder(spark, new_work_folder(spark, "results"))
    training.baseline_predictions(inputs.train(), inputs.test(), results.folder)
    return read_table(spark, results.path("predictions"), PREDICTIONS)


def _write_supplied_features(inputs: InputFolder) -> str:
    """Write the supplied feature lines as CSV files in a new feature folder and return its path."""
    folder = new_work_folder(inputs.spark, "supplied-features")
    csv_files.write_csv_files(
        inputs.parquet("feature_csv_lines"), folder, FEATURE_FILE_KEY
    )
    return folder
