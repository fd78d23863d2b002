"""Reading and writing whole tables, as Parquet or as CSV with a header."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardloom import filesystem, schemas
from cardloom.functions.names import column, quoted
from cardloom.operators.cleaning import select_columns

# RFC 4180 CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Output subfolder holding an ownership marker for each table created by `write_table`.
_MANAGED_TABLES = "_tables"

# A task keeps up to this many files open, then falls back to sorting the remaining rows.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path, or recursively its first entry, has a `.parquet` extension."""
    while not path.endswith(".parquet"):
        names = filesystem.list_names(spark, path)
        if not names:
            return False
        path = filesystem.join(path, names[0])
    return True


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet or CSV into a declared schema, matching columns by name.

    Missing columns and malformed CSV values raise an error. So do multiline records, since files
    containing them are not splittable. Use `plans.ingest` instead for files that may have
    malformed lines or inconsistent headers.
    """
    if is_parquet_path(spark, path):
        return conform_to_schema(spark.read.parquet(path), schema)
    reader = spark.read.options(**_CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    header = reader.csv(path).schema
    fields = [
        schema[field.name] if field.name in schema.names else field for field in header
    ]
    return conform_to_schema(reader.csv(path, schema=StructType(fields)), schema)


def conform_to_schema(table: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    if missing_columns := [name for name in schema.names if name not in table.columns]:
        raise ValueError(f"the table lacks these columns: {', '.join(missing_columns)}")
    return table.selectExpr(
        *(
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) {quoted(f.name)}"
            for f in schema
        )
    )


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a transactions table, parsing `purchase_date` during the scan."""
    return read_table(spark, path, schemas.TRANSACTIONS)


def write_table(
    table: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    replace: bool = False,
) -> str:
    """Write the table `name` under `folder`, one file per task, and return its path.

    With `replace`, overwrite an earlier version written by this function. Anything else at that
    path is never overwritten, so passing the wrong folder cannot destroy unrelated data.
    """
    if not name or "/" in name or name.startswith((".", "_")):
        raise ValueError(f"{name!r} is not a table name")
    spark = table.sparkSession
    path = filesystem.join(folder, name)
    marker_path = filesystem.join(folder, _MANAGED_TABLES, f"{name}.json")
    is_managed = filesystem.exists(spark, marker_path)
    if filesystem.exists(spark, path) and not (replace and is_managed):
        raise FileExistsError(f"{path} exists and is not this job's to replace")
    if not is_managed:
        filesystem.write_json(spark, marker_path, {"table": name})
    writer = table.write.mode("overwrite" if replace else "error").format(file_format)
    if file_format == "csv":
        writer = writer.options(**_CSV_DIALECT, timestampNTZFormat=_CSV_TIMESTAMP)
    writer.save(path)
    return path


def write_partitions_concurrently(
    table: DataFrame, path: str, by: str, **options: str
) -> None:
    """Write a new Parquet table partitioned by the low-cardinality column `by`.

    By default, each task first sorts its rows by the partition column. Concurrent output writers
    are enabled to avoid that sort, unless the session already sets its own writer limit.
    """
    conf = table.sparkSession.conf
    is_unset = conf.get(_MAX_WRITERS_SETTING, None) is None
    if is_unset:
        conf.set(_MAX_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
    try:
        table.write.options(**options).partitionBy(by).parquet(path)
    finally:
        if is_unset:
            conf.unset(_MAX_WRITERS_SETTING)


def write_partitioned(
    table: DataFrame, path: str, by: str, **options: str
) -> DataFrame:
    """Write a new Parquet table partitioned on `by`, and read it back."""
    write_partitions_concurrently(table, path, by, **options)
    return select_columns(
        table.sparkSession.read.schema(table.schema).parquet(path), table.columns
    )


def write_predictions(
    scored_df: DataFrame, key: str, folder: str, name: str = "predictions"
) -> str:
    """Write each key's `prediction` as CSV with the header `<key>,target`, and return the path."""
    predictions_df = scored_df.select(
        column(key), column("prediction").alias(schemas.LABEL)
    )
    return write_table(predictions_df, folder, name, "csv", replace=True)


@dataclass(frozen=True)
class InputFolder:
    """A folder of input tables, each named `NAME.parquet`, `NAME.csv` or just `NAME`."""

    spark: SparkSession
    folder: str

    def path(self, *names: str) -> str:
        """Return the path of the first table in `names` that exists."""
        for name in names:
            for entry in (f"{name}.parquet", f"{name}.csv", name):
                path = filesystem.join(self.folder, entry)
                if filesystem.exists(self.spark, path):
                    return path
        raise FileNotFoundError(f"no table {' or '.join(names)} in {self.folder}")

    def parquet(self, name: str) -> DataFrame:
        """Read a Parquet table using its stored schema."""
        return self.spark.read.parquet(self.path(name))

    def history(self) -> DataFrame:
        """Read purchase attempts up to each card's scoring month."""
        return scan_transactions(self.spark, self.path("historical_transactions"))

    def new(self) -> DataFrame:
        """Read purchases from the two months after each card's scoring month."""
        return scan_transactions(self.spark, self.path("new_merchant_transactions"))

    def logs(self) -> dict[str, DataFrame]:
        """Return both transaction tables, keyed by name."""
        return {"history": self.history(), "new": self.new()}

    def late(self) -> DataFrame:
        """Read historical purchase attempts that arrived after the history was exported."""
        return read_table(
            self.spark, self.path("late_transactions"), schemas.LATE_TRANSACTIONS
        )

    def train(self) -> DataFrame:
        """Read the training cards, labeled with a loyalty score."""
        return read_table(
            self.spark, self.path("train_cards", "train"), schemas.TRAIN_CARDS
        )

    def test(self) -> DataFrame:
        """Read the test cards to score."""
        return read_table(
            self.spark, self.path("test_cards", "test"), schemas.TEST_CARDS
        )
