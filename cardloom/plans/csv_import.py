"""Import CSV files with schema inference, loading or rejecting each file in full.

Records with too few fields are padded. A file is rejected if any record has too many fields or an
unclosed quote. Files with the same column names and inferred types share a Parquet table, where
`_source` and `_file` identify each row's origin. The `files` report table accounts for every record.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.concurrency import map_concurrently
from cardloom.functions.names import quoted
from cardloom.functions.parsing import csv_fields
from cardloom.operators.joins import lookup_join
from cardloom.sources import csv_files
from cardloom.sources.tables import write_partitioned, write_table
from cardloom.workspace import checkpoint, new_work_folder

logger = logging.getLogger(__name__)

REPORT_TABLE = "files"

_FILE_KEY = ["source", "file_name"]
_MAX_LOGGED_REJECTIONS = 20


def import_folder(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Import files from `input_path` recursively. Each file's `source` is its parent directory."""
    records_df = csv_files.merge_multiline_records(
        csv_files.read_lines(spark, input_path)
    )
    source = F.regexp_replace("file_path", "/[^/]*$", "")
    return import_records(records_df.withColumn("source", source), output_dir, strict)


def import_records(
    records_df: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Import CSV lines with `header` and `source` columns into `output_dir` and return the report.

    If `strict` is set, a rejected file raises `ValueError` and no output is written.
    """
    files_df = checkpoint(_summarize_files(records_df))
    _report_rejections(files_df, strict)

    valid_files_df = files_df.filter("status = 'loaded'").select(
        *_FILE_KEY, F.lit(True).alias("_loaded")
    )
    padded_df = csv_files.pad_short_records(
        lookup_join(records_df, valid_files_df, _FILE_KEY).filter("_loaded")
    )
    columns = F.collect_list(F.struct("column_name", "inferred_type"))
    column_types = F.map_from_entries(F.sort_array(columns))
    schemas_df = checkpoint(
        csv_files.infer_csv_schema(padded_df, _FILE_KEY)
        .groupBy(_FILE_KEY)
        .agg(F.to_json(column_types).alias("types"))
        .withColumn("table", F.concat(F.lit("records-"), F.md5("types")))
    )
    counts_df = _write_typed_tables(
        lookup_join(padded_df, schemas_df.drop("types"), _FILE_KEY),
        schemas_df,
        output_dir,
    )
    report_df = files_df.join(schemas_df.drop("types"), _FILE_KEY, "left").join(
        counts_df, _FILE_KEY, "left"
    )
    report_path = write_table(
        report_df.fillna({"stored_rows": 0}), output_dir, REPORT_TABLE
    )
    return records_df.sparkSession.read.parquet(report_path)


def read_imported(
    spark: SparkSession, import_dir: str, source: str, file_name: str
) -> DataFrame:
    """Read the records of one imported file, with columns in their original header order."""
    files_df = spark.read.parquet(filesystem.join(import_dir, REPORT_TABLE))
    file_info = files_df.filter(
        (files_df.source == source) & (files_df.file_name == file_name)
    ).first()
    if not file_info or not file_info.table:
        raise FileNotFoundError(
            f"{file_name} of {source} was not loaded into {import_dir}"
        )
    records_df = spark.read.parquet(filesystem.join(import_dir, file_info.table))
    matches_file = (F.col("_source") == source) & (F.col("_file") == file_name)
    return records_df.filter(matches_file).select(*map(quoted, file_info.header))


def _summarize_files(records_df: DataFrame) -> DataFrame:
    """Compute each file's record counts, missing field count and import `status`."""
    is_record = (F.col("line_no") > 1) & (F.col("line_text") != "")
    field_count_diff = F.size("_fields") - F.size("header")
    has_extra_fields = is_record & (field_count_diff > 0)
    has_open_quote = csv_files.has_open_quote()
    null_count = F.size(
        F.filter("_fields", lambda field: field.isin("", csv_files.NOT_A_NUMBER))
    )
    first_malformed_line = F.min(
        F.when(has_extra_fields | has_open_quote, F.col("line_no"))
    )
    return (
        records_df.withColumn(
            "_fields", F.explode(F.array(csv_fields(F.col("line_text"))))
        )
        .groupBy(*_FILE_KEY, "header")
        .agg(
            F.when(first_malformed_line.isNull(), "loaded")
            .otherwise("refused")
            .alias("status"),
            F.size("header").cast("bigint").alias("column_count"),
            F.count_if(is_record).alias("record_count"),
            F.count_if(is_record & (field_count_diff < 0)).alias("short_count"),
            F.count_if(has_extra_fields).alias("long_count"),
            F.min(F.when(has_extra_fields, F.col("line_no"))).alias("first_long_line"),
            F.sum(
                (is_record & ~has_extra_fields).cast("int")
                * (null_count - field_count_diff)
            ).alias("missing_count"),
            first_malformed_line.alias("first_faulty_line"),
        )
    )


def _report_rejections(files_df: DataFrame, strict: bool) -> None:
    """Log the first rejected files, or raise if `strict` is set. The report table lists them all."""
    for file in (
        files_df.filter("status = 'refused'")
        .orderBy(_FILE_KEY)
        .take(_MAX_LOGGED_REJECTIONS)
    ):
        message = f"{file.file_name} of {file.source} is refused for line {file.first_faulty_line}"
        if strict:
            raise ValueError(message)
        logger.warning(message)


def _write_typed_tables(
    records_df: DataFrame, schemas_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write one typed table per schema and return each file's `stored_rows` count."""
    spark = records_df.sparkSession
    # Stage the records partitioned by target table to avoid a full scan for each schema.
    records_df = records_df.select(
        *_FILE_KEY, "line_no", "line_text", "header", "table"
    )
    records_df = write_partitioned(
        records_df, new_work_folder(spark, "records"), "table"
    )
    lineage_cols = [F.col("source").alias("_source"), F.col("file_name").alias("_file")]

    def write_typed_table(table_schema: tuple[str, str]) -> str:
        table_name, types_json = table_schema
        partition_df = records_df.filter(records_df.table == table_name)
        typed_df = csv_files.parse_typed_rows(
            partition_df, json.loads(types_json), lineage_cols
        )
        return write_table(typed_df, output_dir, table_name)

    paths = map_concurrently(
        spark,
        write_typed_table,
        schemas_df.select("table", "types").distinct().collect(),
    )
    stored_df = (
        spark.read.schema("_source string, _file string")
        .parquet(*paths)
        .toDF(*_FILE_KEY)
    )
    return stored_df.groupBy(_FILE_KEY).agg(F.count("*").alias("stored_rows"))
