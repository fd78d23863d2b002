"""Parse untrusted CSV files, validating each line against the header of its own file.

Spark's CSV reader applies one column order to all files and cannot report which line failed or
why. This module represents files as *lines with headers*: rows of `file_name`, `line_no`,
`line_text` and `header`, loaded from a folder or a table of lines. Large files are read in
parallel, and multiline records are reassembled afterwards by `merge_multiline_records`.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from cardloom.functions import parsing
from cardloom.functions.names import quoted
from cardloom.operators.joins import choose_join_strategy, lookup_join
from cardloom.operators.ranking import with_row_number
from cardloom.workspace import checkpoint, materialize_as_parquet

logger = logging.getLogger(__name__)

HEADER = "header"
EMPTY = "empty"
REJECTED = "rejected"
ACCEPTED = "accepted"
WRONG_FIELD_COUNT = "field_count"
NOT_A_NUMBER = "NaN"

# A quoted field that spans more lines than this is treated as unterminated.
MAX_RECORD_LINES = 10_000

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = ["bigint", "double", "string"]


def attach_headers(
    lines: DataFrame, file_key: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Join each numbered line to the parsed header of its file, identified by `file_key`.

    Evaluating the result raises an error if a file has no line 1.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        *file_key, _parse_header(F.col("line_text"))
    )
    header_error = F.raise_error(
        F.concat_ws(" ", F.lit("there is no header line in"), *file_key)
    )
    return lookup_join(lines, headers, file_key).withColumn(
        "header", F.coalesce("header", header_error)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list `file_path`, `file_size` and `modified_at` without opening the files."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a text scan or stream with their source file path and block offset."""
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add line numbers and headers to the output of `with_file_metadata`, keeping `file_path`.

    Lines within a block get consecutive IDs, so one offset per block gives their line numbers
    without shuffling the text. Spark recomputes file splits for each scan based on the available
    cores, so the input is scanned only once and materialized.
    """
    block_key = ["file_path", "file_block_start"]
    lines = materialize_as_parquet(
        raw_lines.withColumn("_id", F.monotonically_increasing_id()), "lines"
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    offsets = (
        lines.groupBy(*block_key)
        .agg(
            F.count("*").alias("lines"),
            F.min(F.struct("_id", "line_text")).alias("top"),
        )
        .withColumn("header_text", F.first("top.line_text").over(file_window))
        .withColumn("_offset", lines_before + 1 - F.col("top._id"))
        .select(
            *block_key, "_offset", _file_name(), _parse_header(F.col("header_text"))
        )
    )
    offsets = materialize_as_parquet(offsets, "line-offsets")
    line_no = (F.col("_id") + F.col("_offset")).alias("line_no")
    return choose_join_strategy(offsets)(lines, offsets, block_key).select(
        "file_name", line_no, "line_text", "header", "file_path"
    )


def read_lines(
    spark: SparkSession, path: str, include_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file, or all files under a folder, as lines with headers.

    If `include_paths` is given (paths from `list_files`), only those files are opened.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    if include_paths is not None:
        text_df = text_df.filter(F.col("_metadata.file_path").isin(*include_paths))
    return number_lines(with_file_metadata(text_df))


def has_open_quote() -> Column:
    """Return whether a line or record ends inside double quotes."""
    line = F.col("line_text")
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the output of `read_lines` into records, each numbered by its first line.

    Line breaks inside quoted fields are preserved as line feeds. Within a file, lines with an odd
    number of quotes alternately open and close a multiline record. An unterminated line is left
    unchanged and can be detected with `has_open_quote`.
    """
    boundary_lines = checkpoint(
        lines.filter(has_open_quote()).select("file_path", "line_no")
    )
    if boundary_lines.isEmpty():
        return lines
    first_line = F.col("_first")
    last_line = F.col("_last")
    line_to_record = (
        with_row_number(boundary_lines, ["line_no"], "_turn", within=["file_path"])
        .groupBy("file_path", F.ceil(F.col("_turn") / 2))
        .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
        .filter((first_line < last_line) & (last_line - first_line < MAX_RECORD_LINES))
        .select(
            "file_path",
            "_first",
            F.explode(F.sequence(first_line, last_line)).alias("line_no"),
        )
    )
    tagged_lines = lines.drop("header").join(
        checkpoint(line_to_record), ["file_path", "line_no"], "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    multiline_records = (
        tagged_lines.filter(first_line.isNotNull())
        .groupBy("file_name", "file_path", "_first")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .withColumnRenamed("_first", "line_no")
    )
    records = (
        tagged_lines.filter(first_line.isNull())
        .drop("_first")
        .unionByName(multiline_records)
    )
    return attach_headers(
        materialize_as_parquet(records, "records"), ["file_path"]
    ).select(lines.columns)


def field_count() -> Column:
    """Return the number of fields in a line or record."""
    return F.size(parsing.csv_fields(F.col("line_text")))


def write_csv_files(
    lines: DataFrame,
    folder: str,
    file_key: Sequence[str],
    lines_per_piece: int = 1_000_000,
) -> None:
    """Write a table of numbered lines as CSV files to `folder`, which must not already exist.

    The output is partitioned by the `file_key` columns. Large files are split into chunks, each
    starting with the header, so that they can be written in parallel.
    """
    chunk_key = [*file_key, "piece"]
    chunks = lines.withColumn(
        "piece", F.floor(F.col("line_no") / lines_per_piece)
    ).select(*chunk_key, "line_no", "line_text")
    is_header = F.col("line_no") == 1
    headers = chunks.filter(is_header).drop("piece")
    chunk_headers = chunks.select(*chunk_key).distinct().join(headers, list(file_key))
    (
        chunks.filter(~is_header)
        .unionByName(chunk_headers)
        .repartition(*chunk_key)
        .sortWithinPartitions(*chunk_key, "line_no")
        .drop("line_no")
        .write.partitionBy(*chunk_key)
        .text(folder)
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines with headers, adding a `status`, a rejection `reason` and a typed `record`.

    The reason is `field_count`, or else the name of the leftmost column that fails to parse.
    Empty fields, missing columns and NaN in a double column become null and are not errors.
    """
    values, error_positions = [], []
    for index, field in enumerate(schema):
        position, text, value = map(F.col, _temp_column_names(index))
        values.append(value.alias(field.name))
        if field.dataType != StringType():
            null_token = NOT_A_NUMBER if field.dataType == DoubleType() else ""
            error_positions.append(
                F.when(value.isNull() & (text != null_token), position)
            )

    first_invalid_column = F.get(
        "header", F.array_min(F.array(*error_positions).cast("array<int>"))
    )
    reason = F.when(~_matches_header_length(), WRONG_FIELD_COUNT).otherwise(
        first_invalid_column
    )
    status = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.col("reason").isNotNull(), REJECTED)
        .otherwise(ACCEPTED)
    )
    record = F.struct(*values).alias("record")
    return (
        _with_parsed_values(lines, schema)
        .withColumn("reason", _optimizer_barrier(reason))
        .select(*lines.drop("header").columns, status.alias("status"), "reason", record)
    )


def pad_short_records(records: DataFrame) -> DataFrame:
    """Append empty fields to non-empty records that have fewer fields than their header."""
    line = F.col("line_text")
    num_missing = F.size("header") - field_count()
    padded_line = F.when(
        line != "", F.concat(line, F.repeat(F.lit(","), num_missing))
    ).otherwise(line)
    return records.withColumn("line_text", _optimizer_barrier(padded_line))


def infer_csv_schema(lines: DataFrame, table_key: Sequence[str] = ()) -> DataFrame:
    """Return the position, `inferred_type`, row count and missing count per table and column.

    Inference uses every data line whose field count matches its header. Empty and NaN fields
    count as missing, and a column with only missing values defaults to double.
    """
    is_data = F.col("line_no") > 1
    fields = _optimizer_barrier(parsing.csv_fields(F.col("line_text")))
    text = F.col("_text")
    is_missing = is_data & text.isin("", NOT_A_NUMBER)
    type_index = F.when(
        is_data & ~is_missing,
        F.when(parsing.parse_bigint(text).isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(
            parsing.is_full_match(text, parsing.DECIMAL_PATTERN),
            INFERRED_TYPES.index("double"),
        )
        .otherwise(INFERRED_TYPES.index("string")),
    )
    widest_type_index = F.coalesce(
        F.max(type_index), F.lit(INFERRED_TYPES.index("double"))
    )
    # Include header lines without counting them, so that empty tables still report their columns.
    return (
        lines.filter(F.col("line_text") != "")
        .select(*table_key, "line_no", "header", fields.alias("_fields"))
        .filter(_matches_header_length())
        .select(
            *table_key,
            "line_no",
            "header",
            F.posexplode("_fields").alias("_index", "_text"),
        )
        .groupBy(*table_key, F.get("header", "_index").alias("column_name"))
        .agg(
            (F.min("_index") + 1).cast("bigint").alias("column_position"),
            F.get(F.lit(INFERRED_TYPES), widest_type_index).alias("inferred_type"),
            F.count_if(is_data).alias("row_count"),
            F.count_if(is_missing).alias("missing_count"),
        )
    )


def parse_typed_rows(
    lines: DataFrame, types: Mapping[str, str], passthrough_cols: Sequence[Column] = ()
) -> DataFrame:
    """Parse one table's lines, returning `passthrough_cols` and the columns in `types`.

    Lines with the wrong field count are skipped. Values that fail to parse become null.
    """
    schema = StructType.fromDDL(
        ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
    )
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    values = [
        F.col(_temp_column_names(index)[-1]).alias(name)
        for index, name in enumerate(types)
    ]
    return (
        _with_parsed_values(data_lines, schema)
        .filter(_matches_header_length())
        .select(*passthrough_cols, *values)
    )


def parse_typed_tables(
    lines: DataFrame, schema_df: DataFrame, table_key: str
) -> dict[str, DataFrame]:
    """Parse each table in `lines` using the types inferred by `infer_csv_schema`."""
    types = defaultdict(dict)
    for row in _collect_in_column_order(schema_df):
        types[row[table_key]][row.column_name] = row.inferred_type
    return {
        name: parse_typed_rows(lines.filter(F.col(table_key) == name), types[name])
        for name in types
    }


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    skip_faulty: bool = False,
) -> DataFrame:
    """Read CSV data, inferring the type of any column not listed in `types`.

    Short records are padded with nulls. Records with too many fields or an unterminated quote
    raise `ValueError`. With `skip_faulty`, all three kinds of malformed record are dropped
    instead, and their count is logged as a warning.
    """
    records = merge_multiline_records(read_lines(spark, path))
    declared_types = types or {}
    extra_fields = field_count() - F.size("header")
    has_bad_field_count = (F.col("line_text") != "") & (
        extra_fields != 0 if skip_faulty else extra_fields > 0
    )
    first_location = F.min(F.struct("file_path", "line_no"))
    count, location = (
        records.filter(has_bad_field_count | has_open_quote())
        .agg(F.count("*"), first_location)
        .first()
    )
    if count:
        message = f"{count} faulty records, the first at line {location.line_no} of {location.file_path}"
        if not skip_faulty:
            raise ValueError(message)
        logger.warning("skipping %s", message)
    records = (
        records.filter(~has_open_quote()) if skip_faulty else pad_short_records(records)
    )
    columns = _collect_in_column_order(infer_csv_schema(records))
    return parse_typed_rows(
        records,
        {
            c.column_name: declared_types.get(c.column_name, c.inferred_type)
            for c in columns
        },
    )


def _file_name() -> Column:
    """Return the base name of `file_path`, or `NAME` for chunks in a `file_name=NAME` partition."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    partition_value = F.nullif(
        F.regexp_extract("file_path", "/file_name=([^/]+)/", 1), F.lit("")
    )
    return percent_decode(
        F.coalesce(
            percent_decode(partition_value), F.substring_index("file_path", "/", -1)
        )
    ).alias("file_name")


def _collect_in_column_order(schema_df: DataFrame) -> list[Row]:
    return sorted(
        schema_df.collect(), key=lambda row: (row.column_position, row.column_name)
    )


def _with_parsed_values(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add `_fields`, plus the header position, raw text and parsed value of each schema column."""
    positions, texts, values = {}, {}, {}
    for index, field in enumerate(schema):
        position_col, text_col, value_col = _temp_column_names(index)
        positions[position_col] = F.array_position("header", field.name).cast("int") - 1
        texts[text_col] = F.nullif(F.get("_fields", position_col), F.lit(""))
        values[value_col] = parsing.parse_as(F.col(text_col), field.dataType)
    fields = parsing.csv_fields(F.col("line_text"))
    tokenized_lines = lines.withColumns({"_fields": fields, **positions})
    return tokenized_lines.withColumns(texts).withColumns(values)


def _temp_column_names(index: int) -> tuple[str, str, str]:
    return f"_position_{index}", f"_text_{index}", f"_value_{index}"


def _parse_header(line: Column) -> Column:
    return parsing.csv_fields(line).alias("header")


def _matches_header_length() -> Column:
    return F.size("_fields") == F.size("header")


def _optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator that is opaque to the optimizer.

    Otherwise Catalyst would rewrite a downstream filter to re-split the line for every field, and
    infer a constraint for every subset of the fields, which hangs planning on wide tables.
    """
    return F.explode(F.array(value))
