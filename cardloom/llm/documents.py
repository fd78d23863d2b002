"""Shared helpers for text operators: document keys, column passthrough and batch processing."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Words are delimited by ASCII whitespace, the only kind Spark's regexes recognize by default.
WORD = r"\S+"

# Columns that identify a document. The hash distinguishes different texts that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Approximate amount of text a task processes at a time, sized to keep its arrays in the CPU cache.
SLICE_BYTES = 1 << 19

TextBatchFunction = Callable[..., Mapping[str, Any]]


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Return the hash of the document text, used in `DOCUMENT_KEY`."""
    return F.hash(text()).alias("text_hash")


def build_join_key(*parts: Column | str) -> Column:
    """Concatenate integer columns into a non-null join `key`, so null ids also match each other."""
    return F.array_join(F.array(*parts).cast("array<string>"), ":", "").alias("key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return F.transform(F.array(value), body)[0]


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add `columns`."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpacked(table: DataFrame, **results: Column) -> DataFrame:
    """Unpack the `row` struct built by `packed`, adding or replacing columns with `results`."""
    names = table.schema["row"].dataType.names
    original_columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    result_columns = {name: result.alias(name) for name, result in results.items()}
    return table.select(*(original_columns | result_columns).values())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices that each exceed `limit` by at most their last item's size."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(sizes)]))


def map_texts(
    table: DataFrame, func: TextBatchFunction, results: str, *arg_columns: str
) -> DataFrame:
    """Replace the `text` column with the output of `func`, whose DDL schema is `results`.

    `func` receives a list of UTF-8 texts of bounded total size, followed by one list per column in
    `arg_columns`, and returns its output columns keyed by name. Each holds one value per text,
    unless an extra `row` entry gives each value's input text index. Other columns pass through.
    """
    passthrough_fields = [
        field for field in table.schema if field.name not in ("text", *arg_columns)
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(results)])
    arrow_schema = to_arrow_schema(schema)
    passthrough_names = [field.name for field in passthrough_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                rows = batch[chunk]
                outputs = dict(
                    func(*(rows[name].to_pylist() for name in ("text", *arg_columns)))
                )
                rows = rows.select(passthrough_names)
                if "row" in outputs:
                    rows = rows.take(pa.array(outputs.pop("row"), pa.int64()))
                columns = {name: rows[name] for name in passthrough_names} | outputs
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return table.withColumn("text", text().cast("binary")).mapInArrow(
        process_batches, schema
    )
