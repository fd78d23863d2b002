"""Ingest raw purchase files into a store with three tables.

`transactions` holds accepted rows, `quarantine` holds rejected lines with their reasons, and
`ledger` holds per-file counts. All three are updated in one commit, so each file loads atomically.
When ingesting a folder, a fourth table records file paths, sizes and modification times.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.stacking import union_all, union_with_source
from cardloom.schemas import TRANSACTIONS
from cardloom.sources.csv_files import (
    ACCEPTED,
    EMPTY,
    REJECTED,
    list_files,
    parse_lines,
    read_lines,
)
from cardloom.sources.store import Commit, Store
from cardloom.workspace import checkpoint

logger = logging.getLogger(__name__)

ACCEPTED_TABLE = "transactions"
QUARANTINE_TABLE = "quarantine"
LEDGER_TABLE = "ledger"
FILES_TABLE = "files"

_NON_RECORD_TABLE = "headers_and_empty_lines"
_QUARANTINE_COLUMNS = ("line_no", "reason", "line_text")
_COUNTED_STATUSES = (ACCEPTED, REJECTED, EMPTY)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the header-annotated lines that violate the transaction schema, each with a `reason`."""
    parsed = parse_lines(lines, TRANSACTIONS)
    return parsed.filter(F.col("status") == REJECTED).drop("status", "record")


def ingest_folder(path: str, store: Store) -> None:
    """Ingest new files at or below `path`, skipping already loaded files without opening them.

    A file is identified by its full path, size and modification time.
    """
    all_files = checkpoint(list_files(store.spark, path))
    new_files = all_files
    if store.has_table(FILES_TABLE):
        new_files = checkpoint(all_files.subtract(store.read(FILES_TABLE)))
    paths = [row.file_path for row in new_files.select("file_path").collect()]
    logger.info(
        "loading %d files; %d are loaded already",
        len(paths),
        all_files.count() - len(paths),
    )
    if paths or not store.has_table(LEDGER_TABLE):
        with store.commit() as commit:
            commit.append(FILES_TABLE, new_files)
            load_lines(read_lines(store.spark, path, paths), commit)


def ingest_files(lines: DataFrame, store: Store) -> None:
    """Ingest header-annotated lines, skipping files whose `file_name` is already in the ledger."""
    if store.has_table(LEDGER_TABLE):
        loaded_files = read_ledger(store).select(
            "file_name", F.lit(True).alias("_loaded")
        )
        flagged_lines = lookup_join(lines, loaded_files, ["file_name"])
        lines = flagged_lines.filter(F.col("_loaded").isNull()).drop("_loaded")
        if lines.isEmpty():
            return
    with store.commit() as commit:
        load_lines(lines, commit)


def load_lines(lines: DataFrame, commit: Commit) -> None:
    """Parse header-annotated lines, route them to their tables in one write, and record the counts."""
    status = F.col("status")
    columns_by_table = {
        ACCEPTED_TABLE: ["file_name", *TRANSACTIONS.names],
        QUARANTINE_TABLE: ["file_name", *_QUARANTINE_COLUMNS],
        _NON_RECORD_TABLE: ["file_name", "status"],
    }
    target_table = (
        F.when(status == ACCEPTED, ACCEPTED_TABLE)
        .when(status == REJECTED, QUARANTINE_TABLE)
        .otherwise(_NON_RECORD_TABLE)
    )
    parsed = parse_lines(lines, TRANSACTIONS).select(
        target_table.alias("table"),
        "file_name",
        "status",
        "record.*",
        *(
            F.when(status == REJECTED, F.col(name)).alias(name)
            for name in _QUARANTINE_COLUMNS
        ),
    )
    commit.append_each(parsed, "table", columns_by_table)

    records_by_status = {
        ACCEPTED: commit.added(ACCEPTED_TABLE),
        REJECTED: commit.added(QUARANTINE_TABLE),
    }
    written_df = union_all(
        [
            union_with_source(records_by_status, "status"),
            commit.added(_NON_RECORD_TABLE),
        ]
    )
    file_stats = written_df.groupBy("file_name").agg(
        *(
            F.count_if(status == status_name).alias(f"{status_name}_count")
            for status_name in _COUNTED_STATUSES
        ),
        F.min("purchase_date").alias("purchase_date_min"),
        F.max("purchase_date").alias("purchase_date_max"),
    )
    commit.append(LEDGER_TABLE, file_stats)


def read_ledger(store: Store) -> DataFrame:
    """Return one row per loaded file, combining entries for files ingested across multiple loads."""
    return (
        store.read(LEDGER_TABLE)
        .groupBy("file_name")
        .agg(
            *(
                F.sum(f"{status_name}_count").alias(f"{status_name}_count")
                for status_name in _COUNTED_STATUSES
            ),
            F.min("purchase_date_min").alias("purchase_date_min"),
            F.max("purchase_date_max").alias("purchase_date_max"),
        )
    )
