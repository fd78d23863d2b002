"""Parquet tables with atomic multi-table commits.

Incremental jobs need atomicity, which plain Parquet folders do not provide. Each commit writes its
rows to new folders and then publishes a small JSON manifest that lists the current folders of every
table. Readers rely only on the manifest, so an interrupted job leaves the last committed snapshot
readable. Small folders are compacted as they accumulate, which keeps the manifest short. A store
supports only one writer at a time.
"""

import copy
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardloom import filesystem
from cardloom.operators.stacking import union_all
from cardloom.workspace import scratch

# A table's newest folders are compacted once its folder count exceeds this limit.
MAX_FOLDERS = 8

_COMMITS_DIR = "_commits"


@dataclass
class _Table:
    """A table's schema and folders, oldest first. With `keys`, reads keep each key's latest row."""

    schema: dict
    keys: list[str]
    folders: list[str]

    def read(
        self, spark: SparkSession, root: str, only: DataFrame | None = None
    ) -> DataFrame:
        def apply_key_filter(df: DataFrame) -> DataFrame:
            return df if only is None else df.join(only, only.columns, "left_semi")

        reader = spark.read.schema(StructType.fromJson(self.schema))
        paths = [filesystem.join(root, folder) for folder in self.folders]
        if not self.keys or len(paths) == 1:
            return apply_key_filter(reader.parquet(*paths))
        versioned_df = union_all(
            reader.parquet(path).withColumn("_version", F.lit(version))
            for version, path in enumerate(paths)
        )
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        return (
            apply_key_filter(versioned_df)
            .withColumn("_age", F.row_number().over(newest_first))
            .filter(F.col("_age") == 1)
            .drop("_version", "_age")
        )


@dataclass
class _CommitState:
    """The contents of one commit manifest."""

    number: int = 0
    tables: dict[str, _Table] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {folder for table in self.tables.values() for folder in table.folders}


class Store:
    """The tables in `folder`, as of the last successful commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._last_seen = len(
            filesystem.list_names(spark, filesystem.join(folder, _COMMITS_DIR))
        )
        self._written_here: set[str] = set()

    def has_table(self, name: str) -> bool:
        """Return whether any commit has written the table."""
        return name in self._state().tables

    def note(self, name: str) -> str | None:
        """Return a metadata value committed with the tables, or None if it is not set."""
        return self._state().notes.get(name)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed snapshot of a table."""
        tables = self._state().tables
        if name not in tables:
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        return tables[name].read(self.spark, self.folder)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes and publish them atomically if the block exits without an error.

        Intermediate tables created by `materialize_as_parquet` in the block are deleted on exit.
        """
        previous_state = self._state()
        new_state = copy.deepcopy(previous_state)
        new_state.number += 1
        commit = Commit(self.spark, self.folder, new_state)
        with scratch(self.spark):
            yield commit
        filesystem.write_json(
            self.spark, self._commit_path(new_state.number), asdict(new_state)
        )
        self._written_here |= commit.written
        self._remove_own_folders(keep=previous_state.folders() | new_state.folders())

    def _commit_path(self, number: int) -> str:
        return filesystem.join(self.folder, _COMMITS_DIR, f"{number:09d}.json")

    def _state(self) -> _CommitState:
        while filesystem.exists(self.spark, self._commit_path(self._last_seen + 1)):
            self._last_seen += 1
        if not self._last_seen:
            return _CommitState()
        manifest = filesystem.read_json(self.spark, self._commit_path(self._last_seen))
        tables = {
            name: _Table(**table) for name, table in manifest.pop("tables").items()
        }
        return _CommitState(tables=tables, **manifest)

    def _remove_own_folders(self, keep: set[str]) -> None:
        """Delete superseded folders written by this instance, leaving those of earlier runs."""
        for folder in self._written_here - keep:
            filesystem.remove_owned_folder(
                self.spark, filesystem.join(self.folder, folder)
            )
        self._written_here &= keep


class Commit:
    """Staged changes to a store. Writes are eager, and returned DataFrames read the new files."""

    def __init__(self, spark: SparkSession, root: str, state: _CommitState) -> None:
        self.written: set[str] = set()
        self._added: dict[str, _Table] = {}
        self._spark = spark
        self._root = root
        self._state = state

    def has_table(self, name: str) -> bool:
        """Return whether the table exists, including staged changes."""
        return name in self._state.tables

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table including staged changes, optionally filtered to the keys in `only`.

        If the key set is small, non-matching rows are dropped at the scan and never shuffled.
        """
        return self._state.tables[name].read(self._spark, self._root, only)

    def note(self, name: str, value: str) -> None:
        """Set a small metadata value to commit with the tables."""
        self._state.notes[name] = value

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        self._add(name, _Table(rows.schema.jsonValue(), [], [self._write(name, rows)]))
        return self.added(name)

    def append_each(
        self, rows: DataFrame, by: str, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named in its `by` column, in a single pass.

        `columns` maps each target table to its column names.
        """
        parent = f"_parts/{uuid.uuid4().hex}"
        rows.write.partitionBy(by).parquet(filesystem.join(self._root, parent))
        for name, table_columns in columns.items():
            folder = f"{parent}/{by}={name}"
            table_df = rows.select(*table_columns)
            if filesystem.exists(self._spark, filesystem.join(self._root, folder)):
                self.written.add(folder)
            else:
                folder = self._write(name, table_df.limit(0))
            self._add(name, _Table(table_df.schema.jsonValue(), [], [folder]))

    def added(self, name: str) -> DataFrame:
        """Return the rows from this commit's most recent write to a table."""
        return self._added[name].read(self._spark, self._root)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`."""
        self._state.tables.pop(name, None)
        return self.append(name, rows)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Update or insert one row per key. Only these rows are written, not the whole table."""
        self._add(
            name, _Table(rows.schema.jsonValue(), list(keys), [self._write(name, rows)])
        )
        return self.added(name)

    def _add(self, name: str, added: _Table) -> None:
        existing_folders = (
            self._state.tables[name].folders if name in self._state.tables else []
        )
        self._added[name] = added
        self._state.tables[name] = replace(
            added, folders=existing_folders + added.folders
        )
        if len(existing_folders) >= MAX_FOLDERS:
            self._merge_newest(name)

    def _merge_newest(self, name: str) -> None:
        """Compact a table's folders, skipping old ones larger than all newer ones combined.

        This limits write amplification: a row is rewritten about once each time the table doubles.
        """
        table = self._state.tables[name]
        sizes = [
            filesystem.get_size_in_bytes(
                self._spark, filesystem.join(self._root, folder)
            )
            for folder in table.folders
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        rows = replace(table, folders=table.folders[start:]).read(
            self._spark, self._root
        )
        table.folders[start:] = [self._write(name, rows)]

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(filesystem.join(self._root, folder))
        self.written.add(folder)
        return folder
