"""Read and write feature folders, which hold tables with different columns and a shared join key.

Tables built by this library get a completion marker, so an interrupted build can be resumed and
is never mistaken for a complete one. Tables added to the folder externally need no marker.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.concurrency import map_concurrently
from cardloom.operators.aggregation import group_size
from cardloom.operators.stacking import literal_table, union_with_source
from cardloom.schemas import CARD_SET
from cardloom.sources.csv_files import scan_csv
from cardloom.sources.tables import is_parquet_path, write_table

_RUNS_DIR = "_runs"
_COMPLETION_MARKER = "_finished.json"
_TABLE_FILE_PATTERN = re.compile(r"\.(csv|csv\.gz|parquet)$")

# Maps the names of tables that are computed together to the function that computes them.
TableGroups = Mapping[tuple[str, ...], Callable[[], Mapping[str, DataFrame]]]


@dataclass(frozen=True)
class FeatureBuild:
    """A single run of a feature build. Resuming keeps the `build_id` and increments `run_no`."""

    spark: SparkSession
    folder: str
    build_id: str
    run_no: int
    tables: list[str]
    settings: dict[str, str]

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "FeatureBuild | None":
        """Return the most recently started run in `folder`, or None if there are no runs."""
        runs = filesystem.list_names(spark, filesystem.join(folder, _RUNS_DIR))
        if not runs:
            return None
        metadata = filesystem.read_json(
            spark, filesystem.join(folder, _RUNS_DIR, runs[-1])
        )
        return cls(spark, folder, **metadata)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str],
        settings: Mapping[str, str],
        resume: bool = False,
    ) -> "FeatureBuild":
        """Record a new build, or the next run of the latest build if `resume` is set."""
        build_config = {"tables": list(tables), "settings": dict(settings)}
        metadata = {"build_id": uuid.uuid4().hex, "run_no": 1, **build_config}
        if resume and (last_run := cls.latest(spark, folder)):
            if build_config != {
                "tables": last_run.tables,
                "settings": last_run.settings,
            }:
                raise ValueError(
                    f"the build in {folder} was started with other tables or settings"
                )
            metadata.update(build_id=last_run.build_id, run_no=last_run.run_no + 1)
        sequence_no = (
            len(filesystem.list_names(spark, filesystem.join(folder, _RUNS_DIR))) + 1
        )
        filesystem.write_json(
            spark,
            filesystem.join(folder, _RUNS_DIR, f"{sequence_no:06d}.json"),
            metadata,
        )
        return cls(spark, folder, **metadata)

    def write(self, name: str, table: DataFrame, file_format: str = "parquet") -> None:
        """Write a table, adding its completion marker only after the write succeeds."""
        path = write_table(table, self.folder, name, file_format, replace=True)
        marker = {"build_id": self.build_id, "run_no": self.run_no}
        filesystem.write_json(
            self.spark, filesystem.join(path, _COMPLETION_MARKER), marker
        )

    def finished(self) -> dict[str, int]:
        """Map each table completed by this build to the number of the run that wrote it."""
        run_by_table = {}
        for name in self.tables:
            path = filesystem.join(self.folder, name, _COMPLETION_MARKER)
            if filesystem.exists(self.spark, path):
                marker = filesystem.read_json(self.spark, path)
                if marker["build_id"] == self.build_id:
                    run_by_table[name] = marker["run_no"]
        return run_by_table

    def unfinished(self) -> list[str]:
        """List the tables that are missing, partially written or left over from an older build."""
        finished = self.finished()
        return [name for name in self.tables if name not in finished]

    def summary(self) -> DataFrame:
        """Read each completed table and report its run number, feature count and row count."""
        rows = []
        for name, run_no in self.finished().items():
            table = _read_table(self.spark, filesystem.join(self.folder, name))
            rows.append(
                (name, run_no, len(table.drop(CARD_SET).columns) - 1, table.count())
            )
        schema = "table_name string, built_in_run bigint, feature_count bigint, row_count bigint"
        return literal_table(self.spark, rows, schema)


def write_feature_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    settings: Mapping[str, str] | None = None,
    resume: bool = False,
) -> FeatureBuild:
    """Write the named tables to `folder`, skipping completed tables if `resume` is set.

    `settings` records how the tables were built. Resuming with other settings raises `ValueError`.
    """
    spark = next(iter(tables.values())).sparkSession
    groups = {tuple(tables): lambda: tables}
    return write_table_groups(spark, groups, folder, file_format, settings, resume)


def write_table_groups(
    spark: SparkSession,
    groups: TableGroups,
    folder: str,
    file_format: str = "parquet",
    settings: Mapping[str, str] | None = None,
    resume: bool = False,
) -> FeatureBuild:
    """Write tables like `write_feature_tables`, computing only groups with unfinished tables."""
    names = sorted(name for group in groups for name in group)
    build = FeatureBuild.start(spark, folder, names, settings or {}, resume)
    unfinished = build.unfinished()

    def write_group(group: tuple[str, ...]) -> None:
        if pending := [name for name in group if name in unfinished]:
            tables = groups[group]()
            map_concurrently(
                spark,
                lambda name: build.write(name, tables[name], file_format),
                pending,
            )

    map_concurrently(spark, write_group, groups)
    return build


def scan_feature_dir(
    spark: SparkSession,
    folder: str,
    types: Mapping[str, str] | None = None,
    skip_faulty: bool = False,
) -> dict[str, DataFrame]:
    """Read all tables in a feature folder, ordered by name. See `scan_csv` for the options."""
    build = FeatureBuild.latest(spark, folder)
    if build and (unfinished := build.unfinished()):
        raise ValueError(
            f"unfinished feature tables in {folder}: {', '.join(unfinished)}"
        )
    entries = [
        entry
        for entry in filesystem.list_names(spark, folder)
        if _TABLE_FILE_PATTERN.search(entry)
        or filesystem.list_names(spark, filesystem.join(folder, entry))
    ]
    if not entries:
        raise FileNotFoundError(f"no feature tables in {folder}")
    names = [_table_name(entry) for entry in entries]
    if len(set(names)) < len(names):
        raise ValueError(f"a table is stored twice in {folder}: {', '.join(entries)}")
    paths = [filesystem.join(folder, entry) for entry in entries]
    tables = map_concurrently(
        spark, lambda path: _read_table(spark, path, types, skip_faulty), paths
    )
    return dict(zip(names, tables, strict=True))


def find_duplicate_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the duplicate keys in each `feature_table`, with their `row_count`."""
    keys = union_with_source(
        {name: tables[name].select(key) for name in tables}, "feature_table"
    )
    return group_size(keys, keys.columns, "row_count").filter(F.col("row_count") > 1)


def _read_table(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    skip_faulty: bool = False,
) -> DataFrame:
    if is_parquet_path(spark, path):
        return spark.read.parquet(path)
    return scan_csv(spark, path, types, skip_faulty)


def _table_name(entry: str) -> str:
    """Extract `NAME` from `NAME`, `NAME.csv`, `NAME.parquet` or a `column=NAME` partition folder."""
    return _TABLE_FILE_PATTERN.sub("", unquote(entry.rpartition("=")[2]))
