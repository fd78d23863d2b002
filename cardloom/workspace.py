"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever is kept there outlives any executor, so a lost machine never loses a result.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardloom import filesystem
from cardloom.sources.tables import write_partitioned

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by `materialize_as_parquet` within the innermost `scratch` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cardloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    folder = filesystem.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    logger.info("working in %s", folder)
    return folder


def materialize_as_parquet(
    df: DataFrame,
    prefix: str,
    compression: str = "zstd",
    dictionary: bool = True,
    by: str | None = None,
) -> DataFrame:
    """Write `df` to the shared folder as compressed Parquet and read it back.

    Prefer this to `checkpoint` for large or partially read tables. For high-cardinality data,
    writing is about twice as fast without `dictionary` encoding. Set `by` to a low-cardinality
    column to partition the output, so that filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, prefix)
    _scratch_folders.get([]).append(path)
    options = {} if dictionary else {"parquet.enable.dictionary": "false"}
    if by:
        return write_partitioned(df, path, by, compression=compression, **options)
    df.write.options(**options).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by `materialize_as_parquet` within the block.

    A long-running job would otherwise fill the shared folder with old batches' intermediate results.
    """
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            filesystem.remove_owned_folder(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
