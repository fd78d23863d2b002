"""Spark config overrides that keep the data volume per task constant as the input grows."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def min_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to `num_partitions` if it is lower."""
    below_minimum = int(spark.conf.get(_PARTITIONS_SETTING)) < num_partitions
    return (
        _override_conf(spark, _PARTITIONS_SETTING, num_partitions)
        if below_minimum
        else nullcontext()
    )


def max_partition_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily lower the maximum input partition size to `max_bytes` if it is higher."""
    above_maximum = get_conf_bytes(spark, _SPLIT_SETTING) > max_bytes
    return (
        _override_conf(spark, _SPLIT_SETTING, max_bytes)
        if above_maximum
        else nullcontext()
    )


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Read a size config value such as `10m` and convert it to bytes."""
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
