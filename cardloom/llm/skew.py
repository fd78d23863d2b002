"""Hot key detection and salted joins for skewed data, based on per-key row counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are not worth salting.
_MIN_ROWS_PER_SALT = 256


def find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return the keys that would fill over half a partition, with their salt count in `_salts`.

    `counts` is a materialized table of `key` and its row count, `rows`. The result has at most two
    rows per shuffle partition, regardless of data size, so it is safe to broadcast.
    """
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = counts.agg(F.sum("rows")).first()[0] or 0
    rows_per_salt = max(total_rows / (2 * n_partitions), _MIN_ROWS_PER_SALT)
    return counts.filter(F.col("rows") > int(rows_per_salt)).select(
        key, F.ceil(F.col("rows") / rows_per_salt).cast("int").alias("_salts")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on `key`, salting `hot_keys` with a hash of `salt_by` to spread them across tasks.

    Only the lookup rows of hot keys are replicated. Salts are deterministic across task retries.
    """
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.pmod(F.hash(salt_by), n_salts)
    )
    replicated = lookup.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
