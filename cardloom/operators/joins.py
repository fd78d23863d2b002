"""Left joins of feature tables onto entities, and of lookup tables onto rows with skewed keys."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.names import find_duplicate_names, column, quoted
from cardloom.operators.sketches import frequent_values
from cardloom.sizing import get_conf_bytes
from cardloom.workspace import checkpoint

LeftJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
RowFilter = Callable[[DataFrame], DataFrame]

# Fraction of rows at which a key counts as hot. This caps the number of hot keys at about 2,000.
HOT_KEY_SHARE = 0.001

# Bloom filters use one byte per key, up to this many words. Past the cap, false positives increase.
_MOST_SIEVE_WORDS = 2**19

_FIXED_FIELD_BYTES = 16
_SALT_COLUMN = "_salt"


def merge_features(
    entities: DataFrame, tables: Collection[DataFrame], key: str
) -> DataFrame:
    """Left-join any number of feature tables, appending their columns after the entity columns.

    Entities with no match in a table are kept, with nulls for its features. All joins reuse the
    same partitioning on the join key.
    """
    names = entities.columns + [
        name for table in tables for name in table.columns if name != key
    ]
    if duplicates := find_duplicate_names(names):
        raise ValueError(f"feature names clash: {', '.join(duplicates)}")
    # Pack each table into one struct so later joins do not unpack the columns already joined.
    merged_df = entities
    for index, table in enumerate(tables):
        struct_expr = f"struct(* EXCEPT ({quoted(key)})) AS _table_{index}"
        merged_df = merged_df.join(
            table.selectExpr(quoted(key), struct_expr), key, "left"
        )
    flatten_exprs = (f"_table_{index}.*" for index in range(len(tables)))
    return merged_df.selectExpr(*map(quoted, entities.columns), *flatten_exprs)


def left_join(entities: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Left-join a single feature table onto the entities."""
    return merge_features(entities, [features], key)


def left_join_copartitioned(
    entities: DataFrame, features: DataFrame, key: str, secondary_key: str
) -> DataFrame:
    """Left-join on `secondary_key` and `key` without reshuffling rows partitioned by `key`."""
    renamed_df = features.withColumnsRenamed({secondary_key: "_part", key: "_key"})
    # Use `between` because Spark would treat an equality as a second join key and reshuffle all rows.
    secondary_matches = column(secondary_key).between(F.col("_part"), F.col("_part"))
    joined_df = entities.join(
        renamed_df, (column(key) == F.col("_key")) & secondary_matches, "left"
    )
    leading_cols = quoted(secondary_key), quoted(key)
    return joined_df.selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)}, _part, _key)"
    )


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table of unknown size onto rows whose keys may be heavily skewed."""
    checkpointed_df = checkpoint(lookup)
    return choose_join_strategy(checkpointed_df)(rows, checkpointed_df, keys)


def choose_join_strategy(lookup: DataFrame) -> LeftJoin:
    """Choose a broadcast join if the materialized lookup fits the threshold, else a salted join."""
    return _broadcast_join if fits_broadcast(lookup) else salted_join


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table fits within the session's broadcast threshold."""
    return size_in_bytes(table) <= _broadcast_threshold(table.sparkSession)


def filter_by_keys(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in `listed`, a materialized table with one row per key."""
    flagged_keys_df = listed.select(key, F.lit(True).alias("_listed"))
    return (
        choose_join_strategy(flagged_keys_df)(rows, flagged_keys_df, [key])
        .filter("_listed")
        .drop("_listed")
    )


def sieve_for(listed: DataFrame, key: str) -> RowFilter:
    """Build a Bloom filter that keeps all rows whose key is in `listed` and drops most others.

    It prunes, without a shuffle, rows that a later join with `listed` would drop anyway. Each key
    hashes to a single bit, so the broadcast stays small regardless of the number of keys.
    """
    word_count = min(listed.count() // 8 + 1, _MOST_SIEVE_WORDS)
    word_index = F.expr(f"pmod(xxhash64({quoted(key)}) >> 6, {word_count})")
    bit_mask = F.expr(f"1L << int(xxhash64({quoted(key)}) & 63)")
    bitmap_df = checkpoint(
        listed.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )

    def apply_bloom_filter(rows: DataFrame) -> DataFrame:
        # Skip filtering if the key types differ, because equal values would hash differently.
        if rows.schema[key].dataType != listed.schema[key].dataType:
            return rows
        return rows.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")

    return apply_bloom_filter


def salted_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a sort-merge left join, salting hot keys to spread their rows across all partitions.

    Only lookup rows with hot keys are replicated. The salt is derived from the input partition ID,
    so it can separate even identical rows and is deterministic across task retries.
    """
    # Cast before hashing so equal keys hash the same even if one side uses a narrower type.
    key_hash = F.xxhash64(
        *(column(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    hot_keys_df = frequent_values(
        rows.select(key_hash.alias("key")), ["key"], HOT_KEY_SHARE, HOT_KEY_SHARE / 2
    )
    is_hot = key_hash.isin([int(row.value_text) for row in hot_keys_df.collect()])
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        _SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*keys, _SALT_COLUMN], "left"
    ).drop(_SALT_COLUMN)


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a materialized table in bytes."""
    row_bytes = F.lit(_FIXED_FIELD_BYTES * len(table.columns))
    for name, dtype in table.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.coalesce(
                F.octet_length(column(name).cast("string")), F.lit(0)
            )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.join(F.broadcast(lookup), list(keys), "left")


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
