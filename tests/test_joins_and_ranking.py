"""Check joins, ranking and fold assignment, with a focus on skewed keys."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cardloom.operators import joins, ranking
from cardloom.operators.folds import kfold, stratified_kfold
from cardloom.queries import profiling
from tests.support import collect_by_key, rows_of, settings, table

NUM_ROWS = 24_000


def max_partition_rows(df):
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are identical, a quarter are null and the rest are unique."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).select(key.alias("key"))


def test_merge_features_keeps_unmatched_entities_with_nulls(spark):
    entities_df = table(spark, "age int, id string", (30, "a"), (40, "b"))
    visits_df = table(
        spark, "id string, `visits.total` int", ("a", 2), ("z", 9), (None, 9)
    )
    limits_df = table(spark, "limit int, id string", (100, "b"))
    merged_df = joins.merge_features(entities_df, [visits_df, limits_df], "id")
    assert merged_df.columns == ["age", "id", "visits.total", "limit"]
    assert rows_of(merged_df) == [(30, "a", 2, None), (40, "b", None, 100)]


def test_merge_features_rejects_duplicate_column_names(spark):
    dfs = [
        table(spark, f"id int, {name} int", (1, 1))
        for name in ("age", "score", "Score")
    ]
    with pytest.raises(ValueError, match="clash: score"):
        joins.merge_features(dfs[0], dfs[1:], "id")


def test_lookup_is_broadcast_only_within_threshold(spark):
    lookup_df = table(spark, "key string", ("x" * 3000,))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert joins.choose_join_strategy(lookup_df) is not joins.salted_join
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert joins.choose_join_strategy(lookup_df) is joins.salted_join


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key_type", ["bigint", "smallint"])
def test_salting_spreads_hot_keys_and_keeps_every_row(spark, skewed, key_type):
    lookup_df = spark.range(NUM_ROWS // 2).selectExpr(
        f"{key_type}(id) AS key", "-id AS found"
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"])
    assert rows_of(joined_df) == rows_of(skewed.join(lookup_df, "key", "left"))
    assert max_partition_rows(joined_df) < NUM_ROWS / 3


@pytest.mark.usefixtures("as_if_large")
def test_sort_spreads_ties_across_partitions(skewed):
    sorted_df = ranking.sort_by(skewed, [F.asc_nulls_last("key")])
    assert [tuple(row) for row in sorted_df.collect()] == rows_of(skewed)
    assert max_partition_rows(sorted_df) < NUM_ROWS / 3


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(3)
    sizes = {"big": 1200, None: 700, **{f"small{n}": 3 for n in range(30)}}
    weights = {
        group: [rng.randrange(4) for _ in range(size)] for group, size in sizes.items()
    }
    rows = [(group, n, w) for group in weights for n, w in enumerate(weights[group])]
    rng.shuffle(rows)
    df = table(spark, "g string, n int, w bigint", *rows)
    actual = collect_by_key(
        ranking.running_total(df, ["n"], F.col("w"), within=["g"]), "g", "n"
    )
    for group, group_weights in weights.items():
        prefix_sums = [
            actual[group, n].weight_before for n in range(len(group_weights))
        ]
        assert prefix_sums == list(accumulate(group_weights[:-1], initial=0))
        assert {actual[group, n].weight_total for n in range(len(group_weights))} == {
            sum(group_weights)
        }


def test_ties_share_rank_and_missing_values_rank_last(spark):
    amounts = [3.0, 3.0, 0.0, -0.0, -1.0, None, float("nan")]
    ranked_df = ranking.with_descending_rank(
        table(spark, "x double", *zip(amounts)), "x", "rank"
    )
    assert sorted(row.rank for row in ranked_df.collect()) == [1, 1, 3, 3, 5, 6, 6]


def test_union_log_is_sorted_by_rank(spark, awkward_dir):
    ranks = [
        row.amount_rank
        for row in profiling.sorted_union_log(spark, awkward_dir).collect()
    ]
    assert ranks == sorted(ranks)


def test_top_k_skips_missing_scores_and_breaks_ties_by_key(spark):
    scores_df = table(
        spark,
        "id string, s double",
        ("c", 2.0),
        ("b", 2.0),
        ("a", 1.0),
        ("n", float("nan")),
    )
    assert rows_of(ranking.top_k(scores_df, "s", "id", 2, "place")) == [
        (1, "b", 2.0),
        (2, "c", 2.0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_folds_depend_only_on_keys_and_seed(spark):
    cards_df = spark.range(103)
    folds = dict(kfold(cards_df, "id", 5, seed=15).collect())
    assert Counter(folds.values()) == {1: 21, 2: 21, 3: 21, 4: 20, 5: 20}
    assert (
        dict(
            kfold(cards_df.orderBy(F.desc("id")).repartition(3), "id", 5, 15).collect()
        )
        == folds
    )
    assert dict(kfold(cards_df, "id", 5, seed=16).collect()) != folds
    fold_deltas = {(folds[n + 1] - folds[n]) % 5 for n in range(102)}
    assert len(fold_deltas) == 5


def test_stratified_folds_are_balanced_per_class_and_overall(spark):
    cards_df = spark.range(104).withColumn("rare", F.col("id") < 7)
    rows = stratified_kfold(cards_df, "id", ["rare"], 5, seed=15).collect()
    for subset in (rows, [r for r in rows if r.rare], [r for r in rows if not r.rare]):
        fold_sizes = Counter(row.fold for row in subset)
        assert len(fold_sizes) == 5
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
