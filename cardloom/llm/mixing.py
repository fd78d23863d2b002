"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Every document starts with a sampling rate of 1. The rates that meet each source's target word count
with minimum relative entropy are `min(max_copies, exp(tilt * size))`, where a source's tilt is the
dual variable of its constraint. (Hainmueller, "Entropy balancing for causal effects", 2012.)
Newton's method solves for all tilts at once; each iteration aggregates a per-source histogram of
document sizes. Pareto sampling then rounds the rates to integer copy counts.

Per-source state stays in DataFrames throughout, which supports millions of sources as well as
heavy skew toward a single source.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm import documents
from cardloom.operators.joins import LeftJoin, choose_join_strategy
from cardloom.operators.ranking import running_total, with_row_number
from cardloom.workspace import materialize_as_parquet

MAX_COPIES = 3

# A source has converged when it is within this relative tolerance, or half a word, of its target.
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100


def mix_sources(
    docs: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Add each row's number of `copies` in a weighted mix of the same total size as the corpus.

    `weights` maps each `source` to a `weight`; null is a valid source, and unlisted sources have
    weight 0. The total word count is allocated by weight, capped at `max_copies` times each
    source's size, and any excess is redistributed. The other new columns are `size` in words,
    `source_size`, the source's `target`, the unrounded `rate`, and `taken` (`copies * size`).

    Each document's rate is rounded down or up, and a source misses its target by at most half a
    document. A null or empty text has size 0 and gets one copy. Duplicate rows (same source, id
    and text) are all counted and rounded together. The result depends only on the rows and `seed`.
    """
    if max_copies < 1:
        raise ValueError(
            "a mix of the corpus's size needs at least one copy per document"
        )
    sampling_cols = [
        _source_key(),
        _word_count().alias("size"),
        _deterministic_uniform(seed).alias("draw"),
    ]
    sizes = materialize_as_parquet(
        docs.select(*sampling_cols), "document-sizes"
    ).filter("size > 0")
    histogram = materialize_as_parquet(
        sizes.groupBy("key", "size").count(), "size-histogram"
    )
    targets = _compute_source_targets(histogram, weights, max_copies)
    left_join = choose_join_strategy(targets)
    tilts = _solve_tilts(histogram, targets, max_copies, left_join)
    plan = materialize_as_parquet(
        _with_cutoffs(sizes, tilts, max_copies, left_join), "mixing-plan"
    )

    rate = _sampling_rate(max_copies)
    rounded_up = F.coalesce(_pareto_priority(rate) <= F.col("cutoff"), F.lit(False))
    copies = F.floor(rate) + rounded_up.cast("bigint")
    return documents.unpacked(
        left_join(documents.packed(docs, *sampling_cols), plan, ["key"]),
        size=F.col("size"),
        source_size=F.zeroifnull("source_size"),
        target=F.zeroifnull("target"),
        rate=rate,
        copies=copies,
        taken=copies * F.col("size"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, numbered by `copy`."""
    copies = F.col("copies")
    return mixed.withColumn(
        "copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling `pattern` over the sources in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = with_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, pattern)))[index].alias("weight")
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _word_count() -> Column:
    return F.regexp_count(documents.text(), F.lit(documents.WORD)).cast("bigint")


def _deterministic_uniform(seed: int) -> Column:
    """Hash the seed and document to a uniform value strictly between 0 and 1."""
    doc_hash = F.xxhash64(F.lit(seed), documents.doc_id(), documents.text())
    return (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(F.exp(exponent))
    )


def _pareto_priority(rate: Column) -> Column:
    """Return the Pareto sampling priority; lower values are rounded up first.

    Integer rates have a null priority and are left unchanged.
    """
    fraction = rate - F.floor(rate)
    draw = F.col("draw")
    return F.try_divide(draw * (1 - fraction), fraction * (1 - draw))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Return the `source_size`, `target` and `shortest` document size of each non-empty source."""
    weight = F.col("weight").cast("double")
    grouped_weights = weights.filter((weight > 0) & ~F.isnan(weight)).groupBy(
        _source_key()
    )
    totals = histogram.groupBy("key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.min("size").alias("shortest"),
    )
    sources = totals.join(
        grouped_weights.agg(F.max(weight).alias("weight")), "key", "left"
    )
    sources = materialize_as_parquet(sources.fillna({"weight": 0.0}), "sources")

    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    cap = F.col("source_size") * max_copies
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.col("source_size") - F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return sources.withColumn("target", F.least(weight * level, cap)).drop(
                "weight"
            )
        level = max(level, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, left_join: LeftJoin
) -> DataFrame:
    """Solve for each source's `tilt` using Newton's method.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal.
    The tilt is bracketed by `low` and `high`; a step outside the bracket falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    size = F.col("size")
    # At this tilt even the shortest document reaches the mean rate, so it bounds the solution.
    tilt_bound = 2 * F.log(target / F.col("source_size")) / F.col("shortest")
    state = targets.withColumns(
        {
            "tilt": F.when(target >= F.col("source_size") * max_copies, math.inf)
            .when(target == 0, -math.inf)
            .otherwise(0.0),
            "low": F.least(tilt_bound, F.lit(0.0)),
            "high": F.greatest(tilt_bound, F.lit(0.0)),
        }
    ).drop("shortest")

    rate = _sampling_rate(max_copies)
    words = F.col("count") * size * rate
    expected = F.sum(words)
    curvature = F.sum(F.when(rate < max_copies, words * size))
    converged = F.abs(expected - target) <= F.greatest(target * _TOLERANCE, F.lit(0.5))
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    # The constraint is nearly linear in log space, so few iterations are needed.
    newton = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, curvature
    )
    next_tilt = F.when((low < newton) & (newton < high), newton).otherwise(
        (low + high) / 2
    )

    for _ in range(_MAX_NEWTON_STEPS):
        updated = (
            left_join(histogram, state, ["key"])
            .groupBy(state.columns)
            .agg(
                F.struct(
                    F.when(converged, tilt).otherwise(next_tilt).alias("tilt"),
                    low.alias("low"),
                    high.alias("high"),
                    converged.alias("balanced"),
                ).alias("next")
            )
        )
        updated = materialize_as_parquet(
            updated.select("key", "source_size", "target", "next.*"), "tilts"
        )
        state = updated.drop("balanced")
        if updated.filter("NOT balanced").isEmpty():
            return state.drop("low", "high")
    raise ArithmeticError(
        f"the sources are not balanced after {_MAX_NEWTON_STEPS} steps"
    )


def _with_cutoffs(
    sizes: DataFrame, tilts: DataFrame, max_copies: int, left_join: LeftJoin
) -> DataFrame:
    """Add each source's `cutoff`: the round-up priority threshold that best meets its target."""
    rate = _sampling_rate(max_copies)
    size = F.col("size")
    candidates = (
        left_join(sizes, tilts, ["key"])
        .groupBy("key", _pareto_priority(rate).alias("priority"))
        .agg(F.sum(size).alias("words"), F.sum(F.floor(rate) * size).alias("certain"))
    )
    candidates = materialize_as_parquet(candidates, "rounding-candidates")
    floor_totals = candidates.groupBy("key").agg(F.sum("certain").alias("certain"))
    shortfalls = tilts.join(floor_totals, "key").select(
        "key", (F.col("target") - F.col("certain")).alias("missing")
    )
    cumulative = running_total(
        candidates.filter("priority IS NOT NULL"),
        ["priority"],
        F.col("words"),
        within=["key"],
    )
    cutoffs = (
        left_join(cumulative, shortfalls, ["key"])
        .filter(F.col("weight_before") + F.col("words") / 2 <= F.col("missing"))
        .groupBy("key")
        .agg(F.max("priority").alias("cutoff"))
    )
    return tilts.join(cutoffs, "key", "left")
