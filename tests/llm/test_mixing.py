"""Tests for source mixing: targets against exact fractions, sampling rates and copy counts."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from cardloom.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import get_query_plan, rows_of, table

SCHEMA = "doc_id bigint, text string, source string"
DOCUMENTS_PER_SOURCE = {
    "Z": 400,
    "a": 900,
    "b": 300,
    "c": 2,
    "é": 200,
    "😀": 40,
    None: 150,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    base_rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *base_rows,
        *base_rows[:5],
        *((None, text, "a") for text in EDGE_CASE_TEXTS),
        (-1, None, "blank"),
    ]


@pytest.fixture(scope="module")
def mixed(spark, rows):
    docs = with_conflicting_columns(table(spark, SCHEMA, *rows))
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sources_meet_their_targets_with_exponentially_tilted_rates(mixed, rows):
    by_source = defaultdict(list)
    for row in mixed.collect():
        assert row["size"] == len(split_words(row.text))
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = exact_targets(sizes)
    assert (
        targets["c"] == 3 * sizes["c"]
        and targets["a"] < sizes["a"]
        and targets["blank"] == 0
    )

    for source, source_rows in by_source.items():
        target = float(targets[source])
        for row in source_rows:
            assert row.source_size == sizes[source]
            assert row.target == pytest.approx(target, rel=1e-12)
            assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            assert row.taken == row.copies * row["size"]
        assert sum(row.rate * row["size"] for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        tilts = [
            math.log(r.rate) / r["size"]
            for r in source_rows
            if r["size"] and 1e-200 < r.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_is_independent_of_partitioning_and_join_strategy(
    spark, mixed, rows, as_if_large
):
    docs = table(spark, SCHEMA, *reversed(rows)).repartition(3)
    remixed_df = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    columns = ["doc_id", "size", "copies"]
    assert rows_of(remixed_df.select(columns)) == rows_of(mixed.select(columns))
    assert "Python" not in get_query_plan(remixed_df) and "Arrow" not in get_query_plan(
        remixed_df
    )


def test_explodes_copies_and_drops_unlisted_sources(spark):
    docs = table(
        spark, SCHEMA, (1, "a b", "kept"), (2, "c d", "other"), (3, None, "kept")
    )
    weights_df = table(
        spark, "source string, weight double", ("kept", 1.0), ("absent", 9.0)
    )
    copies_df = explode_copies(mix_sources(docs, weights_df))
    assert rows_of(copies_df.select("doc_id", "copy")) == [(1, 1), (1, 2), (3, 1)]


def test_handles_empty_input(spark):
    docs = table(spark, SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).count() == 0
