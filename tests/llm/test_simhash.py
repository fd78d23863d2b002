"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from cardloom.llm import simhash
from cardloom.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import plain_fingerprint
from tests.support import rows_of, table

ALL_BITS = 2**64 - 1


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_excluded_by_a_mask(radius):
    fixed_mask = 0
    for _ in range(3):
        masks = simhash.build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for bits in combinations(free_bits, radius):
            assert any(not mask & sum(bits) for mask in masks)
        assert len(free_bits) <= radius or fixed_mask not in masks
        fixed_mask = masks[0]


def test_groups_match_pairwise_comparison(spark):
    base_words = generate_text("base", 900).split()
    edited_texts = [
        " ".join(base_words[:position] + ["new"] * 3 + base_words[position:])
        for position in range(0, 900, 15)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        "TWO\twords",
        "a b c d",
        *(generate_text(n, 40) for n in range(30)),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)

    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_corpus_from_texts(spark, texts))
    ).collect()
    assert {row.doc_id: row.fingerprint & ALL_BITS for row in groups} == fingerprints
    assert {
        row.doc_id: row.component_id for row in groups
    } == reference_connected_components(fingerprints, similar_pairs)


def test_splitting_oversized_buckets_preserves_components(spark, as_if_large):
    rng = random.Random(2)
    fingerprints = {
        -99 ^ sum(1 << bit for bit in rng.sample(range(30), 4)) for _ in range(600)
    }
    fingerprints_df = table(spark, "fingerprint bigint", *zip(fingerprints))
    edges = rows_of(
        simhash.find_near_duplicate_edges(fingerprints_df, radius=2, bucket_limit=8)
    )
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    expected = reference_connected_components(fingerprints, similar_pairs)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_connected_components(fingerprints, edges) == expected


def test_connected_components_of_long_path_and_large_star_graphs(spark, as_if_large):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 3000)]
        + [(900, 901)] * 2
    )
    roots = dict(
        rows_of(connected_components(table(spark, "node bigint, other bigint", *edges)))
    )
    expected = [range(301), range(-2999, 0), range(900, 902)]
    assert len(roots) == sum(map(len, expected))
    for members in expected:
        (root,) = {roots[node] for node in members}
        assert root in members


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    common_text, other_text, null_id_text, same_id_text = (
        generate_text(seed, 60) for seed in range(4)
    )
    rows = [(n, common_text) for n in range(5, 1500)] + [
        (None, common_text),
        (5, common_text),
        (3, other_text),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (3, same_id_text),
        (2, None),
        (1, ""),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, *rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        (1, ""),
        *sorted([(3, other_text), (3, same_id_text)]),
        (5, common_text),
        (None, null_id_text),
    ]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_corpus(spark)).count() == 0
