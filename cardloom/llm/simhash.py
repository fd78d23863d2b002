"""Detect near-duplicate documents using SimHash and covering locality-sensitive hashing (LSH).

Each bit position is assigned a non-zero vector of `radius + 1` bits. Every such vector `v` defines
a mask of the positions whose vector has an odd dot product with `v`. For any `radius` vectors, some
`v` is orthogonal to all of them, so two fingerprints within Hamming distance `radius` collide under
at least one mask and no pair is missed. (Pagh, "Locality-sensitive hashing without false
negatives", 2016.) Oversized buckets are split by applying the same construction to their unmasked
bits, which preserves the guarantee and bounds the work per task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm import documents
from cardloom.llm.components import connected_components, find_local_roots
from cardloom.llm.documents import DOCUMENT_KEY, slice_by_size
from cardloom.llm.skew import find_hot_keys, salted_join
from cardloom.operators.stacking import literal_table
from cardloom.workspace import materialize_as_parquet

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42
BUCKET_LIMIT = 256

_BITS = 64
_COMPARISONS_PER_BATCH = 1 << 21


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and 64-bit SimHash `fingerprint`.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A bit is set if it is set in
    over half of the shingles' XXH64 hashes, counting duplicates, so a tie gives 0. Text shorter
    than a shingle is treated as a single shingle. Null or empty text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return documents.map_texts(
        docs.select(documents.doc_id(), documents.text_hash(), "text"),
        lambda texts: {
            "fingerprint": [_compute_fingerprint(text, shingle_words) for text in texts]
        },
        "fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `compute_fingerprints` plus `component_id`, the connected component's smallest id.

    Fingerprints within Hamming distance `radius` are connected, so all texts without words form
    one group. Every row is returned, including duplicates. Rows with a null id are grouped like any
    other, but `component_id` is null only if no member has an id. `component_hash` is the
    `text_hash` of the group's canonical (first) member.
    """
    fingerprints = materialize_as_parquet(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    distinct = materialize_as_parquet(distinct, "distinct-fingerprints")

    roots = connected_components(find_near_duplicate_edges(distinct, radius))
    with_root = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    with_root = materialize_as_parquet(
        with_root.select("fingerprint", "first", "root"), "linked-fingerprints"
    )
    groups = with_root.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("rows")
    )
    groups = materialize_as_parquet(groups, "groups")
    with_canonical = salted_join(
        with_root,
        groups.drop("rows"),
        "root",
        find_hot_keys(groups, "root"),
        F.col("fingerprint"),
    )

    canonical = F.coalesce("leader", "first")
    components = distinct.join(
        with_canonical.drop("first"), "fingerprint", "left"
    ).select(
        "fingerprint",
        canonical.doc_id.alias("component_id"),
        canonical.text_hash.alias("component_hash"),
    )
    hot_keys = find_hot_keys(distinct, "fingerprint")
    return salted_join(
        fingerprints, components, "fingerprint", hot_keys, F.col("doc_id")
    ).select(*DOCUMENT_KEY, "fingerprint", "component_id", "component_hash")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties are broken by the smallest `text_hash`, and only one copy of that row is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    canonical = groups.filter("doc_id <=> component_id AND text_hash = component_hash")
    join_key = documents.build_join_key(*DOCUMENT_KEY)
    packed_docs = documents.packed(
        docs, documents.build_join_key(documents.doc_id(), documents.text_hash())
    )
    # Both sides are already partitioned by the join key, so the texts are not shuffled again.
    deduplicated = packed_docs.dropDuplicates(["key"]).join(
        canonical.select(join_key).distinct(), "key", "left_semi"
    )
    return documents.unpacked(deduplicated)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (`node`, `other`) that connect distinct near-duplicate `fingerprint` values.

    Fingerprints are compared in buckets of at most `bucket_limit`. Each bucket emits a spanning
    forest, which gives the same connected components as emitting every pair within `radius`.
    Oversized buckets are split until they fit, never truncated.
    """
    if not 0 <= radius < bucket_limit.bit_length():
        raise ValueError(
            "the radius must lie between 0 and the logarithm of the bucket limit"
        )
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks = [0]
    finished = []
    while masks:
        members = _assign_buckets(pending, masks, radius)
        sizes = (
            members.groupBy("bucket").agg(F.count("*").alias("rows")).filter("rows > 1")
        )
        sizes = materialize_as_parquet(sizes, "bucket-sizes")
        hot_keys = find_hot_keys(sizes, "bucket")
        with_size = salted_join(
            members, sizes, "bucket", hot_keys, F.col("fingerprint")
        )
        is_oversized = F.col("rows") > bucket_limit
        masks = sizes.filter(is_oversized).agg(F.collect_set("bucket.mask")).first()[0]
        if masks:
            with_size = materialize_as_parquet(with_size, "buckets")
            pending = with_size.filter(is_oversized).select(
                "fingerprint", "bucket.mask"
            )
        finished.append(with_size.filter(~is_oversized))
    buckets = (
        reduce(DataFrame.union, finished)
        .groupBy("bucket")
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return buckets.select("members").mapInArrow(
        partial(_find_spanning_edges, radius), "node bigint, other bigint"
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed covering masks that extend `base_mask`.

    For any `radius` bits outside `base_mask`, at least one mask excludes all of them.
    """
    # Put the unit vectors first so that every mask gains a bit even when few bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    masks = set()
    for mask_vec in vectors:
        odd_bits = (
            bit
            for bit, vec in zip(free_bits, cycle(vectors))
            if (vec & mask_vec).bit_count() % 2
        )
        masks.add(
            base_mask
            | sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in odd_bits)
        )
    return sorted(masks)


def _assign_buckets(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Assign each fingerprint to one `bucket` per covering mask that extends its current `mask`."""
    # The number of masks depends on the radius and the split depth, not on the data size.
    extensions = [
        (mask, wider) for mask in masks for wider in build_covering_masks(radius, mask)
    ]
    mask_lookup = literal_table(
        fingerprints.sparkSession, extensions, "mask bigint, wider bigint"
    )
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("wider"))
    bucket = F.struct(F.col("wider").alias("mask"), masked_bits.alias("bits"))
    return fingerprints.join(F.broadcast(mask_lookup), "mask").select(
        "fingerprint", bucket.alias("bucket")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(sizes * sizes // 2, _COMPARISONS_PER_BATCH):
            fingerprints = batch["members"][chunk].flatten().to_numpy()
            nodes, node_ids = np.unique(fingerprints, return_inverse=True)
            left, right = _find_pairs_within_radius(
                fingerprints.view(np.uint64), sizes[chunk], radius
            )
            roots = nodes[find_local_roots(node_ids[left], node_ids[right], len(nodes))]
            is_non_root = nodes != roots
            yield pa.record_batch(
                {"node": nodes[is_non_root], "other": roots[is_non_root]}
            )


def _find_pairs_within_radius(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs within Hamming distance `radius` in consecutive buckets of `sizes`."""
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    left, pairs = np.arange(len(fingerprints)), []
    for offset in range(1, sizes.max() + 1):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        pairs.append([matches, matches + offset])
    return np.concatenate(pairs, axis=1)
