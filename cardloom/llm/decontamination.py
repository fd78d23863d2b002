"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

The patterns are the benchmark's word n-grams. A cursor looks up the last block of words in its
window in a shift table, which gives the number of positions that can be skipped. If the shift is
zero, the block's hash selects a bucket of patterns, a prefix hash filters it, and an exact word
comparison confirms the match. (Wu and Manber, "A fast algorithm for multi-pattern searching",
1994.)

The benchmark is split into shards of bounded size, whose search tables are broadcast. Each shard
requires one scan of the documents. Only match results are shuffled, never document text.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm import documents
from cardloom.llm.documents import DOCUMENT_KEY
from cardloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    consecutive,
    coverage_mask,
    mix64,
    find_runs,
)
from cardloom.operators.ranking import running_total
from cardloom.workspace import materialize_as_parquet

WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20

# Words scanned per cursor. All cursors in a batch of texts advance in one vectorized step.
_LANE_WORDS = 128
_ITEM_OVERHEAD_BYTES = 16
_PREFIX_BITS = 32

SearchTable = dict[str, Any]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with the `benchmark` items (`item_id`, `text`).

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. An n-gram
    is `window` consecutive words of an item, or the entire item if it is shorter. The result has
    `doc_id`, `text_hash`, `n_words`, `n_hit`, `contaminated`, `item_ids` (sorted strings) and
    `hits` (matched word ranges, zero-based and end-exclusive).

    Null and empty texts have no words, so they never match. Duplicate document rows are reported
    once, and a null `doc_id` is treated like any other id. Items with a null id still match but
    are omitted from `item_ids`. A shard may exceed `shard_bytes` by at most one item.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_df = docs.select(documents.doc_id(), documents.text_hash(), "text")
    result_schema = "n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<string>"
    matches_df = None
    for shard in _broadcast_shards(benchmark, window, shard_bytes):
        scan_df = documents.map_texts(
            keyed_df, partial(_search_shard, shard), result_schema
        )
        # The first scan already includes uncontaminated documents, so later scans add only hits.
        matches_df = (
            scan_df
            if matches_df is None
            else matches_df.union(scan_df.filter(F.size("hits") > 0))
        )
    merged_df = matches_df.groupBy(DOCUMENT_KEY).agg(
        F.max("n_words").alias("n_words"),
        _merge_ranges(F.flatten(F.collect_set("hits"))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.aggregate(
        "hits", F.lit(0).cast("bigint"), lambda acc, hit: acc + hit.end - hit.start
    )
    return merged_df.withColumns({"n_hit": n_hit, "contaminated": F.size("hits") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` not flagged by `find_contamination`, preserving duplicates."""
    report_df = find_contamination(docs, benchmark, window)
    join_key = documents.build_join_key(*DOCUMENT_KEY)
    contaminated_df = materialize_as_parquet(
        report_df.filter("contaminated").select(join_key), "contaminated"
    )
    packed_df = documents.packed(
        docs, documents.build_join_key(documents.doc_id(), documents.text_hash())
    )
    return documents.unpacked(packed_df.join(contaminated_df, "key", "left_anti"))


def _broadcast_shards(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast each shard's search tables in turn. An empty benchmark yields one empty shard."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), documents.text()
    ).distinct()
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    sharded_df = running_total(items_df, ["item_id", "text"], item_bytes).select(
        "item_id",
        F.col("text").cast("binary"),
        F.floor(F.col("weight_before") / shard_bytes).alias("shard"),
    )
    sharded_df = materialize_as_parquet(sharded_df, "benchmark-shards")
    for shard_id in sorted(sharded_df.agg(F.collect_set("shard")).first()[0]) or [0]:
        rows = sharded_df.filter(F.col("shard") == shard_id).toArrow()
        words = TokenizedTexts(rows["text"].to_pylist(), ALPHANUMERIC)
        pattern_lengths = np.unique(
            np.minimum(words.counts[words.counts > 0], window)
        ).tolist()
        shard = {
            "item_ids": rows["item_id"].to_pylist(),
            "text": words.folded,
            "tables": [
                _build_search_table(words, length, window) for length in pattern_lengths
            ],
        }
        yield benchmark.sparkSession.sparkContext.broadcast(shard)


def _build_search_table(items: TokenizedTexts, length: int, window: int) -> SearchTable:
    """Build the shift table and hash buckets for patterns of `length` words.

    Each length gets its own table because the shortest pattern in a table limits all its shifts.
    """
    starts = items.window_starts(length)
    if length < window:
        starts = starts[items.counts[items.text_of[starts]] == length]
    block_size = min(3, (length + 1) // 2)
    max_shift = length - block_size + 1
    num_slots = 1 << (8 * min(len(items), len(starts) * max_shift)).bit_length()
    hashes = items.hashes()

    shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
    for offset in range(max_shift):
        shifts[_block_hashes(hashes, starts + offset, block_size) % num_slots] = (
            max_shift - 1 - offset
        )

    keys = _bucket_keys(hashes, starts, length, block_size, num_slots)
    order = np.argsort(keys)
    starts = starts[order]
    return {
        "length": length,
        "block": block_size,
        "shifts": shifts,
        "keys": keys[order],
        "items": items.text_of[starts].astype(np.int32),
        "spans": np.column_stack(
            [items.starts[starts], items.ends[starts + length - 1]]
        ),
    }


def _block_hashes(
    hashes: np.ndarray, starts: np.ndarray, block_size: int
) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, block_size):
        combined = mix64(combined) + hashes[starts + offset]
    return (combined >> _PREFIX_BITS).astype(np.int64)


def _bucket_keys(
    hashes: np.ndarray, starts: np.ndarray, length: int, block_size: int, num_slots: int
) -> np.ndarray:
    """Pack the bucket (suffix block hash) and the prefix block hash into a single lookup key."""
    bucket = _block_hashes(hashes, starts + length - block_size, block_size) % num_slots
    return bucket << _PREFIX_BITS | _block_hashes(hashes, starts, block_size)


def _search_shard(shard: Broadcast, texts: list[bytes]) -> dict[str, Any]:
    benchmark = shard.value
    words = TokenizedTexts(texts, ALPHANUMERIC)
    hashes = words.hashes()
    starts = []
    ends = []
    items_by_row = defaultdict(set)
    for table in benchmark["tables"]:
        for start, matched_items in _find_occurrences(
            words, hashes, table, benchmark["text"]
        ):
            starts.append(start)
            ends.append(start + table["length"])
            items_by_row[words.text_of[start]].update(matched_items)

    hit_indices = np.flatnonzero(
        coverage_mask(np.array(starts, int), np.array(ends, int), len(words))
    )
    hits = [[] for _ in texts]
    for first, last in zip(
        *(
            hit_indices[bound]
            for bound in find_runs(consecutive(hit_indices), words.text_of[hit_indices])
        )
    ):
        row = words.text_of[first]
        hits[row].append((first - words.bounds[row], last + 1 - words.bounds[row]))
    item_ids = [
        list({benchmark["item_ids"][item] for item in items_by_row[row]} - {None})
        for row in range(len(texts))
    ]
    return {"n_words": words.counts, "hits": hits, "items": item_ids}


def _find_occurrences(
    words: TokenizedTexts, hashes: np.ndarray, table: SearchTable, benchmark_text: bytes
) -> Iterator[tuple[int, list[int]]]:
    """Yield the starting word index of each match and the benchmark items that contain it."""
    length = table["length"]
    starts = _find_candidate_starts(hashes, table)
    starts = starts[words.text_of[starts] == words.text_of[starts + length - 1]]
    keys = _bucket_keys(hashes, starts, length, table["block"], len(table["shifts"]))
    low, high = (
        np.searchsorted(table["keys"], keys, side) for side in ("left", "right")
    )
    match_cache = {}
    for start, bucket_start, bucket_end in np.column_stack([starts, low, high])[
        low < high
    ].tolist():
        phrase = words.phrase(start, length)
        if phrase not in match_cache:
            candidates = zip(
                table["items"][bucket_start:bucket_end].tolist(),
                table["spans"][bucket_start:bucket_end].tolist(),
            )
            match_cache[phrase] = [
                item
                for item, span in candidates
                if b" ".join(benchmark_text[slice(*span)].split()) == phrase
            ]
        if match_cache[phrase]:
            yield start, match_cache[phrase]


def _find_candidate_starts(hashes: np.ndarray, table: SearchTable) -> np.ndarray:
    """Return the start positions where the shift table cannot rule out a match."""
    length = table["length"]
    block_size = table["block"]
    shifts = table["shifts"]
    num_positions = max(len(hashes) - length + 1, 0)
    cursors = np.arange(0, num_positions, _LANE_WORDS)
    lane_ends = np.minimum(cursors + _LANE_WORDS, num_positions)
    candidates = [cursors[:0]]
    while len(cursors):
        shift = shifts[
            _block_hashes(hashes, cursors + length - block_size, block_size)
            % len(shifts)
        ]
        candidates.append(cursors[shift == 0])
        cursors = cursors + np.maximum(shift, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)


def _merge_ranges(hits: Column) -> Column:
    """Merge overlapping or adjacent ranges and return them in sorted order.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        def is_gap(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(ends, index - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: is_gap(index)),
            F.filter(ends, lambda _, index: is_gap(index + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.array(F.sort_array(hits.start), F.sort_array(hits.end))
    return documents.let(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))
