"""Deduplicate passages across documents using sharded Aho-Corasick automata.

1. A single pass over the documents assigns each window an anchor: the minimum hash of its n-grams
   (a minimizer). Identical windows have the same anchor, and adjacent windows usually share one.
   An anchor's owner is the first document that contains it. A window whose anchor appears in no
   other document cannot be a duplicate.
2. The remaining windows are merged into excerpts and routed to their owner's shard. This co-locates
   identical windows, so no automaton has to be broadcast or scan text that it cannot match.
3. Each shard verifies which passages are exact duplicates, compiles them into automata, and scans
   its excerpts to locate every occurrence.

If an owner's excerpts exceed the shard size, they are split into parts, and the excerpts from the
owner document are replicated to each part. This resolves every window that occurs in the owner.
Unresolved windows go through the same steps again, anchored on the whole window, so no duplicate
is missed.
"""

import math
from functools import partial, reduce
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cardloom.llm import documents
from cardloom.llm.documents import DOCUMENT_KEY, slice_by_size
from cardloom.llm.skew import find_hot_keys, salted_join
from cardloom.llm.words import (
    VERBATIM,
    TokenizedTexts,
    consecutive,
    coverage_mask,
    rolling_reduce,
    find_runs,
    window_hashes,
)
from cardloom.workspace import materialize_as_parquet

WINDOW_WORDS = 50
SHARD_BYTES = 1 << 20

# An automaton uses about 70 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 1 << 19
_PIECE_KEY = [*DOCUMENT_KEY, "offset"]


def find_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the windows that also occur in a document with a smaller `doc_id`.

    A window is `window` consecutive words, split on ASCII whitespace and compared verbatim. The
    result has `doc_id`, `text_hash`, and `start` and `end` as UTF-8 byte offsets. Spans may
    overlap. Rows with a null id are ignored, and rows with the same id never affect each other.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    pieces = docs.filter(F.col("doc_id").isNotNull()).select(
        documents.doc_id(),
        documents.text_hash(),
        F.lit(0).alias("offset"),
        documents.text().cast("binary").alias("text"),
    )
    anchor_words, spans = math.ceil(window / 4), []
    while not spans or not pieces.isEmpty():
        routes = _route_excerpts(pieces, window, anchor_words)
        findings = _shard_excerpts(pieces, routes, shard_bytes).applyInArrow(
            lambda excerpts: _search_shard(excerpts, window),
            "doc_id bigint, text_hash int, start int, end int, unsettled binary",
        )
        findings = materialize_as_parquet(findings, "repeated-passages")
        spans.append(findings.filter("unsettled IS NULL").drop("unsettled"))
        pieces = findings.filter("unsettled IS NOT NULL").select(
            *DOCUMENT_KEY,
            F.col("start").alias("offset"),
            F.col("unsettled").alias("text"),
        )
        anchor_words = window
    return reduce(DataFrame.union, spans)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate passages and return `doc_id`, `n_words`, `n_removed` and `kept_text`.

    Words covered by `find_repeated_passages` are removed and the rest are joined with spaces, so
    the first document with a passage keeps all its occurrences. Every row is returned, including
    duplicates. Null or empty text yields zero words and an empty string; a row with a null id
    keeps all its words.
    """
    repeats = find_repeated_passages(docs, window, shard_bytes)
    spans = repeats.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    texts = docs.select(documents.doc_id(), documents.text_hash(), "text")
    # The spans are much smaller, so use a shuffle hash join to avoid sorting the texts.
    with_spans = texts.join(spans.hint("shuffle_hash"), DOCUMENT_KEY, "left").drop(
        "text_hash"
    )
    output_schema = "n_words bigint, n_removed bigint, kept_text binary"
    deduplicated = documents.map_texts(
        with_spans, _remove_spans, output_schema, "spans"
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def _route_excerpts(pieces: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Find each piece's candidate excerpts (`start`, `end`) and the `owner` to route them to."""
    anchor_spans = documents.map_texts(
        pieces,
        partial(_find_anchor_spans, window, anchor_words),
        "anchor bigint, start int, end int",
    )
    shared_anchors = (
        anchor_spans.groupBy("anchor")
        .agg(F.min("doc_id"), F.max("doc_id"), F.count("*"))
        .toDF("anchor", "owner", "last", "rows")
        .filter("owner < last")
    )
    shared_anchors = materialize_as_parquet(
        shared_anchors.drop("last"), "shared-anchors"
    )
    with_owner = salted_join(
        anchor_spans,
        shared_anchors.drop("rows"),
        "anchor",
        find_hot_keys(shared_anchors, "anchor"),
        F.col("doc_id"),
    )
    window_spec = Window.partitionBy(*_PIECE_KEY, "owner").orderBy("start", "end")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    excerpts = (
        with_owner.withColumn(
            "after_gap", F.col("start") > F.lag("end").over(window_spec)
        )
        .withColumn("excerpt", F.count_if("after_gap").over(cumulative_spec))
        .groupBy(*_PIECE_KEY, "owner", "excerpt")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return materialize_as_parquet(excerpts.drop("excerpt"), "routes")


def _shard_excerpts(
    pieces: DataFrame, routes: DataFrame, shard_bytes: int
) -> GroupedData:
    """Extract the text of the routed excerpts and group it into shards of about `shard_bytes`."""
    length = F.col("end") - F.col("start")
    is_owner = F.col("doc_id") == F.col("owner")
    owners = routes.groupBy("owner").agg(
        F.count("*").alias("rows"),
        F.sum(length).alias("bytes"),
        F.ceil(F.sum(F.when(~is_owner, length)) / shard_bytes)
        .cast("int")
        .alias("parts"),
    )
    owners = materialize_as_parquet(owners, "owners")
    n_shards = math.ceil((owners.agg(F.sum("bytes")).first()[0] or 1) / shard_bytes)
    routes_with_parts = salted_join(
        routes,
        owners.select("owner", "parts"),
        "owner",
        find_hot_keys(owners, "owner"),
        F.col("doc_id"),
    )

    n_parts = F.col("parts")
    first_shard = F.pmod(F.xxhash64("owner"), n_shards)
    part_ids = F.when(is_owner, F.sequence(F.lit(0), n_parts - 1)).otherwise(
        F.array(F.pmod(F.hash("doc_id"), n_parts))
    )
    shard_ids = F.transform(
        part_ids, lambda part_id: (first_shard + part_id) % n_shards
    )
    excerpts = pieces.join(routes_with_parts.hint("shuffle_hash"), _PIECE_KEY).select(
        *DOCUMENT_KEY,
        (F.col("offset") + F.col("start")).alias("offset"),
        F.substring("text", F.col("start") + 1, length).alias("text"),
        ((n_parts > 1) & ~is_owner).alias("partial_view"),
        F.explode(shard_ids).alias("shard"),
    )
    return excerpts.repartition("shard").distinct().groupBy("shard")


def _find_anchor_spans(
    window: int, anchor_words: int, texts: list[bytes]
) -> dict[str, Any]:
    """Return the byte span of each run of consecutive windows that share an anchor."""
    words = TokenizedTexts(texts, VERBATIM)
    starts = words.window_starts(window)
    ngram_hashes = window_hashes(words.hashes(), anchor_words)
    anchors = rolling_reduce(ngram_hashes, window - anchor_words + 1, np.minimum)[
        starts
    ]
    first, last = find_runs(anchors, words.text_of[starts])
    start, end = words.byte_spans(starts[first], starts[last] + window - 1)
    row = words.text_of[starts[first]]
    return {
        "row": row,
        "anchor": anchors[first].view(np.int64),
        "start": start,
        "end": end,
    }


def _search_shard(excerpts: pa.Table, window: int) -> pa.Table:
    """Return the spans of a shard's repeated and unresolved windows.

    Unresolved windows may have a duplicate in another part, so they carry their text in `unsettled`.
    """
    excerpts = excerpts.sort_by("doc_id")
    words = TokenizedTexts(excerpts["text"].to_pylist(), VERBATIM)
    doc_ids = excerpts["doc_id"].to_numpy()[words.text_of]
    tokens = words.folded.split()

    passage_starts, passage_ends = _find_recurring_passages(
        words, tokens, doc_ids, window
    )
    passage_ids, ends = _find_occurrences(words, tokens, passage_starts, passage_ends)
    starts = ends - (passage_ends - passage_starts)[passage_ids]
    is_duplicate = (words.text_of[starts] == words.text_of[ends - 1]) & (
        doc_ids[starts] > doc_ids[passage_starts[passage_ids]]
    )
    repeated = coverage_mask(
        starts[is_duplicate], ends[is_duplicate] - window + 1, len(words)
    )

    windows = words.window_starts(window)
    partial_view = excerpts["partial_view"].to_numpy()[words.text_of[windows]]
    windows = windows[repeated[windows] | partial_view]
    run_bounds = find_runs(
        consecutive(windows), words.text_of[windows], repeated[windows]
    )
    first = windows[run_bounds[0]]
    last = windows[run_bounds[1]] + window - 1
    keys = excerpts.select(_PIECE_KEY).take(words.text_of[first])
    start, end = (
        keys["offset"].to_numpy() + bound for bound in words.byte_spans(first, last)
    )
    unresolved_texts = [
        None if is_repeated else words.joined[begin:stop]
        for is_repeated, begin, stop in zip(
            repeated[first], words.starts[first], words.ends[last]
        )
    ]
    return pa.table(
        {name: keys[name] for name in DOCUMENT_KEY}
        | {
            "start": pa.array(start, pa.int32()),
            "end": pa.array(end, pa.int32()),
            "unsettled": pa.array(unresolved_texts, pa.binary()),
        }
    )


def _find_recurring_passages(
    words: TokenizedTexts, tokens: list[bytes], doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of the first occurrence of each passage repeated in a later document.

    Windows get exact ids rather than hashes. Passages are split wherever a repeat starts or ends,
    so no window belongs to two passages and an automaton reports at most one match per window.
    """
    starts = words.window_starts(window)
    window_ids = rolling_reduce(
        _factorize(pa.array(tokens, pa.large_binary())),
        window,
        lambda left, right: _factorize(pa.array(left << 32 | right)),
    )
    _, first_index, inverse = np.unique(
        window_ids[starts], return_index=True, return_inverse=True
    )
    originals = starts[first_index[inverse]]
    is_duplicate = doc_ids[originals] < doc_ids[starts]
    repeats = starts[is_duplicate]
    originals = originals[is_duplicate]
    first, last = find_runs(
        *map(consecutive, (repeats, originals)),
        words.text_of[repeats],
        words.text_of[originals],
    )
    boundaries = np.union1d(originals[first], originals[last] + 1)
    is_repeated = np.isin(boundaries[:-1], originals)
    return boundaries[:-1][is_repeated], boundaries[1:][is_repeated] + window - 1


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer ids, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_occurrences(
    words: TokenizedTexts,
    tokens: list[bytes],
    passage_starts: np.ndarray,
    passage_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and exclusive end word position of every passage occurrence."""
    stream = b" ".join([b"", *tokens, b""]).decode("latin-1")
    space_offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    # Include the surrounding spaces so that a passage matches whole words only.
    bounds = np.column_stack(
        [space_offsets[passage_starts], space_offsets[passage_ends] + 1]
    )
    matches = []
    for batch in slice_by_size(bounds[:, 1] - bounds[:, 0], _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, (start, end) in enumerate(bounds[batch].tolist(), batch.start):
            automaton.add_word(stream[start:end], passage_id)
        automaton.make_automaton()
        matches.extend(automaton.iter(stream))
    end_offsets, passage_ids = np.array(matches, np.int64).reshape(-1, 2).T
    return passage_ids, np.searchsorted(space_offsets, end_offsets)


def _remove_spans(
    texts: list[bytes], spans: list[list[list[int]] | None]
) -> dict[str, Any]:
    columns = {"n_words": [], "n_removed": [], "kept_text": []}
    for text, text_spans in zip(texts, spans):
        kept_words, n_removed, position = [], 0, 0
        for start, end in sorted(text_spans or []):
            kept_words += text[position:start].split()
            n_removed += len(text[max(start, position) : end].split())
            position = max(position, end)
        kept_words += text[position:].split()
        columns["n_words"].append(len(kept_words) + n_removed)
        columns["n_removed"].append(n_removed)
        columns["kept_text"].append(b" ".join(kept_words))
    return columns
