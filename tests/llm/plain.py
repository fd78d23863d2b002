"""Pure Python reference implementations shared by the text operator tests."""

import re
from collections import Counter

import xxhash

from tests.llm.corpus import split_words

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text, whole_matches=False):
    group = 0 if whole_matches else 2
    matches = [
        *(
            (0, "assign", m.span(group), 6)
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        ),
        *((1, "access", m.span(), 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((2, "hex", m.span(), 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    sorted_matches = sorted(matches, key=lambda match: (match[2][0], match[0]))
    return [
        (kind, start, end)
        for _, kind, (start, end), min_len in sorted_matches
        if end - start >= min_len
    ]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        num_duplicate_lines,
        len(repeated_positions),
    )


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64(b" ".join(shingle), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
