"""Detect secrets using fixed regex patterns and a compression-based novelty score.

A string after a sensitive keyword may be a key, or just an identifier such as
`default_session_timeout`. To tell them apart, Zstandard is primed with a dictionary of identifiers
and compresses the surrounding text. If appending the string adds as many bytes as random characters
would, it is not predictable from the dictionary or the context, and is reported.

Candidates are strings shortly after a sensitive keyword, values assigned to such a keyword, tokens
with a known issuer prefix, and the bodies of private key blocks.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm import documents

MIN_NOVELTY = 0.9
MAX_LEARNED_IDENTIFIERS = 2048
PLACEHOLDER = "[REDACTED]"

# Kinds of findings, in tie-break order. All but the last come from fixed patterns.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Keywords that mark the rest of a line as sensitive, and the prefix of a password in a URL.
_SENSITIVE_WORD = (
    r"(?i:(?:passw(?:or)?d|passphrase|pwd|secret|token|key|credential|auth|authorization|bearer"
    r"|signature)s?)"
)
_SENSITIVE_CONTEXT = _SENSITIVE_WORD + r"(?:[^A-Za-z]|[A-Z][a-z])|://[^\s:/@]{1,64}:"
_LONG_TOKEN = r"[A-Za-z0-9+/_~-]{16,}(?:\.[A-Za-z0-9+/_~-]{8,})*={0,2}"
_CANDIDATE = rf"(?:\\[nrt]|(?<![A-Za-z0-9+/_~-]))({_LONG_TOKEN})"
_MAX_KEYWORD_DISTANCE_CHARS = 40
_CONTEXT_CHARS = 1024
# Compressed size is measured in whole bytes, which is too coarse to score shorter strings.
_MIN_CANDIDATE_CHARS = 16

# Token prefixes of well-known services and of JSON Web Tokens.
_ISSUER_PREFIX = "gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|eyJ"
# Variables, templates and paths reference a secret but are not secrets themselves.
_VARIABLE_OR_PATH = r"\$[A-Z_]+|\$?\{+[\w.]+\}+|(?:/[a-z_.-]+)+"
_BASE64 = "[A-Za-z0-9+/=]"
# Whitespace, or an escaped line break inside a string literal.
_WHITESPACE = r"(?:\s|\\[rn])+"

# Candidates recognized by their format, widest first. The last capture group is the candidate.
_MARKED_CANDIDATE_PATTERNS = (
    # The body of a private key, complete or truncated, after any header lines.
    rf"PRIVATE KEY(?: BLOCK)?-----{_WHITESPACE}(?:[\w-]+: .*\n\s*)*"
    rf"(?:({_BASE64}+(?:{_WHITESPACE}{_BASE64}+)*){_WHITESPACE}-----END"
    rf"|({_BASE64}{{16,}}(?:{_WHITESPACE}{_BASE64}{{16,}})*))",
    # A password with symbols: quoted, or at the end of a line with no brackets (to exclude code).
    r"""(?im)(?:passw(?:or)?d|passphrase|pwd|secret|secret_?key)["']? *[:=] *"""
    r"""(?:"([!#-~]{16,})"|'([!-&(-~]{16,})'|([\w!#$%&*+/?@^~.-]{16,})\r?$)""",
    # A value on the line after its name.
    rf"""(?m){_SENSITIVE_WORD}["']? *[:=][ |>(\\-]*\r?\n\s*["']?({_LONG_TOKEN})["',;\r]*$""",
    rf"(?:^|[^\w+/-])((?:{_ISSUER_PREFIX}){_LONG_TOKEN})",
)

# Common parts of identifiers in code and config files, and of placeholder secrets.
COMMON_IDENTIFIERS = tuple("""
    access account address admin api application authentication authorization backend bucket cache
    callback certificate change client cluster config configuration connection context controller
    cookie create credentials current database default delete development directory dummy element
    enabled encryption endpoint environment example expiration factory file generate handler header
    here identifier index insert internal key length local location login manager master message
    method name number object options parameter password path placeholder policy private production
    profile project properties provider public refresh replace repository request required resource
    response sample secret security server service session settings signature storage string system
    template test timeout token update user username validation value variable version your
    abcdefghijklmnopqrstuvwxyz 01234567890 xxxxxxxx
    """.split())

# Warm-up text is prepended to the context. Zstandard stores short input uncompressed and spends
# extra bits on a character's first use, either of which would make any string look novel. The text
# is reversed so that it does not match any candidate.
_ALPHABET = f"{string.ascii_letters}{string.digits}+/_-"
_WARM_UP_TEXT = f"{' ' * 64}{' '.join(COMMON_IDENTIFIERS[::2])}{_ALPHABET}"[::-1]

# Entropy per character by alphabet: hexadecimal, single-case alphanumeric, Base64, and other.
_BITS_PER_CHAR = {
    "[0-9a-fA-F-]+": 4,
    r"(?=.*\d)([0-9a-z]+|[0-9A-Z]+)": 5,
    r"[\w+/~.=-]+": 6,
    ".*": 6.5,
}

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with `kind` (see `KINDS`), `start` and `end`.

    Offsets are zero-based code points, and ends are exclusive. Spans are sorted by start, then
    kind. An assignment's span covers its value, or starts at its keyword with `whole_matches`.
    Patterns are matched independently, so their spans may overlap; a novel string is added unless
    other spans already cover it. A private key body is a single span if any of its lines is novel.

    `identifiers`, e.g. from `learn_identifiers`, extend the compression dictionary. Novelty is a
    string's marginal compressed size divided by the maximum entropy for its alphabet. Rows are
    scanned independently, regardless of id, and null or empty text has no spans.
    """
    return documents.map_texts(
        docs.select(documents.doc_id(), "text"),
        lambda texts: {"spans": _scan(texts, identifiers, min_novelty, whole_matches)},
        "spans array<struct<kind: string, start: int, end: int>>",
    )


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Return all rows of `docs` with each span from `find_secrets` replaced by `placeholder`.

    Overlapping spans merge into one placeholder. Other texts, including nulls, are unchanged.
    """
    packed_docs = documents.packed(
        docs, F.col("text"), F.col("text").isNull().alias("is_null")
    )
    # Blank the packed copy to avoid sending the text to the Python worker twice.
    packed_docs = packed_docs.withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    redact = partial(_redact, identifiers, min_novelty, placeholder)
    redacted = documents.map_texts(packed_docs, redact, "redacted binary")
    text = F.when(~F.col("is_null"), F.col("redacted").cast("string"))
    return documents.unpacked(redacted, text=text)


def learn_identifiers(
    docs: DataFrame, limit: int = MAX_LEARNED_IDENTIFIERS
) -> list[str]:
    """Return the top `limit` identifier parts, ranked by number of distinct sensitive lines.

    A part must be delimited by non-alphanumeric characters and occur in at least two distinct
    lines. This keeps keys out of the dictionary, however often they are duplicated. Ties are
    broken alphabetically.
    """
    line = F.col("line").cast("string")
    part_pattern = F.lit(r"(?<![A-Za-z0-9])[A-Za-z][a-z]{3,14}(?=[^A-Za-z0-9])")
    parts = F.array_distinct(
        F.transform(F.regexp_extract_all(line, part_pattern, 0), F.lower)
    )
    top_parts = (
        documents.map_texts(
            docs.select("text"), _extract_sensitive_lines, "line binary"
        )
        .distinct()
        .select(F.explode(parts).alias("part"))
        .groupBy("part")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "part")
        .limit(limit)
    )
    return [row.part for row in top_parts.collect()]


def build_primed_compressor(
    identifiers: Sequence[str] = (),
) -> zstandard.ZstdCompressor:
    """Build a compressor with a dictionary of the identifiers in snake, constant and camel case."""
    # Later dictionary entries are cheaper to reference, so put the most common last.
    names = [*reversed(identifiers), *COMMON_IDENTIFIERS]
    case_variants = (
        "_".join(names).upper(),
        "".join(map(str.capitalize, names)),
        "_".join(names),
    )
    dictionary = zstandard.ZstdCompressionDict(
        "_".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=19, dict_data=dictionary, write_content_size=False
    )


def compute_novelty(
    compressor: zstandard.ZstdCompressor, candidate: str, context: str
) -> float:
    """Return the bits `candidate` adds to the compressed context, divided by its maximum entropy."""
    prefix = f"{_WARM_UP_TEXT}{context}\n".encode(errors="surrogateescape")
    added_bytes = len(compressor.compress(prefix + candidate.encode())) - len(
        compressor.compress(prefix)
    )
    bits = next(
        bits for regex, bits in _BITS_PER_CHAR.items() if re.fullmatch(regex, candidate)
    )
    return 8 * added_bytes / (bits * len(candidate))


def _filter_matching_texts(
    texts: list[bytes], pattern: str
) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for matching texts, using Arrow as it is much faster than `re`."""
    matches = pc.match_substring_regex(pa.array(texts, pa.large_binary()), pattern)
    for row in pc.indices_nonzero(matches).to_pylist():
        yield row, texts[row].decode(errors="surrogateescape")


def _extract_sensitive_lines(texts: list[bytes]) -> dict[str, Any]:
    matches = [
        (row, line.encode(errors="surrogateescape"))
        for row, text in _filter_matching_texts(texts, _SENSITIVE_CONTEXT)
        for line in re.findall(f"(?:{_SENSITIVE_CONTEXT}).{{0,120}}", text, re.ASCII)
    ]
    return {"row": [row for row, _ in matches], "line": [line for _, line in matches]}


def _scan(
    texts: list[bytes],
    identifiers: Sequence[str],
    min_novelty: float,
    whole_matches: bool = False,
) -> list[list[Span]]:
    findings = [[] for _ in texts]
    for kind, (pattern, min_length) in _PATTERNS.items():
        for row, text in _filter_matching_texts(texts, pattern):
            findings[row] += [
                (kind, *match.span(0 if whole_matches else match.lastindex))
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]

    compressor = build_primed_compressor(identifiers)
    for row, candidates in _find_candidate_spans(texts).items():
        text = texts[row].decode(errors="surrogateescape")
        uncovered = bytearray(b"\1" * len(text))
        for _, start, end in findings[row]:
            uncovered[start:end] = bytes(end - start)
        for start, end in candidates:
            scores = _compute_line_novelties(compressor, text, start, end)
            if any(uncovered[start:end]) and any(
                score >= min_novelty for score in scores
            ):
                findings[row].append(("novel", start, end))
                uncovered[start:end] = bytes(end - start)
    return [
        sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for spans in findings
    ]


def _compute_line_novelties(
    compressor: zstandard.ZstdCompressor, text: str, start: int, end: int
) -> Iterator[float]:
    """Yield per-line novelty scores, using the text around the whole candidate as context."""
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    context = text[end : end + _CONTEXT_CHARS] + before
    for line in re.split(_WHITESPACE, text[start:end]):
        if len(line) >= _MIN_CANDIDATE_CHARS:
            yield compute_novelty(compressor, line, context)


def _find_candidate_spans(texts: list[bytes]) -> dict[int, list[tuple[int, int]]]:
    """Return the spans of candidate secrets, keyed by row index."""
    spans = defaultdict(list)
    for pattern in _MARKED_CANDIDATE_PATTERNS:
        for row, text in _filter_matching_texts(texts, pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                if not re.fullmatch(_VARIABLE_OR_PATH, match[match.lastindex]):
                    spans[row].append(match.span(match.lastindex))
    for row, text in _filter_matching_texts(texts, _SENSITIVE_CONTEXT):
        spans[row] += _find_tokens_after_keywords(text)
    return spans


def _find_tokens_after_keywords(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of long tokens that start shortly after a sensitive keyword on the same line."""
    for match in re.finditer(_CANDIDATE, text):
        prefix = text[
            max(match.start() - _MAX_KEYWORD_DISTANCE_CHARS, 0) : match.start()
        ].rpartition("\n")[2]
        if re.search(_SENSITIVE_CONTEXT, prefix, re.ASCII):
            yield match.span(1)


def _redact(
    identifiers: Sequence[str], min_novelty: float, placeholder: str, texts: list[bytes]
) -> dict[str, Any]:
    redacted = list(texts)
    for row, spans in enumerate(_scan(texts, identifiers, min_novelty)):
        if not spans:
            continue
        text = texts[row].decode(errors="surrogateescape")
        parts = []
        position = 0
        for _, start, end in spans:
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        redacted[row] = "".join([*parts, text[position:]]).encode(
            errors="surrogateescape"
        )
    return {"redacted": redacted}
