"""License detection by Dice coefficient over word bigrams, using only DataFrame operations.

A license may be a whole file, a header or one sentence, so each text is compared in full and by
comment, paragraph, line and sentence. Two lossless filters prune nearly all comparisons:

- Size filter: sets of `a` and `b` bigrams reach a coefficient `t` only if `a / b` lies between
  `t / (2 - t)` and its inverse. Segments are joined to templates on size band, then filtered by
  that bound.
- Prefix filter: a match shares at least `k = ceil(b * t / (2 - t))` of a template's `b` bigrams,
  so it must contain one of any `b - k + 1` of them. Texts with none of these prefilter bigrams
  are dropped before segmentation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm import documents
from cardloom.operators.joins import lookup_join
from cardloom.workspace import materialize_as_parquet

MIN_DICE = 0.85

# Above this many prefilter bigrams, the prefilter is skipped.
_MAX_TELLING_BIGRAMS = 20_000
_TOLERANCE = 1e-9

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"(?<!\bv)[.!?](?=\s)|" + _PARAGRAPH_BREAK
# A license header in a source file spans several paragraphs within a single comment.
_COMMENT_BRACKET = r"/\*|\*/|<!--|-->|\"{3}"
_UNCOMMENTED_LINE = r"(?m)^(?![ \t]*+(?:#|//|--|;|%)).*+"
_SEGMENT_DELIMITERS = (
    _COMMENT_BRACKET,
    _UNCOMMENTED_LINE,
    _PARAGRAPH_BREAK,
    "\n",
    _SENTENCE_BREAK,
)

# Words that are optional in license notices.
_STOP_WORDS = ("", "a", "an", "the", "v", "version")


def match_licenses(
    docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE
) -> DataFrame:
    """Return one row per matched `doc_id` and `license`, with the best `dice` and its `wording`.

    `templates` has `license` and `text` columns, with any number of texts per license. Both sides
    are normalized by `normal_words`, and bigrams are deduplicated. A segment matches its most
    similar template if the score reaches `min_dice`; ties go to the license that sorts first. Rows
    with the same id, including null, are treated as one document. Texts and templates with fewer
    than two words never match.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    size_ratio = min_dice / (2 - min_dice)
    template_bigrams = _build_template_bigrams(templates, size_ratio)
    bands = template_bigrams.withColumn(
        "band", F.explode(F.sequence(_size_band("fewest"), _size_band("most")))
    )
    segments = materialize_as_parquet(
        _extract_candidate_segments(docs, _select_prefilter_bigrams(template_bigrams)),
        "license-segments",
    )

    size = F.size("bigrams")
    dice = (
        2
        * F.size(F.array_intersect("bigrams", "template"))
        / (size + F.size("template"))
    )
    segment_matches = (
        lookup_join(segments.withColumn("band", _size_band(size)), bands, ["band"])
        .filter(F.when(size.between(F.col("fewest"), F.col("most")), dice >= min_dice))
        .groupBy("doc_id", "wording")
        .agg(F.min(F.struct((-dice).alias("rank"), "license")).alias("best"))
    )
    best_match = F.min(F.struct("best.rank", "wording"))
    return segment_matches.groupBy("doc_id", "best.license").agg(
        (-best_match.rank).alias("dice"), best_match.wording.alias("wording")
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE
) -> DataFrame:
    """Return one row per `doc_id` with its sorted `licenses` and its best match.

    The best match is given by `license`, `dice` and `wording`; see `match_licenses`. If nothing
    matches, as for a null or empty text, the list is empty and the other columns are null.
    """
    matches = match_licenses(docs, templates, min_dice)
    all_docs = matches.unionByName(
        docs.select(documents.doc_id()), allowMissingColumns=True
    )
    ranked = F.struct((-F.col("dice")).alias("rank"), "license", "dice", "wording")
    best_match = F.min(F.when(F.col("license").isNotNull(), ranked))
    return all_docs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        *(best_match[name].alias(name) for name in ("license", "dice", "wording")),
    )


def normal_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters or of digits.

    Drops stop words and `.0`, and normalizes the spelling "licence" to "license".
    """
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    normalized = F.replace(normalized, F.lit(".0"), F.lit(" "))
    words = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\p{N}+"), 0)
    return F.filter(words, lambda word: ~word.isin(*_STOP_WORDS))


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.array_distinct(bigrams)


def _size_band(size: Column | str) -> Column:
    """Bucket sizes on a log scale. Sizes within a factor of 1.5 get the same or adjacent bands."""
    return F.floor(F.log(size) / math.log(1.5))


def _build_template_bigrams(templates: DataFrame, size_ratio: float) -> DataFrame:
    """Return each `template` as bigrams, with the size bounds (`fewest`, `most`) for a match."""
    size = F.size("template")
    template_bigrams = (
        templates.withColumn("words", normal_words(documents.text()))
        .select("license", _bigrams(F.col("words")).alias("template"))
        .filter(F.col("license").isNotNull() & (size > 0))
        .withColumns(
            {
                "fewest": F.ceil(size * size_ratio - _TOLERANCE),
                "most": F.floor(size / size_ratio + _TOLERANCE),
            }
        )
    )
    return materialize_as_parquet(template_bigrams, "license-templates")


def _select_prefilter_bigrams(template_bigrams: DataFrame) -> list[str] | None:
    """Return the prefilter bigrams, or `None` if there are too many to filter efficiently.

    Every match contains at least one of them, regardless of how a template's bigrams are ordered.
    The longest are selected because they tend to be the rarest.
    """
    by_length = F.transform(
        "template", lambda bigram: F.struct(F.length(bigram), bigram.alias("pair"))
    )
    prefix_length = (F.size("template") - F.col("fewest") + 1).cast("int")
    prefix_bigrams = F.explode(
        F.slice(F.sort_array(by_length, asc=False).pair, 1, prefix_length)
    )
    rows = (
        template_bigrams.select(prefix_bigrams)
        .distinct()
        .limit(_MAX_TELLING_BIGRAMS + 1)
        .collect()
    )
    return sorted(row[0] for row in rows) if len(rows) <= _MAX_TELLING_BIGRAMS else None


def _extract_candidate_segments(
    docs: DataFrame, prefilter_bigrams: list[str] | None
) -> DataFrame:
    """Return the `wording` and `bigrams` of each segment that passes the prefilter."""

    def passes_prefilter(words: Column) -> Column:
        if prefilter_bigrams is None:
            return F.size(words) > 1
        first_words = sorted({bigram.split()[0] for bigram in prefilter_bigrams})

        def starts_prefilter_bigram(word: Column, index: Column) -> Column:
            bigram = F.concat_ws(" ", word, F.get(words, index + 1))
            return word.isin(first_words) & bigram.isin(prefilter_bigrams)

        return F.size(F.filter(words, starts_prefilter_bigram)) > 0

    text = F.col("text")
    splits = (F.split(text, pattern) for pattern in _SEGMENT_DELIMITERS)
    segments = F.transform(
        F.array_distinct(F.concat(F.array(text), *splits)), normal_words
    )
    candidates = F.filter(segments, passes_prefilter)
    words = F.col("words")
    return (
        docs.select(documents.doc_id(), documents.text())
        .filter(documents.let(normal_words(text), passes_prefilter))
        .select("doc_id", F.explode(candidates).alias("words"))
        .select("doc_id", F.concat_ws(" ", words), _bigrams(words))
        .toDF("doc_id", "wording", "bigrams")
    )
