"""Heuristic quality rules: a table of thresholds, compiled into one projection.

All rules use built-in, row-level expressions, with no shuffle or UDF. The cost is only slightly
superlinear in text length.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm import documents
from cardloom.llm.documents import let

REPEAT_WORDS = 5
SYMBOL = r"[#*$%&|<>]"

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Bounds on a count from `text_counts`, or on its ratio to the count named by `per`.

    Bounds are inclusive. The rule also passes if the denominator is zero, or if the text has fewer
    than `min_words` words and is too short for the ratio to be meaningful.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    min_words: int = 0

    def is_broken(self) -> Column:
        """Return whether a row's counts violate this rule."""
        value = F.try_divide(self.count, self.per) if self.per else F.col(self.count)
        out_of_bounds = (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))
        return F.coalesce(out_of_bounds, F.lit(False)) & (
            F.col("n_words") >= self.min_words
        )


BASE_RULES = (
    QualityRule("length", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.2),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.2),
    QualityRule(
        "words_with_letters", "n_letter_words", "n_words", at_least=0.6, min_words=25
    ),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02, min_words=50),
    QualityRule("stutter", "n_echo_words", "n_words", at_most=0.35),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("line_length", "n_words", "n_lines", at_least=2, min_words=50),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, min_words=50),
    QualityRule(
        "cut_off_lines", "n_cut_off_lines", "n_lines", at_most=0.5, min_words=50
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `text_counts` fields, the `broken_rules` array and the `kept` flag to each row.

    Rows are evaluated independently, so duplicates and null ids have no effect. All counts are 0
    for a null or empty text. Pass `stop_words` for languages other than the four default ones.
    """
    # Use a generator so the counts are evaluated once, even when a later filter references them.
    with_counts = documents.packed(
        docs, F.inline(F.array(text_counts(documents.text(), stop_words)))
    )
    rule_names = (F.when(rule.is_broken(), rule.name) for rule in rules)
    violations = F.array_compact(F.array(*rule_names).cast("array<string>"))
    counts = {name: F.col(name) for name in with_counts.columns if name != "row"}
    return documents.unpacked(
        with_counts, **counts, broken_rules=violations, kept=F.size(violations) == 0
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, unchanged."""
    evaluated = apply_rules(documents.packed(docs, F.col("text")), rules, stop_words)
    return documents.unpacked(evaluated.filter("kept"))


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    - `n_words` and `word_chars`: words, and their total length in code points
    - `n_symbols` and `n_capitals`: characters matching `SYMBOL`, and uppercase letters
    - `n_repeat_words`: words covered by any repeated n-gram of `REPEAT_WORDS` words
    - `n_letter_words` and `n_stop_words`: words containing a letter, and stop words
    - `n_echo_words`: words identical to the previous word
    - `n_lines`: non-blank lines; of these, `n_dup_lines` duplicate an earlier line,
      `n_bullet_lines` start with a bullet, and `n_cut_off_lines` end with an ellipsis
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": F.regexp_count(text, F.lit(r"\p{L}\S*")),
            "n_stop_words": _count_matching(
                words, lambda word: word.isin(_expand_case_variants(stop_words))
            ),
            "n_echo_words": _count_matching(
                words, lambda word, index: word == F.get(words, index - 1)
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
            ),
            "n_cut_off_lines": _count_matching(
                lines,
                lambda line: F.rtrim(line).endswith("...")
                | F.rtrim(line).endswith("…"),
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(documents.WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )


def _count_matching(items: Column, condition: Callable[..., Column]) -> Column:
    return F.size(F.filter(items, condition))


def _expand_case_variants(words: Collection[str]) -> list[str]:
    """List common case variants, which is cheaper than lowercasing every word in the corpus."""
    return sorted(
        {form for word in words for form in (word, word.capitalize(), word.upper())}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. The sort is skipped if all n-gram hashes are distinct.
    """
    num_ngrams = F.size(words) - REPEAT_WORDS + 1
    positions = F.sequence(F.lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        # `slice` would copy the whole word array at every position.
        return [F.get(words, start + offset) for offset in range(REPEAT_WORDS)]

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("place")
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = F.get(sorted_entries, index - 1)
            after = F.get(sorted_entries, index + 1)
            return (entry.phrase == before.phrase) | (entry.phrase == after.phrase)

        return F.sort_array(F.filter(sorted_entries, is_duplicate).place)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(positions, lambda start: F.xxhash64(*get_ngram(start)))
    entries = F.transform(positions, build_entry)
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
        )
    )
