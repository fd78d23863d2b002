"""Small synthetic corpora for testing the text operators."""

import random
import re

from cardloom.llm.quality_rules import STOP_WORDS
from tests.support import table

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé xö zy".split()
FUNCTION_WORDS = sorted(STOP_WORDS)

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key size score label spans hits words fingerprint bucket anchor owner start end offset"
    " text_hash n_words kept license dice rows _salt _salts"
).split()


def generate_text(seed, num_words):
    """Generate synthetic sentences totalling `num_words` words, deterministic for each seed."""
    rng = random.Random(seed)

    def generate_word(i):
        random_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if i % 4 == 1 else random_word
        return word + (".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " ")

    return "".join(map(generate_word, range(num_words))).rstrip()


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Word",
    "two WORDS",
    "ÄÖÜ İ ß 😀 no\xa0break space\x1cand\x85others \x00 nul",
    "again " * 300,
    "x" * 100_000,
    generate_text("long", 30_000),
]


def make_corpus(spark, *rows):
    """Create a documents DataFrame from `(doc_id, text)` rows."""
    return table(spark, "doc_id bigint, text string", *rows)


def make_corpus_from_texts(spark, texts):
    """Create a documents DataFrame using each text's index as its `doc_id`."""
    return make_corpus(spark, *enumerate(texts))


def with_conflicting_columns(docs):
    """Add columns with conflicting or dotted names that every operator must tolerate."""
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"])
    )
