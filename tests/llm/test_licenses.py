"""Tests for license detection, including candidate pruning against a brute-force comparison."""

import random
import re
import textwrap

import pytest

from cardloom.llm import licenses
from cardloom.llm.license_templates import LICENSE_TEXTS, build_default_templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_query_plan, rows_of, table

NOTICES = {
    "Released under the MIT License.": "MIT",
    "LICENCED UNDER THE APACHE LICENCE, V2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This book is licensed under the GNU Lesser General Public License v2.1": None,
    "It is licensed under the terms of the GNU General Public License v2": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Copyright 2020 Example. All rights reserved.": "LicenseRef-Proprietary",
    "She was released under the terms of her parole.": None,
    "The MIT campus has a license to sell beer.": None,
}


def test_detects_notices_and_headers_embedded_in_text(spark):
    headers = {
        "\n"
        + textwrap.indent(textwrap.fill(" ".join(text.split())), "# ")
        + "\n#": license_id
        for license_id, text in LICENSE_TEXTS
    }
    cases = NOTICES | headers
    texts = [
        f"{generate_text(n, 200)}\n{case}\n{generate_text(-n, 50)}"
        for n, case in enumerate(cases)
    ]
    docs = with_conflicting_columns(
        make_corpus_from_texts(spark, [*texts, *EDGE_CASE_TEXTS])
    )
    result_df = licenses.scan_licenses(docs, build_default_templates(spark))
    assert "Python" not in get_query_plan(result_df)
    actual = collect_by_key(result_df, "doc_id")
    expected = [*cases.values(), *[None] * len(EDGE_CASE_TEXTS)]
    assert [actual[n].license for n in range(len(actual))] == expected
    assert [actual[n].licenses for n in range(len(actual))] == [
        [x] if x else [] for x in expected
    ]


def test_detects_multi_paragraph_license_in_comment(spark):
    license_text = dict(LICENSE_TEXTS)["BSD-2-Clause"]
    header = re.sub(r"\s+(?=\d\. |This software)", "\n\n", license_text)
    comments = [
        *(
            textwrap.indent(header, prefix, lambda _: True)
            for prefix in ("# ", "  // ", "-- ")
        ),
        *(wrapper.format(header) for wrapper in ("/*{}*/", "<!--{}-->", '"""{}"""')),
    ]
    texts = [
        f"{generate_text(1, 100)}\n{comment}\n{generate_text(2, 300)}"
        for comment in comments
    ]
    matches_df = licenses.match_licenses(
        make_corpus_from_texts(spark, texts), build_default_templates(spark)
    )
    assert rows_of(matches_df.select("doc_id", "license", "dice")) == [
        (n, "BSD-2-Clause", 1.0) for n in range(len(texts))
    ]


@pytest.mark.parametrize("min_dice, most_telling", [(0.5, 0), (0.8, 1000)])
def test_pruning_preserves_all_matches(
    spark, as_if_large, monkeypatch, min_dice, most_telling
):
    monkeypatch.setattr(licenses, "_MAX_TELLING_BIGRAMS", most_telling)
    rng = random.Random(5)
    vocabulary = ["x", "yy", "zzz", "wwww", "q"]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(2, 25))) for _ in range(330)
    ]
    templates = [(f"L{n:02}", text) for n, text in enumerate(texts[300:])]

    def dice(*pair):
        left, right = (set(zip(text.split(), text.split()[1:])) for text in pair)
        return 2 * len(left & right) / (len(left) + len(right))

    best_matches = [
        min((-dice(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = [
        (n, name, -neg_dice)
        for n, (neg_dice, name) in enumerate(best_matches)
        if -neg_dice >= min_dice
    ]
    templates_df = table(
        spark, "license string, text string", *templates, ("void", None), (None, "x yy")
    )
    matches_df = licenses.match_licenses(
        make_corpus_from_texts(spark, texts), templates_df, min_dice
    )
    assert rows_of(matches_df.select("doc_id", "license", "dice")) == expected


def test_aggregates_licenses_by_doc_id(spark):
    rows = [(None, "License: MIT"), (None, "License: ISC"), (1, "plain"), (1, "plain")]
    result_df = licenses.scan_licenses(
        make_corpus(spark, *rows), build_default_templates(spark)
    )
    assert rows_of(result_df.select("doc_id", "licenses", "license")) == [
        (1, [], None),
        (None, ["ISC", "MIT"], "ISC"),
    ]


def test_handles_empty_input(spark):
    templates_df = build_default_templates(spark)
    assert licenses.scan_licenses(make_corpus(spark), templates_df).count() == 0
    assert (
        licenses.match_licenses(
            make_corpus_from_texts(spark, NOTICES), templates_df.limit(0)
        ).count()
        == 0
    )
