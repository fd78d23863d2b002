"""Tests for secret detection: pattern matching against a reference, and novelty of keys and identifiers.

Every key and password in this file is made up for the test.
"""

import random
import string

from cardloom.llm import secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import find_pattern_spans
from tests.support import rows_of

CODE_TEMPLATE = "def connect(self):\n    options = load(self.{name})\n    {line}\n    return options\n"


def make_fake_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def collect_secret_spans(spark, texts, *options):
    secrets_df = secret_scan.find_secrets(
        with_conflicting_columns(make_corpus_from_texts(spark, texts)), *options
    )
    return [list(map(tuple, spans)) for _, spans in rows_of(secrets_df)]


def test_pattern_spans_match_reference_implementation(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "abc", "x.y-z"]
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(fragments, k=200)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    actual = [
        [span for span in spans if span[0] != "novel"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == [find_pattern_spans(text or "") for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(
        secret_scan.PATTERN_KINDS
    )


def test_random_strings_are_reported_only_in_a_sensitive_context(spark):
    lines = [
        "Authorization: Bearer {}",
        'signingKey = "{}"',
        "db://app:{}@host",
        "my secret is {}",
    ]
    keys = [make_fake_key(n, 20 + n % 40) for n in range(200)]
    texts = [
        f"é {generate_text(n, n)}\n"
        + CODE_TEMPLATE.format(name="path", line=lines[n % 4].format(key))
        for n, key in enumerate(keys)
    ]
    expected = [
        [("novel", t.index(key), t.index(key) + len(key))]
        for t, key in zip(texts, keys)
    ]
    benign_texts = [
        f"request {keys[0]}",
        f"the key\n{keys[1]}",
        f"by the author {keys[2]}",
    ]
    assert collect_secret_spans(spark, texts + benign_texts) == [*expected, [], [], []]


def test_known_secret_formats_are_reported_as_full_spans(spark):
    lines = [make_fake_key(n, 64) for n in range(5)] + ["A" * 64, "Qx7="]
    begin, end = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    cases = {
        f"é\n{begin}\n@\n{end}": "\n".join(lines),
        f"{begin}\r\nProc-Type: 4,ENCRYPTED\r\n\r\n  @\r\n{end}": "\r\n  ".join(lines),
        rf'"pem": "{begin}\n@\n{end}\n"': r"\n".join(lines),
        f"{begin}\n@\nand here it was cut off": "\n".join(lines[:2]),
        'connect(password = "@")': "x8#Kq!2z$Lm9(Wp4^rT7",
        "DB_PASSWORD=@\r\nDB_PORT=1": "u%3Vb&Zr8!pQ*5mJx#2c",
        "service:\n  api_key: >-\n    @\n  port: 1": make_fake_key(6),
        "push with @ today": f"ghp_{make_fake_key(7, 36)}",
    }
    texts = [template.replace("@", secret) for template, secret in cases.items()]
    assert collect_secret_spans(spark, texts) == [
        [("novel", template.index("@"), template.index("@") + len(secret))]
        for template, secret in cases.items()
    ]


def test_secret_like_format_alone_is_not_reported(spark):
    body = "\n".join(make_fake_key(n, 64) for n in range(3))
    texts = [
        f"-----BEGIN CERTIFICATE-----\n{body}\n-----END CERTIFICATE-----",
        f"-----BEGIN PRIVATE KEY-----\n{'x' * 64}\n-----END PRIVATE KEY-----",
        "-----BEGIN PRIVATE KEY-----\n" + "a: b: " * 20_000,
        'pwd = "$POSTGRES_PASSWORD"',
        'pwd = "<your-password-here>"',
        "pwd: /run/secrets/db.password",
        "api_key:\n  default_session_timeout",
        "ghp_" + "x" * 36,
    ]
    assert collect_secret_spans(spark, texts) == [[]] * len(texts)


def test_identifiers_known_from_dictionary_or_context_are_not_reported(spark):
    names = [
        "default_session_timeout",
        "ApplicationConfigurationProvider",
        "YOUR_PRIVATE_VALUE_HERE",
        "xxxxxxxxxxxxxxxxxxxxxxxx",
    ]
    texts = [CODE_TEMPLATE.format(name="path", line=f"key = {name}") for name in names]
    unusual_name = "zq_Vlx7_kjw_Ophm_93"
    texts += [
        CODE_TEMPLATE.format(name=context_name, line=f"key = {unusual_name}")
        for context_name in (unusual_name, "path")
    ]
    assert [len(spans) for spans in collect_secret_spans(spark, texts)] == [
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_learns_identifiers_but_not_secrets_from_corpus(spark):
    texts = [f"key{n} = qwyzjik_vuxblomp_zhafq;" for n in range(3)] + [
        "key = Jqzxvkwpf-7731;"
    ] * 5
    identifiers = secret_scan.learn_identifiers(
        make_corpus_from_texts(spark, [*texts, None])
    )
    assert identifiers == ["qwyzjik", "vuxblomp", "zhafq"]
    assert (
        collect_secret_spans(spark, texts[:1])
        != collect_secret_spans(spark, texts[:1], identifiers)
        == [[]]
    )


def test_redaction_changes_only_secrets(spark):
    text_with_secrets = f'é token = "{"ab12" * 8}" and Bearer {make_fake_key(1)}!'
    rows = [
        (1, text_with_secrets),
        (1, text_with_secrets),
        (2, ""),
        (3, None),
        (None, "plain"),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, *rows))
    redacted_df = secret_scan.redact_secrets(docs_df)
    redacted_text = 'é token = "[REDACTED]" and Bearer [REDACTED]!'
    assert redacted_df.columns == docs_df.columns
    assert rows_of(redacted_df.select("doc_id", "text")) == [
        (1, redacted_text),
        (1, redacted_text),
        *rows[2:],
    ]


def test_handles_empty_input(spark):
    assert secret_scan.learn_identifiers(make_corpus(spark)) == []
    assert secret_scan.redact_secrets(make_corpus(spark)).count() == 0
