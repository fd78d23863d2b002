"""End-to-end tests for the built-in text jobs and the corpus pipeline."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardloom.llm import queries
from cardloom.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.plain import find_pattern_spans, reference_counts, plain_fingerprint
from tests.sql_comparison import assert_matches_sql, assert_same_rows
from tests.support import collect_by_key, rows_of, table, list_work_folders

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def text_dir(data_root, tmp_path_factory):
    """Return a directory with the smallest text tables plus edge-case texts and duplicate pages."""
    output_dir = tmp_path_factory.mktemp("texts")
    edge_cases = [*EDGE_CASE_TEXTS[:-1], generate_text("long", 3000)] * 2
    extra_rows_by_table = {
        "documents": [
            {"doc_id": 9000 + n, "text": text} for n, text in enumerate(edge_cases)
        ],
        "pages": [
            {"page_id": 9000 + n, "html": text} for n, text in enumerate(edge_cases)
        ],
        "benchmark": [{"item_id": 9000, "text": "Two words!"}, {"item_id": 9001}],
    }
    for name, rows in extra_rows_by_table.items():
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(rows, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_texts_by_id(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.passage_deduplication,
        queries.archived_pages,
    ],
)
def test_job_matches_equivalent_sql(spark, text_dir, query):
    assert_matches_sql(
        query(spark, text_dir), queries.load_equivalent_sql(query.__name__), text_dir
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.passage_deduplication]
)
def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, text_dir, query
):
    result_df = query(spark, text_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)


def test_fingerprints_are_unsigned_hex(spark, text_dir):
    actual = collect_by_key(queries.near_duplicate_groups(spark, text_dir), "doc_id")
    assert {doc_id: row.fingerprint for doc_id, row in actual.items()} == {
        doc_id: f"{plain_fingerprint(text):016x}"
        for doc_id, text in read_texts_by_id(text_dir).items()
    }


def test_mix_size_approximates_corpus_size(spark, text_dir):
    mixed = queries.source_mix(spark, text_dir).collect()
    total_words = sum(
        len(split_words(text)) for text in read_texts_by_id(text_dir).values()
    )
    assert sum({row.source: row.target for row in mixed}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in mixed) == pytest.approx(total_words, rel=0.05)


def test_rejects_documents_failing_base_rules(spark, text_dir):
    results = collect_by_key(queries.quality_rule_verdicts(spark, text_dir), "doc_id")
    for doc_id, text in read_texts_by_id(text_dir).items():
        num_words, *_, num_repeated_words = counts = reference_counts(text)
        failed = num_words < 10 or 100 * num_repeated_words > 20 * num_words
        assert results[doc_id][1:7] == (*counts, failed)
        assert not (failed and results[doc_id].kept)


def test_secret_digests_match_reference(spark, medium_dir):
    findings = collect_by_key(queries.secret_findings(spark, medium_dir), "doc_id")
    for doc_id, text in read_texts_by_id(medium_dir).items():
        matches = find_pattern_spans(text, whole_matches=True)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        row = findings[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert row.spans == ",".join(spans)


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are made up for the test.
    cases = {
        f'é😀 Token = "{"ab" * 12}"': (1, 0, 1, "assign:3:36,hex:12:36"),
        f"pwd secret=short API_KEY:AKIA{'A' * 16}": (
            1,
            1,
            0,
            "assign:17:45,access:25:45",
        ),
        None: (0, 0, 0, ""),
    }
    docs = table(spark, "doc_id bigint, text string", *enumerate(cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(queries.secret_findings(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_detects_all_declared_licenses(spark, medium_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "All rights reserved": "LicenseRef-Proprietary",
        "MIT License": "MIT",
    }
    licenses_df = queries.document_licenses(spark, medium_dir).select(
        "doc_id", "licenses"
    )
    assert dict(rows_of(licenses_df)) == {
        doc_id: ",".join(
            name for phrase, name in license_by_phrase.items() if phrase in text
        )
        for doc_id, text in read_texts_by_id(medium_dir).items()
    }


@pytest.mark.parametrize(
    "query, label, recalls",
    [
        # Labels are noisy: some toxic texts contain no offensive word, and some non-toxic ones do.
        (queries.toxicity_scores, "toxic", {0: 0.99, 1: 0.85}),
        (queries.quality_scores, "quality", {0: 0.95, 1: 0.95}),
    ],
)
def test_per_class_recall_on_held_out_labels(
    spark, data_root, tmp_path, query, label, recalls
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    # Flip the held-out labels to detect leakage: a job that trained on them would score poorly.
    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])} for row in true_labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    scored = collect_by_key(query(spark, str(tmp_path)), "doc_id")
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scored.items())
    for class_id, min_recall in recalls.items():
        doc_ids = [
            row["doc_id"]
            for row in true_labels
            if row[label] == class_id and is_held_out(row["doc_id"])
        ]
        assert sum(
            scored[doc_id].predicted == class_id for doc_id in doc_ids
        ) >= min_recall * len(doc_ids)


def test_cli_writes_output_and_cleans_up_intermediate_data(spark, text_dir, tmp_path):
    dirs_before = list_work_folders(spark)
    output_path = str(tmp_path / "groups")
    main(["near-duplicate-groups", "--data", text_dir, "--out", output_path])
    assert (
        collect_by_key(spark.read.parquet(output_path), "doc_id").keys()
        == read_texts_by_id(text_dir).keys()
    )
    assert list_work_folders(spark) == dirs_before


def test_pipeline_stages_filter_deduplicate_and_redact(spark, text_dir):
    passage = pq.read_table(f"{text_dir}/benchmark.parquet")["text"][0].as_py()
    clean_texts = {n: generate_text(n, 200) for n in range(12)} | {
        12: generate_text("long", 30_000)
    }
    texts = clean_texts | {
        20: None,
        21: "spam " * 99,
        22: clean_texts[0].replace("ba", "BA"),
        23: f"{generate_text(23, 200)} {passage}",
        # The password is made up.
        24: f"{generate_text(24, 200)} password: hunter2hunter2",
    }
    rows = [(n, text, None, ["a", "b", None][n % 3], None) for n, text in texts.items()]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, *rows, rows[1]))
    columns, remaining_ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, text_dir).checkpoint()
        assert docs.columns == columns
        remaining_ids.append(
            [
                doc_id
                for (doc_id,) in rows_of(docs.select("doc_id"))
                if doc_id not in clean_texts
            ]
        )
    assert remaining_ids == [[22, 23, 24], [23, 24], [24], [24]]
    expected = clean_texts | {24: f"{generate_text(24, 200)} password: [REDACTED]"}
    assert rows_of(docs.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_pipeline_upsamples_and_drops_documents(spark, text_dir):
    dirs_before = list_work_folders(spark)
    mix = collect_by_key(corpus_pipeline.run(spark, text_dir), "doc_id", "copy")
    (remaining_dir,) = list_work_folders(spark) - dirs_before
    assert remaining_dir.name.startswith("source_mix")
    assert {copy for _, copy in mix} == {1, 2, 3}
    assert {doc_id for doc_id, _ in mix} < read_texts_by_id(text_dir).keys()


def test_every_stage_handles_empty_input(spark, text_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, DOCUMENTS_SCHEMA), text_dir).count() == 0
