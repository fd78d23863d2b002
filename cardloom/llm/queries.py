"""Text operators exposed as `(spark, data_dir) -> DataFrame` jobs with default settings.

`data_dir` contains the Parquet tables `documents`, `benchmark`, `labels` and `pages`. Jobs that can
be expressed in plain SQL have an equivalent DuckDB query in `sql/`, and the tests compare the two
results.
"""

from collections.abc import Callable
from datetime import datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm import (
    decontamination,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    toxicity,
    web_archive,
)
from cardloom.llm.learning import is_held_out
from cardloom.llm.license_templates import build_default_templates
from cardloom.sources.tables import InputFolder
from cardloom.workspace import new_work_folder

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Placeholder, since the `pages` table has no fetch timestamp.
UNKNOWN_DATE = datetime(1970, 1, 1)


def load_equivalent_sql(name: str) -> str:
    """Load the query in `sql/<name>.sql`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and summarize the matched benchmark items."""
    read_table = InputFolder(spark, data_dir).parquet
    report = decontamination.find_contamination(
        read_table("documents"), read_table("benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are taken from each document when mixing by `SOURCE_WEIGHTS`."""
    docs = _read_documents(spark, data_dir)
    mixed = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, then return each document's toxicity and offending sentences."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    sentences = _format_items(
        F.col("offending"), lambda sentence: [sentence.start, sentence.end]
    )
    return toxicity.score_toxicity(docs, model, TOXICITY_THRESHOLD).select(
        *_prediction_columns(TOXICITY_THRESHOLD),
        "n_sentences",
        sentences.alias("offending_sentences"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the wording that best matches a template."""
    matches = licenses.scan_licenses(
        _read_documents(spark, data_dir), build_default_templates(spark)
    )
    return matches.select(
        "doc_id",
        "license",
        "dice",
        "wording",
        _array_size(F.col("licenses")).alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a hash of the result."""
    deduplicated = repeated_passages.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the quality rules it fails."""
    results = quality_rules.apply_rules(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split, then score every document."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return quality_classifier.score_quality(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD),
        _array_size(F.col("attention")).alias("n_passages"),
        F.array_position("attention", F.array_max("attention")).alias("key_passage"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the fixed-pattern matches."""
    docs = _read_documents(spark, data_dir)
    findings = secret_scan.find_secrets(
        docs, secret_scan.learn_identifiers(docs), whole_matches=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return _format_items(spans, lambda span: [span.kind, span.start, span.end])

    return findings.select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then read the records back and list their pages."""
    folder = new_work_folder(spark, "web-archive")
    web_archive.archive_pages(
        InputFolder(spark, data_dir).parquet("pages"), folder, UNKNOWN_DATE
    )
    return web_archive.list_pages(web_archive.read_records(spark, folder)).drop("url")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).parquet("documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = InputFolder(spark, data_dir).parquet("labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(threshold: float) -> list[Column]:
    score = F.col("score")
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), score, predicted]


def _array_size(items: Column) -> Column:
    return F.size(items).cast("bigint")


def _format_items(
    items: Column, get_fields: Callable[[Column], list[Column]]
) -> Column:
    """Format an array as comma-separated items with colon-separated fields."""
    return F.array_join(
        F.transform(items, lambda item: F.concat_ws(":", *get_fields(item))), ","
    )
