"""A five-stage pipeline, built on `cardloom.llm`, that turns raw documents into a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of the input tables, and
processes the full output of the previous stage. Results pass between stages as Parquet tables in
the shared folder, so losing an executor only reruns tasks of the current stage. Once a stage's
output is written, its intermediate tables and the previous stage's output are deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.llm import decontamination, mixing, quality_rules, secret_scan, simhash
from cardloom.llm.queries import SOURCE_WEIGHTS
from cardloom.sources.tables import InputFolder
from cardloom.workspace import new_work_folder, scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, InputFolder(spark, sf_dir).parquet("benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`, keeping all rows."""
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.learn_identifiers(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; `copy` numbers repeated rows."""
    mixed_df = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(mixed_df).drop(
        "source_size", "target", "rate", "taken"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in `sf_dir`, and return the training mix."""
    docs = InputFolder(spark, sf_dir).parquet("documents")
    previous_path = None
    for name, stage in STAGES:
        output_path = new_work_folder(spark, name)
        with scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path, compression="zstd")
        if previous_path:
            filesystem.remove_owned_folder(spark, previous_path)
        docs = spark.read.parquet(output_path)
        previous_path = output_path
    return docs
