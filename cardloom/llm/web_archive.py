"""A content-addressed web archive that stores deduplicated payloads separately from record headers.

An archive is a folder containing two Parquet tables and a manifest, which is written last:

- `payloads` has one row per distinct payload, bucketed and sorted by its SHA-256 `address`.
- `heads` has one row per WARC record, with its raw header bytes and payload address.

Joining the tables restores the records byte for byte. The join shuffles only `heads`, and every
payload is verified against its address on read.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.llm import warc
from cardloom.llm.skew import find_hot_keys, salted_join
from cardloom.workspace import materialize_as_parquet

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"

_MANIFEST = "archive.json"
# The empty payload is not stored.
_EMPTY_PAYLOAD_DIGEST = hashlib.sha256().digest()


def archive_records(records: DataFrame, folder: str) -> None:
    """Write each binary WARC `record` to a new archive, keeping duplicates and skipping nulls."""
    parts = warc.split_records(records)
    _write(parts.select("head", _content_address()), parts.select("payload"), folder)


def archive_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a WARC record for each row of `pages` (`page_id`, `url`, `html`) to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical
    payloads of at least `min_revisit_bytes`, the one with the highest id becomes a response record
    and the rest become revisit records. Rows tied for that id are all responses, duplicate rows
    produce duplicate records, and null ids sort lowest. Missing URLs default to `about:blank`.
    """
    bodies = pages.select(
        F.col("page_id").cast("bigint"),
        warc.target_uri(
            F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
        ).alias("uri"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    index = bodies.select(
        "page_id",
        "uri",
        _content_address(),
        F.sha1("payload").alias("sha1"),
        F.length("payload").alias("bytes"),
    )
    record_id = warc.record_id(F.col("page_id"), F.col("uri"), F.col("sha1"))
    index = materialize_as_parquet(
        index.withColumn("record_id", record_id), "page-index"
    )

    groups = index.groupBy("address").agg(
        F.max(F.struct("page_id", "record_id", "uri")).alias("original"),
        F.count("*").alias("rows"),
    )
    groups = materialize_as_parquet(groups.filter("rows > 1"), "equal-payloads")
    joined = salted_join(
        index,
        groups,
        "address",
        find_hot_keys(groups, "address"),
        F.col("record_id"),
        "left",
    )
    is_revisit = (
        (F.col("bytes") >= min_revisit_bytes)
        & F.col("original").isNotNull()
        & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    heads = joined.select(
        _build_page_header(is_revisit, warc.format_warc_date(fetched_at)).alias("head"),
        F.when(is_revisit, _EMPTY_PAYLOAD_DIGEST)
        .otherwise(F.col("address"))
        .alias("address"),
    )
    _write(heads, bodies.select("payload"), folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each `record` of an archive, as it was stored. A missing or altered payload is an error."""
    num_buckets = filesystem.read_json(spark, filesystem.join(folder, _MANIFEST))[
        "buckets"
    ]
    heads = spark.read.parquet(filesystem.join(folder, "heads"))
    with _temporary_table_name(spark) as table_name:
        location = (
            filesystem.join(folder, "payloads")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table_name} (address binary, payload binary) USING parquet"
            f" CLUSTERED BY (address) SORTED BY (address) INTO {int(num_buckets)} BUCKETS"
            f" LOCATION '{location}'"
        )
        payloads = spark.table(table_name)

    address = F.col("address")
    payload = F.col("payload")
    with_payload = heads.filter(address != _EMPTY_PAYLOAD_DIGEST)
    ref_counts = materialize_as_parquet(
        with_payload.groupBy("address").agg(F.count("*").alias("rows")), "payload-uses"
    )
    hot_keys = find_hot_keys(ref_counts, "address")
    # Salt hot keys to avoid skew: all heads that share a payload would otherwise land in one bucket.
    is_hot = address.isin([row.address for row in hot_keys.collect()])
    unsalted = (
        with_payload.filter(~is_hot)
        .hint("shuffle_hash")
        .join(payloads, "address", "left")
    )
    salted = salted_join(
        with_payload.filter(is_hot),
        payloads.filter(is_hot),
        "address",
        hot_keys,
        F.col("head"),
        "left",
    )
    error_msg = F.concat(F.lit("missing or altered payload "), F.lower(F.hex(address)))
    verified = F.when(_content_address() == address, payload).otherwise(
        F.raise_error(error_msg)
    )
    non_empty = unsalted.unionByName(salted).select("head", verified.alias("payload"))
    empty = heads.filter(address == _EMPTY_PAYLOAD_DIGEST).select(
        "head", F.lit(b"").alias("payload")
    )
    return non_empty.union(empty).select(
        warc.assemble_record(F.col("head"), payload).alias("record")
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from binary WARC `record`s, resolving each revisit to its response.

    Returns `page_id`, `url`, `record_type`, the `payload_bytes` and SHA-1 `payload_digest` computed
    from the response payload and, for revisits, the original page id in `refers_to`. The last three
    are null for a revisit whose response is missing from `records`.
    """
    head = F.col("head")
    entries = warc.split_records(records).select(
        warc.field(head, PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        warc.field(head, "WARC-Target-URI").alias("url"),
        warc.field(head, "WARC-Type").alias("record_type"),
        warc.field(head, "WARC-Record-ID").alias("record_id"),
        warc.field(head, "WARC-Refers-To").alias("original"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    entries = materialize_as_parquet(entries, "archive-entries")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = entries.filter("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = entries.filter("record_type = 'revisit'").drop(*payload_cols)
    ref_counts = materialize_as_parquet(
        revisits.groupBy("original").agg(F.count("*").alias("rows")), "revisit-counts"
    )
    resolved = salted_join(
        revisits,
        originals.dropDuplicates(["original"]),
        "original",
        find_hot_keys(ref_counts, "original"),
        F.col("record_id"),
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _content_address() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("address")


def _build_page_header(is_revisit: Column, date: str) -> Column:
    size = F.col("bytes")
    http_header = warc.header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(warc.header("WARC/1.1", fields), http_header).cast("binary")


def _write(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    spark = heads.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; an archive needs a new folder")
    # Guard against hash collisions: payloads with the same address must also match on a second hash.
    checksum = F.xxhash64("payload")
    verified_payload = F.when(
        F.min(checksum) == F.max(checksum), F.first("payload")
    ).otherwise(F.raise_error("different payloads have the same SHA-256 digest"))
    deduplicated = (
        payloads.filter(F.length("payload") > 0)
        .groupBy(_content_address())
        .agg(verified_payload.alias("payload"))
    )
    # With one bucket per shuffle partition, the groupBy has already partitioned the rows by bucket.
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _temporary_table_name(spark) as table_name:
        deduplicated.write.bucketBy(num_buckets, "address").sortBy(
            "address"
        ).saveAsTable(
            table_name,
            "parquet",
            path=filesystem.join(folder, "payloads"),
            compression="zstd",
        )
    heads.write.parquet(filesystem.join(folder, "heads"), compression="zstd")
    filesystem.write_json(
        spark, filesystem.join(folder, _MANIFEST), {"buckets": num_buckets}
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
