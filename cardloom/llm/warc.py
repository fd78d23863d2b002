"""Column expressions and file I/O for WARC 1.1 records (ISO 28500).

A record consists of a head, a payload and two trailing CRLFs. The head is the WARC header, followed
by the HTTP header if the record contains an HTTP message.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 8 << 20


def record_id(*key_cols: Column) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = F.sha2(F.to_json(F.array(*(col.cast("string") for col in key_cols))), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in `url` so it is safe in a header line."""

    def escape_first_char(part: Column) -> Column:
        code = F.ascii(part)
        escaped = F.concat(F.format_string("%%%02X", code), F.substr(part, F.lit(2)))
        return F.when(
            (part != "") & ((code <= 0x20) | (code == 0x7F)), escaped
        ).otherwise(part)

    return F.array_join(
        F.transform(F.split(url, r"(?=[\x00-\x20\x7F])"), escape_first_char), ""
    )


def format_warc_date(timestamp: datetime) -> str:
    """Format a timestamp as a WARC date. Naive datetimes are treated as UTC."""
    utc_timestamp = (
        timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp
    )
    return f"{utc_timestamp:%Y-%m-%dT%H:%M:%SZ}"


def header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(BLANK_LINE))


def assemble_record(head: Column, payload: Column) -> Column:
    """Concatenate the head, payload and terminator into a binary record."""
    return F.concat(head, payload, F.lit(BLANK_LINE.encode()))


def split_records(records: DataFrame) -> DataFrame:
    """Split each binary `record` into `head` and `payload`; the exact inverse of `assemble_record`.

    Null records are skipped. A record missing its WARC header or trailing CRLFs raises an error.
    """
    record = F.col("record")
    warc_end = F.col("warc_end")
    head_end = F.col("head_end")
    terminator_len = len(BLANK_LINE)
    # ISO 8859-1 maps each byte to one character, so character offsets equal byte offsets.
    as_text = F.decode(record, "ISO-8859-1")
    block_end = F.length(record) - terminator_len
    is_complete = (
        F.startswith(record, F.lit(b"WARC/"))
        & F.endswith(record, F.lit(BLANK_LINE.encode()))
        & (warc_end <= block_end)
    )
    http_end = F.position(F.lit(BLANK_LINE), as_text, warc_end + 1) + terminator_len - 1
    is_http = field(F.substring(record, 1, warc_end), "Content-Type").ilike(
        "application/http%"
    )
    end = (
        F.when(~is_complete, F.raise_error("not a whole WARC record"))
        .when(is_http, F.least(http_end, block_end))
        .otherwise(warc_end)
    )
    return (
        records.filter(record.isNotNull())
        .select(
            record,
            (F.instr(as_text, BLANK_LINE) + terminator_len - 1).alias("warc_end"),
        )
        .select(record, end.alias("head_end"))
        .select(
            F.substring(record, 1, head_end).alias("head"),
            F.substring(record, head_end + 1, block_end - head_end).alias("payload"),
        )
    )


def field(head: Column, name: str) -> Column:
    """Extract the first value of WARC header field `name` (case-insensitive), or null if absent."""
    warc_header = F.substring_index(head.cast("string"), BLANK_LINE, 1)
    value = F.regexp_extract(warc_header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1)
    return F.nullif(value, F.lit(""))


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write the binary `record` column to a new folder, with one `.warc.gz` file per partition."""
    record = F.col("record")
    # The text writer copies bytes unchanged, and its line separator restores the record terminator.
    stripped = F.substring(record, 1, F.length(record) - len(BLANK_LINE)).cast("string")
    records.filter(record.isNotNull()).select(stripped).write.text(
        folder, "gzip", BLANK_LINE
    )
    spark = records.sparkSession
    for name in filesystem.list_names(spark, folder):
        warc_name = f"{name.removesuffix('.txt.gz')}.warc.gz"
        filesystem.move(
            spark, filesystem.join(folder, name), filesystem.join(folder, warc_name)
        )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a `record` column. Corrupt files raise an error.

    Each task holds one raw file in memory at a time and decompresses it record by record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_record_batches, "record binary")


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for record in _parse_records(path.as_py(), content.as_py()):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _parse_records(path: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    terminator = BLANK_LINE.encode()
    while head := stream.readline():
        while not head.endswith(terminator) and (line := stream.readline()):
            head += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", head)
        if not head.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path} has a record without a WARC header")
        body = stream.read(int(length_match[1]) + len(terminator))
        if len(body) != int(length_match[1]) + len(terminator) or not body.endswith(
            terminator
        ):
            raise ValueError(f"{path} has a record that is not as long as it says")
        yield head + body
