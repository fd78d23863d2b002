"""Tests for byte-exact round trips through the archive and WARC files. All records are synthetic."""

import gzip
import hashlib
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardloom.llm import warc, web_archive
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_query_plan, rows_of, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
FETCHED_AT = datetime(2020, 2, 3, 4, 5, 6)
HTTP_CONTENT_TYPE_HEADER = b"content-type:  application/http; msgtype=response\r\n"
BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"


def make_warc_record(fields, block):
    return b"WARC/1.0\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


RECORDS = [
    make_warc_record(b"WARC-Type: warcinfo\r\n", b"software: test\r\n"),
    make_warc_record(b"WARC-Type: resource\r\nX-Odd: \xff\xfe\r\n", BODY),
    make_warc_record(b"WARC-Type: metadata\r\n", b""),
    make_warc_record(
        b"WARC-Type: request\r\n" + HTTP_CONTENT_TYPE_HEADER, b"GET / HTTP/1.1\r\n"
    ),
    make_warc_record(b"WARC-Type: revisit\r\n" + HTTP_CONTENT_TYPE_HEADER, b""),
    *[
        make_warc_record(
            b"WARC-Type: response\r\n" + HTTP_CONTENT_TYPE_HEADER,
            b"HTTP/1.1 200 OK\r\n\r\n" + BODY,
        )
    ]
    * 2,
    *(
        make_warc_record(
            HTTP_CONTENT_TYPE_HEADER, b"HTTP/1.1 404 No\r\nAge: %d\r\n\r\ngone" % n
        )
        for n in range(900)
    ),
]


def read_payloads(archive_dir):
    return sorted(pq.read_table(archive_dir / "payloads")["payload"].to_pylist())


def test_archive_round_trips_records_and_deduplicates_payloads(
    spark, tmp_path, as_if_large
):
    archive_dir = tmp_path / "it's an archive"
    web_archive.archive_records(
        table(spark, "record binary", *zip([*RECORDS, None])), str(archive_dir)
    )
    restored_df = web_archive.read_records(spark, str(archive_dir))
    assert "Bucketed: true" in get_query_plan(restored_df)
    assert rows_of(restored_df) == sorted(zip(RECORDS))
    assert read_payloads(archive_dir) == [BODY, b"gone", b"software: test\r\n"]
    assert spark.catalog.listTables() == []
    with pytest.raises(FileExistsError):
        web_archive.archive_records(restored_df, str(archive_dir))


def test_warc_files_round_trip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(RECORDS[:4]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS[4:]))
    )
    records_df = warc.read_warc_files(spark, str(tmp_path / "in"))
    assert rows_of(records_df) == sorted(zip(RECORDS))

    warc.write_warc_files(
        records_df.coalesce(1).sortWithinPartitions("record"), str(tmp_path / "out")
    )
    (output_file,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(sorted(RECORDS))


def test_corrupt_data_raises_error(spark, tmp_path):
    # The file and the payload are corrupted on purpose.
    (tmp_path / "cut.warc").write_bytes(RECORDS[1][:-9])
    with pytest.raises(Exception, match="not as long as it says"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
    with pytest.raises(Exception, match="not a whole WARC record"):
        warc.split_records(table(spark, "record binary", [b"<html>"])).collect()

    archive_dir = tmp_path / "archive"
    web_archive.archive_records(
        table(spark, "record binary", [RECORDS[1]]), str(archive_dir)
    )
    (path,) = (archive_dir / "payloads").glob("*.parquet")
    pq.write_table(
        pq.read_table(path).set_column(1, "payload", pa.array([b"other"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or altered payload"):
        web_archive.read_records(spark, str(archive_dir)).collect()


def test_last_duplicate_of_large_page_is_the_response_record(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\n" * 400_000
    cases = [
        (1, "http://a.test/x y\r\nWARC-Type: revisit", large_html, 9),
        (1, None, large_html, 9),
        (2, "", small_html, None),
        (3, "http://a.test/ü", small_html, None),
        (4, "http://a.test/", None, None),
        (5, "http://a.test/", "", None),
        (6, "http://a.test/", huge_html, None),
        (9, "http://b.test/", large_html, None),
        (9, "http://b.test/", large_html, None),
        (None, "http://c.test/", large_html, 9),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, *(case[:3] for case in cases))
    )
    web_archive.archive_pages(pages_df, str(tmp_path / "pages"), FETCHED_AT)
    records_df = web_archive.read_records(spark, str(tmp_path / "pages"))

    listing_df = web_archive.list_pages(records_df)
    assert rows_of(listing_df.drop("url")) == [
        (
            page_id,
            len(body),
            hashlib.sha1(body).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in cases
        for body in [(html or "").encode()]
    ]
    assert ("http://a.test/x%20y%0D%0AWARC-Type:%20revisit",) in rows_of(
        listing_df.select("url")
    )
    assert len(read_payloads(tmp_path / "pages")) == 3
    for (record,) in records_df.collect():
        header, _, rest = record.partition(b"\r\n\r\n")
        assert len(rest) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
        assert b"\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n" in header
        assert re.search(rb"Record-ID: <urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", header)


def test_handles_empty_input(spark, tmp_path):
    web_archive.archive_pages(
        table(spark, PAGES_SCHEMA), str(tmp_path / "none"), FETCHED_AT
    )
    records_df = web_archive.read_records(spark, str(tmp_path / "none"))
    assert web_archive.list_pages(records_df).count() == 0
