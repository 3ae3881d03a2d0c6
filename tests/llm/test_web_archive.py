import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pricewarden.llm.kernels.warc import split_records
from pricewarden.llm.queries import archived_pages
from pricewarden.llm.warc_records import (
    read_warc_files,
    get_warc_field,
    write_warc_files,
)
from pricewarden.llm.web_archive import (
    archive_pages,
    archive_records,
    find_digest_mismatches,
    read_archive,
)
from pricewarden.sources.tables import create_literal_df
from tests.support import collect_rows

DATE = "2025-01-01T00:00:00Z"
SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages; the second URL attempts a CRLF header injection.
PAGES = [
    (1, "http://example.org/", "<p>é🙂</p>"),
    (
        2,
        "http://example.org/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <x>\r\n",
    ),
    (7, None, "<p>é🙂</p>"),
    (7, None, "<p>é🙂</p>"),
    (None, "", "<p>é🙂</p>"),
    (-3, "http://example.org/none", None),
    (4, "http://example.org/empty", ""),
    (5, "http://example.org/long", "<p>long</p>" * 300_000),
]


def make_pages_df(spark, rows):
    conflicting_columns = dict.fromkeys(["size", "address", "payload"], lit(0))
    return create_literal_df(spark, rows, SCHEMA).withColumns(conflicting_columns)


def make_warc_record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def test_latest_page_per_payload_is_the_response_record(spark, tmp_path):
    pages = [*PAGES, *((100 + n, "http://example.org/hot", "hot") for n in range(700))]
    make_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            n for n, _, other_html in pages if n and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None)
            if page_id in (None, latest_id)
            else ("revisit", latest_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    actual = archived_pages(spark, tmp_path).drop("record_bytes").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_deduplicates_payloads_and_exports_valid_warc_files(spark, tmp_path):
    archive_pages(
        make_pages_df(spark, PAGES), tmp_path / "archive", DATE, least_bytes=1
    )
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 4
    records_df = read_archive(spark, tmp_path / "archive")
    write_warc_files(records_df, tmp_path / "files")
    warc_df = read_warc_files(spark, tmp_path / "files")
    round_tripped = [
        row["header"] + row["payload"] + b"\r\n\r\n" for row in collect_rows(warc_df)
    ]
    assert sorted(round_tripped) == sorted(
        row["record"] for row in collect_rows(records_df)
    )
    type_counts = Counter(
        row[0]
        for row in warc_df.select(get_warc_field("header", "warc-type")).collect()
    )
    assert type_counts == {"response": 7, "revisit": 1}
    assert find_digest_mismatches(warc_df).count() == 0


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    http = b"Content-Type: application/http\r\n"
    image = bytes(range(256)) * 9
    originals = [
        make_warc_record(
            b"WARC-Type: warcinfo\r\nX-Odd:\t\xff \r\n", b"software: none\r\n\r\nmore"
        ),
        make_warc_record(http, b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n" + image),
        make_warc_record(
            http + b"WARC-Payload-Digest: sha1:WRONG\r\n", b"HTTP/1.0 200\n\n" + image
        ),
        make_warc_record(http, b"HTTP/1.1 304"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    warc_df = read_warc_files(spark, tmp_path / "crawl.warc.gz")
    assert [row.position for row in find_digest_mismatches(warc_df).collect()] == [2]
    archive_records(warc_df.withColumn("deflated", lit("mine")), tmp_path / "archive")
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3
    restored_df = read_archive(spark, tmp_path / "archive").repartition(1)
    write_warc_files(
        restored_df.sortWithinPartitions("position"), tmp_path / "files", "none"
    )
    (part_file,) = tmp_path.glob("files/part-*")
    assert part_file.read_bytes() == b"".join(originals)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="cut off"):
        list(split_records(make_warc_record(b"", b"payload")[:-6]))


@pytest.mark.parametrize("left", [0, 1])
def test_read_fails_on_missing_or_corrupted_payload(spark, tmp_path, left):
    archive_pages(make_pages_df(spark, PAGES[:1]), tmp_path / "good", DATE)
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    payloads_df = spark.read.parquet(f"{tmp_path}/good/payloads")
    # The payload is corrupted on purpose.
    corrupted_df = payloads_df.withColumn("deflated", lit(zlib.compress(b"forged")))
    corrupted_df.limit(left).write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="missing or altered payload"):
        read_archive(spark, tmp_path / "bad").collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), tmp_path / "archive", DATE)
    assert read_archive(spark, tmp_path / "archive").collect() == []
