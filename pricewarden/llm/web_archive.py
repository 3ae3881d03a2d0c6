"""A content-addressed web archive, stored as a folder with two Parquet tables.

``payloads`` stores each distinct payload once, zlib-compressed and keyed by its SHA-256
``address``. ``headers`` stores each record's raw header bytes and payload address. Reads join the
tables to reconstruct the records and verify every payload against its address. ``headers`` is
written last, so its presence marks the archive as complete.
"""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha1,
    sha2,
    struct,
    unhex,
    upper,
    when,
)

from pricewarden.llm.columns import null_to_empty, document_udf
from pricewarden.llm.hot_keys import salted_join
from pricewarden.llm.kernels.warc import RECORD_END
from pricewarden.llm.tables import write_scratch_table, write_table
from pricewarden.llm.warc_records import base32_sha1, build_page_header, get_warc_field
from pricewarden.sources.tables import Folder

_DEFLATE_LEVEL = 4


def archive_records(records: DataFrame, folder: Folder) -> None:
    """Write ``(header, payload)`` rows, such as those from ``read_warc_files``, to a new archive.

    Null headers and payloads are stored as empty, and duplicate rows are kept. Other columns are
    stored with the headers, except those named ``address``, ``embedded`` or ``record``.
    """
    empty_bytes = lit(b"")
    filled_df = records.withColumns(
        {name: coalesce(name, empty_bytes) for name in ("header", "payload")}
    )
    _write_payloads(filled_df, folder)
    headers_df = filled_df.withColumns(
        {"address": _content_hash("payload"), "embedded": lit(True)}
    )
    write_table(headers_df.drop("payload", "record"), f"{folder}/headers")


def archive_pages(
    pages: DataFrame, folder: Folder, date: str, least_bytes: int = 0
) -> None:
    """Archive one record per ``(page_id, url, html)`` row, with the ISO ``date`` as capture time.

    The payload is the UTF-8 HTML, or empty if null. Among pages with identical payloads of at least
    ``least_bytes``, the highest id becomes a response record and the rest become revisits of it.
    A page with a null id is always a response. Duplicate rows each get a record, and other columns
    are ignored.
    """
    content_df = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    _write_payloads(content_df, folder)
    metadata_cols = {
        "address": _content_hash("payload"),
        "digest": base32_sha1("payload"),
        "size": length("payload"),
    }
    metadata_df = write_scratch_table(
        content_df.withColumns(metadata_cols).drop("payload"), "pages"
    )
    latest_df = metadata_df.groupBy("address").agg(
        F.max("page_id").alias("latest"), count("*").alias("count")
    )
    is_revisit = (col("page_id") < col("latest")) & (col("size") >= least_bytes)
    refers_to = when(is_revisit, _format_record_id("latest"))
    header = build_page_header(
        _format_record_id("page_id"),
        col("url"),
        lit(date),
        col("digest"),
        col("size"),
        refers_to,
    )
    headers_df = salted_join(
        metadata_df, latest_df, "address", "page_id", counts=latest_df
    ).select(header.alias("header"), "address", refers_to.isNull().alias("embedded"))
    write_table(headers_df, f"{folder}/headers")


def extract_page_id(record_id: Column) -> Column:
    """Parse the page id from a record id written by ``archive_pages``."""
    return regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def read_archive(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the stored columns with each original ``record`` and its full ``payload``.

    For a revisit written by ``archive_pages``, ``payload`` is the referenced payload, even though
    it is not ``embedded`` in the record. A missing or corrupt payload fails the job.
    """
    headers_df, payloads_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("headers", "payloads")
    )
    nested_df = headers_df.select(
        "address", "header", struct("*").dropFields("header").alias("row")
    )
    joined_df = salted_join(nested_df, payloads_df, "address", "header", "left")
    decompress_udf = document_udf(
        lambda: lambda blob: blob and zlib.decompress(blob), "binary"
    )
    error_message = concat(lit("missing or altered payload "), F.hex("address"))
    checksum_matches = _content_hash("inflated") == col("address")
    payload = when(checksum_matches, col("inflated")).otherwise(
        raise_error(error_message)
    )
    body = when(col("embedded"), col("payload")).otherwise(lit(b""))
    return (
        joined_df.withColumn("inflated", decompress_udf("deflated"))
        .select("row.*", "header", payload.alias("payload"))
        .withColumn("record", concat("header", body, lit(RECORD_END)))
    )


def find_digest_mismatches(records: DataFrame) -> DataFrame:
    """Return the non-revisit records whose payload does not match their declared SHA-1 digest."""
    declared_digest = regexp_extract(
        get_warc_field("header", "WARC-Payload-Digest"), "(?i)^sha1:(.*)", 1
    )
    accepted_digests = array(base32_sha1("payload"), upper(sha1("payload")), lit(""))
    is_revisit = get_warc_field("header", "WARC-Type").eqNullSafe("revisit")
    return records.where(
        ~is_revisit & ~array_contains(accepted_digests, upper(declared_digest))
    )


def _content_hash(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256))


def _format_record_id(page_id_col: str) -> Column:
    return format_string("<urn:page:%s:%s>", page_id_col, "digest")


def _write_payloads(df: DataFrame, folder: Folder) -> None:
    """Write distinct payloads, compressing and deduplicating them map-side before the shuffle."""
    compress_udf = document_udf(
        lambda: lambda raw: zlib.compress(raw, _DEFLATE_LEVEL), "binary"
    )
    payloads_df = df.select(
        _content_hash("payload").alias("address"),
        compress_udf("payload").alias("deflated"),
    )
    write_table(payloads_df.dropDuplicates(["address"]), f"{folder}/payloads")
