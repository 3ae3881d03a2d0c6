"""WARC 1.1 records as rows of raw ``header`` bytes (including HTTP headers) and ``payload``.

A record consists of its header, its payload and two CRLFs.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    substring_index,
    translate,
    when,
)

from pricewarden.functions.numeric import to_column, bind_once
from pricewarden.llm.kernels.warc import RECORD_END, split_records
from pricewarden.sources.tables import Folder

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's ``conv`` and of RFC 4648.
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 8 << 20


def base32_sha1(content: Column | str) -> Column:
    """Return the SHA-1 digest in upper-case base 32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (substring(hex_digest, start, 10) for start in range(1, 41, 10))
        return concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in chunks))

    return translate(bind_once(sha1(content), hex_to_base32), *_BASE_32_DIGITS)


def get_warc_field(record: Column | str, name: str) -> Column:
    """Extract a WARC field from a record or header by case-insensitive name; null if missing."""
    warc_header = substring_index(
        to_column(record).cast("string"), RECORD_END.decode(), 1
    )
    value = regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_page_header(
    record_id: Column,
    url: Column,
    date: Column,
    digest: Column,
    size: Column,
    refers_to: Column,
) -> Column:
    """Build the header of an HTML response record, or of a revisit if ``refers_to`` is not null.

    Whitespace and control characters in the URL are replaced with ``%20`` to prevent header
    injection. A missing URL defaults to ``about:blank``.
    """
    is_revisit = refers_to.isNotNull()
    target_uri = regexp_replace(nullif(url, lit("")), r"[\x00-\x20\x7F]", "%20")
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        size,
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def read_warc_files(spark: SparkSession, path: Folder) -> DataFrame:
    """Read plain or gzipped WARC files as ``(file, position, header, payload)`` rows.

    Each task holds one compressed file in memory at a time, up to 2 GB. Corrupt files fail the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows, buffered_bytes = [], 0
                for position, (header, payload) in enumerate(
                    split_records(content.as_py())
                ):
                    rows.append(
                        dict(
                            file=file, position=position, header=header, payload=payload
                        )
                    )
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    files_df = spark.read.format("binaryFile").load(str(path)).select("path", "content")
    return files_df.mapInArrow(
        parse_files, "file string, position long, header binary, payload binary"
    )


def write_warc_files(
    records: DataFrame, folder: Folder, compression: str = "gzip"
) -> None:
    """Write the ``record`` column to a new folder, as one WARC file per partition."""
    unterminated_record = substring(
        "record", lit(1), length("record") - len(RECORD_END)
    )
    lines_df = records.select(unterminated_record.cast("string"))
    lines_df.write.text(
        str(folder), compression=compression, lineSep=RECORD_END.decode()
    )
