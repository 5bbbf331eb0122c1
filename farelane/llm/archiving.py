"""Write web pages to WARC files with payload deduplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    when,
)

from farelane.llm.files import write_partitions
from farelane.llm.warc import gzip_member
from farelane.operators.lookups import join_lookup
from farelane.workspace import materialize

MIN_REVISIT_BYTES = 1000

# WARC 1.1 profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    capture_time: dt.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new or empty `output_dir`; return the file manifest.

    Among pages sharing a payload of at least `min_revisit_bytes`, the page with the largest id is written
    as a `response` and the rest as `revisit` records that reference it. Each record is dated `capture_time`
    (default: now), stores the page id in the `Page-ID` header, and is gzipped separately at `compression_level`.

    Null html becomes an empty payload and a null url becomes `about:blank`. A null id sorts lowest and
    omits the header. Duplicate rows produce identical records. Other columns are ignored, and empty input
    produces no files. One file is written per partition.
    """

    def write_records(
        stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
    ) -> dict[str, int]:
        count = 0
        for record in (record for batch in batches for record in batch["record"]):
            stream.write(gzip_member(record.as_py(), compression_level))
            count += 1
        return {"n_records": count}

    warc_date = (capture_time or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    records_df = _with_revisit_refs(pages_df, min_revisit_bytes).select(
        _record(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}").alias("record")
    )
    return write_partitions(
        records_df, output_dir, ".warc.gz", write_records, "n_records bigint"
    )


def _with_revisit_refs(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with `payload`, `digest`, `record_id` and, for revisits, the original's id in `refers_to`."""
    payload = coalesce("html", lit("")).cast("binary")
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_urn = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    records_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    records_df = records_df.withColumn("record_id", record_urn)
    originals_df = materialize(
        records_df.filter(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.max(struct("page_id", "record_id"))["record_id"].alias("original"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    return join_lookup(records_df, originals_df, ["digest"]).withColumn(
        "refers_to", nullif("original", "record_id")
    )


def _record(warc_date: str) -> Column:
    """Serialize a page as a WARC record. Revisits keep the HTTP header, including the payload's length."""
    is_revisit = col("refers_to").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = coalesce("url", lit("about:blank"))
    for unsafe_char in "\t\n\r ":
        url = replace(url, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _build_header("WARC/1.1", fields), http_header, body, lit(b"\r\n\r\n")
    )


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header block: the start line, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")
