"""Test WARC reading and writing, including archives from other writers. All pages and URLs are synthetic."""

import datetime as dt
import gzip
import hashlib
import re

import duckdb
import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from farelane.llm.archiving import write_warc
from farelane.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from farelane.llm.warc import WarcReader, gzip_member, read_warc
from farelane.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.frames import assert_matches_sql, collect_multiset, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_type, block, *header_lines):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *header_lines,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


CHUNKED_RESPONSE = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2;x\r\nno\r\n4\r\n\r\npe\r\n0\r\n\r\n"
RECORDS = [
    record("warcinfo", b""),
    record(
        "response",
        CHUNKED_RESPONSE,
        "Content-Type: application/http",
        "WARC-Target-URI: http://a.example/",
    ),
    record(
        "resource",
        record("quoted", b"inside"),
        "X-Note: folded",
        "\tline",
        "x-note: again",
    ),
]
ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
    "sized members": lambda records: b"".join(
        gzip_member(raw_record, 1) for raw_record in records
    ),
}


def run_reader(path, schema, *filters, **options):
    """Run a `WarcReader` in the current process, calling it the way Spark would."""
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(path), **options})
    assert reader.pushFilters(list(filters)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_reads_every_compression_layout_and_detects_truncation(
    spark, packing, tmp_path
):
    (path := tmp_path / "crawl.warc").write_bytes(ARCHIVE_ENCODERS[packing](RECORDS))
    assert run_reader(
        path, "record_type string, x_note string, http_status int, payload binary"
    ) == [
        ("warcinfo", None, None, b""),
        ("response", None, 404, b"no\r\npe"),
        ("resource", "folded line, again", None, record("quoted", b"inside")),
    ]
    assert run_reader(path, "record_no bigint") == [(0,), (1,), (2,)]
    # The file is deliberately truncated.
    path.write_bytes(path.read_bytes()[:-25])
    with pytest.raises(ValueError, match="crawl.warc is damaged"):
        run_reader(path, "record_type string")
    assert run_reader(path, "record_type string, payload binary", report_damage="true")[
        -1
    ] == ("damaged", None)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # The end of the first record's compressed payload is deliberately overwritten.
    corrupt_member = (
        gzip_member(record("resource", prose(1, 20_000).encode()), 1)[:-2_000]
        + b"\xff" * 2_000
    )
    (path := tmp_path / "crawl.warc.gz").write_bytes(
        corrupt_member + gzip_member(record("metadata", b"fine"), 1)
    )
    schema = "record_type string, payload binary"
    assert run_reader(
        path, schema, datasource.EqualTo(("record_type",), "metadata")
    ) == [("metadata", b"fine")]
    assert run_reader(path, "record_type string") == [("resource",), ("metadata",)]
    with pytest.raises(ValueError, match="damaged"):
        run_reader(path, schema)


def test_packs_files_into_partitions_by_size(spark, tmp_path):
    for name, size in {
        "a.warc": 900,
        "b.warc.gz": 40,
        "c.warc": 40,
        "d.warc": 30,
        "notes.txt": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        StructType.fromDDL("file string"),
        {"path": str(tmp_path), "partition_bytes": "100"},
    )
    partition_files = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert partition_files == [["a.warc"], ["b.warc.gz", "c.warc"], ["d.warc"]]


@pytest.mark.parametrize(
    ("condition", "numbers"),
    [
        (
            "record_type IN ('response', 'resource') AND content_length > 0 AND x_note IS NULL",
            [1],
        ),
        ("NOT target_uri LIKE 'https%' AND target_uri LIKE '%example%'", [1]),
        ("NOT x_note <=> 'other' AND record_no != 1", [0, 2]),
    ],
)
def test_header_predicate_pushdown_preserves_null_semantics(
    spark, tmp_path, capsys, condition, numbers
):
    (tmp_path / "crawl.warc").write_bytes(b"".join(RECORDS))
    columns = ["record_no", "record_type", "content_length", "target_uri", "x_note"]
    filtered_df = read_warc(spark, tmp_path, columns, condition)
    assert [row.record_no for row in filtered_df.collect()] == numbers
    filtered_df.explain()
    assert re.findall("Filter (.*)", capsys.readouterr().out) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(RECORDS))
    records_df = read_warc(
        spark, tmp_path, where="record_no < 9 AND payload IS NOT NULL"
    )
    assert collect_multiset(
        records_df.filter("record_type = 'response' AND http_status = 404"), "record_no"
    ) == {1: 1}
    assert collect_multiset(records_df, "record_no") == {0: 1, 1: 1, 2: 1}
    union_df = records_df.filter("record_no = 0").union(
        records_df.filter("record_no = 2")
    )
    assert collect_multiset(union_df, "record_no") == {0: 1, 2: 1}


def test_writes_edge_case_pages_as_valid_warc_records(spark, tmp_path):
    large_body = "ñ" * 500
    rows = [
        (1, "http://a.example/x y\r\nX: 1", large_body),
        *[(2, None, large_body)] * 2,
        (None, "", large_body),
        (3, None, None),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).coalesce(1)
    [(file_name, _, num_records)] = write_warc(
        pages_df, tmp_path, dt.datetime(2024, 7, 3, tzinfo=dt.UTC)
    ).collect()
    content = gzip.decompress((tmp_path / file_name).read_bytes())
    assert (
        content.count(b"WARC/1.1\r\n")
        == content.count(b"WARC-Date: 2024-07-03T00:00:00Z\r\n")
        == num_records
        == 5
    )
    assert content.count(hashlib.sha1(large_body.encode()).hexdigest().encode()) == 4
    records_df = read_warc(
        spark, tmp_path, ["page_id", "record_type", "target_uri", "payload"]
    )
    assert collect_multiset(records_df.withColumn("payload", length("payload"))) == {
        ("1", "revisit", "http://a.example/x%20y%0D%0AX:%201", 0): 1,
        ("2", "response", "about:blank", 1_000): 2,
        (None, "revisit", "", 0): 1,
        ("3", "response", "about:blank", 0): 1,
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, tmp_path)


@pytest.mark.parametrize("copies", [3, 0], ids=["copies", "empty"])
def test_archived_pages_match_sql(spark, tmp_path, configure, copies):
    configure(BROADCAST_LIMIT_SETTING, "-1")
    bodies = [
        "x" * 999,
        "x" * 1_000,
        "ñ" * 500,
        "",
        None,
        RECORDS[1].decode() * 20,
        prose(1, 60_000),
    ] * copies
    make_df(
        spark, PAGE_SCHEMA, [(n, None, html) for n, html in enumerate(bodies)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'")
    assert_matches_sql(archived_pages(spark, tmp_path), conn, ARCHIVED_PAGES_SQL)
