"""Spark data source for web archives (WARC, ISO 28500).

Files are not splittable: without reading from the start, a record boundary is indistinguishable from
a payload that contains a WARC record. Whole files are therefore packed into partitions. Each task
parses a record's header first and evaluates the pushed-down predicates. The content block is skipped
without decoding if the record is filtered out or no selected column needs it.
"""

from __future__ import annotations

import gzip
import io
import operator
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.sources.storage import Storage, resolve_filesystem
from farelane.workspace import ship_package, get_task_count

# Built-in columns. Any other column is read as a string from the header of the same name, with `_` replaced by `-`.
COLUMN_TYPES = {
    "file": "string",
    "record_no": "bigint",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "target_uri": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "content_type": "string",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}

# Header prefix of a gzip member with a single extra field, "FL". The next eight bytes hold the member's size.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0FL\x08\0"

_MAX_LINE_BYTES = 16 << 20
_BATCH_BYTES = 8 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    report_damage: bool = False,
) -> DataFrame:
    """Read the records matching `where` from one archive, or from all `.warc` and `.warc.gz` files under a folder.

    Spark does not push column pruning down to Python data sources, so list the required `columns`.
    Missing headers are null, and repeated headers are joined with commas. `payload` is the de-chunked
    body for HTTP messages and the full content block for other records. Empty files and folders
    produce no rows. A corrupt file raises an error unless `report_damage` is set, in which case its
    output ends with a row whose `record_type` is `damaged`.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    schema = ", ".join(
        f"`{name}` {COLUMN_TYPES.get(name, 'string')}" for name in columns
    )
    reader = spark.read.format(WarcSource.name()).schema(schema)
    reader = reader.options(
        report_damage=report_damage, min_partitions=get_task_count(spark)
    )
    records_df = reader.load(Storage(spark, str(path)).qualified(str(path))).where(
        where
    )
    # Spark 4.1 caches pushed predicates on the loaded source, so one query's filter would leak into the
    # next query on the same DataFrame. A non-deterministic filter blocks pushdown of any later filters.
    return records_df.where(spark_partition_id() >= 0)


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standard gzip member that stores its own size, so readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record) % 2**32
    )
    return (
        _SIZED_GZIP_HEADER
        + struct.pack("<Q", len(_SIZED_GZIP_HEADER) + 8 + len(body))
        + body
    )


class WarcSource(datasource.DataSource):
    """Data source for the `warc` format. Options: `partition_bytes`, `min_partitions` and `report_damage`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


class WarcReader(datasource.DataSourceReader):
    """Reader for a single scan over a set of WARC files."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._options = options
        self._fields = {
            name: _COLUMN_TO_HEADER.get(name, name.lower().replace("_", "-"))
            for name in schema.names
        }
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down the predicates that need only the record header, and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack whole files, largest first, up to `partition_bytes`, aiming for at least `min_partitions` partitions."""
        sizes = _archive_sizes(self._options["path"])
        even_split_bytes = sum(sizes.values()) / int(
            self._options.get("min_partitions", 1)
        )
        max_bytes = min(
            int(self._options.get("partition_bytes", 128 << 20)), even_split_bytes
        )
        file_groups = []
        remaining_bytes = -1
        for path in sorted(sizes, key=lambda path: (-sizes[path], path)):
            if sizes[path] > remaining_bytes:
                file_groups.append([])
                remaining_bytes = max_bytes
            file_groups[-1].append(path)
            remaining_bytes -= sizes[path]
        return [datasource.InputPartition(group) for group in file_groups or [[]]]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += 2048 + len(row.get("payload") or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        (filesystem, fs_path), record_no = resolve_filesystem(path), 0
        with io.BufferedReader(filesystem.open_input_file(fs_path), 1 << 18) as file:
            try:
                for headers, length, block_stream in _iter_records(file):
                    row = {
                        name: headers.get(field) for name, field in self._fields.items()
                    }
                    row |= {
                        "file": path,
                        "record_no": record_no,
                        "content_length": length,
                        "headers": headers,
                    }
                    if self._wants(row):
                        yield (
                            row | _decode_block(headers, length, block_stream)
                            if _BLOCK_COLUMNS & row.keys()
                            else row
                        )
                    record_no += 1
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                if self._options.get("report_damage", "false").lower() != "true":
                    raise ValueError(
                        f"Record {record_no} of {path} is damaged: {error}"
                    ) from error
                row = {
                    "file": path,
                    "record_no": record_no,
                    "record_type": "damaged",
                    "headers": {"error": str(error)},
                }
                if self._wants(row):
                    yield row

    def _wants(self, row: dict) -> bool:
        return all(_evaluate_predicate(predicate, row) for predicate in self._filters)


def _archive_sizes(path: str) -> dict[str, int]:
    filesystem, fs_path = resolve_filesystem(path.rstrip("/"))
    if (info := filesystem.get_file_info(fs_path)).is_file:
        return {path: info.size}
    entries = filesystem.get_file_info(pyarrow.fs.FileSelector(fs_path, recursive=True))
    file_sizes = {
        info.path.removeprefix(fs_path): info.size for info in entries if info.is_file
    }
    archives = (name for name in file_sizes if name.endswith((".warc", ".warc.gz")))
    return {path.rstrip("/") + name: file_sizes[name] for name in archives}


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    supported_types = (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return isinstance(predicate, supported_types) and predicate.attribute[
        0
    ] not in _BLOCK_COLUMNS | {"headers"}


def _evaluate_predicate(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row.get(predicate.attribute[0])
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


class _GzipMemberReader(io.RawIOBase):
    """Stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            if not (
                compressed := self._inflater.unconsumed_tail or self._file.read(1 << 13)
            ):
                raise EOFError("the file ends inside a record")
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _iter_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], int, BinaryIO]]:
    """Yield each record's headers, block length, and a stream positioned at the block. Reading the block is optional."""
    while True:
        start = file.tell()
        prefix = file.read(len(_SIZED_GZIP_HEADER) + 8)
        file.seek(start)
        if not prefix.startswith(_SIZED_GZIP_HEADER):
            break
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        yield *_parse_record_header(member.readline(_MAX_LINE_BYTES), member), member
        _skip_to(file, start + max(int.from_bytes(prefix[-8:], "little"), len(prefix)))
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(b"\x1f\x8b")
        else file
    )
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            headers, length = _parse_record_header(line, stream)
            end = stream.tell() + length
            yield headers, length, stream
            _skip_to(stream, end)


def _skip_to(stream: BinaryIO, end: int) -> None:
    if stream.tell() != end:
        stream.seek(end - 1)
        if not stream.read(1):
            raise EOFError("the file ends inside a record")


def _parse_record_header(
    first_line: bytes, stream: BinaryIO
) -> tuple[dict[str, str], int]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("it does not start with a WARC version")
    headers = _parse_header_fields(stream)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("it states no length")
    return headers, int(headers["content-length"])


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse `Name: value` lines up to the next blank line, keyed by lowercase name. Indented lines continue a value."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name is not None and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_block(headers: dict[str, str], length: int, stream: BinaryIO) -> dict:
    """Decode a record's content block into the `http_status`, `http_headers` and `payload` columns."""
    block = stream.read(length)
    if len(block) < length:
        raise EOFError("the file ends inside a record")
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"http_status": None, "http_headers": None, "payload": block}
    message = io.BytesIO(block)
    status = message.readline().partition(b" ")[2][:3]
    http_headers = _parse_header_fields(message)
    body = message.read()
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return {
        "http_status": int(status) if status.isdigit() else None,
        "http_headers": http_headers,
        "payload": body,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it does not parse: some crawlers de-chunk but keep the header."""
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0] or b"0", 16)) > 0:
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        return body
    return b"".join(chunks)
