"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.sources.folders import InputFolder, OpenFiles

# Record header patterns by version. Version 2 adds result code, checksum, location, offset and
# file name. Old crawlers left spaces in URLs and content types, so the date anchors the match.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<mime>.+?) "
)
_V2_FIELDS_PATTERN = (
    rb"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ "
)
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + rb"(?P<length>\d+)\r?\n"),
    2: re.compile(
        _COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + rb"(?P<length>\d+)\r?\n"
    ),
}
VERSION_BLOCK_PREFIX = b"filedesc://"
MAX_LINE_BYTES = 1 << 24
HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 4 << 20
CAPTURE_SCHEMA = pa.schema(
    {
        "arc_file": pa.string(),
        "arc_offset": pa.int64(),
        "url": pa.string(),
        "ip": pa.string(),
        "date": pa.string(),
        "mime": pa.string(),
        "result_code": pa.string(),
        "checksum": pa.string(),
        "location": pa.string(),
        "head": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

# Yields the records of one uncompressed archive, given its path and byte stream.
RecordParser = Callable[[str, BinaryIO], Iterator[dict]]


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder of archives of any number and size; see `parse_captures`."""
    return parse_folder(spark, folder, _iter_captures, CAPTURE_SCHEMA)


def read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each archive (up to 2 GB) as ``path`` and ``content``, for storage only Spark can read."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def parse_captures(files: DataFrame) -> DataFrame:
    """Parse ARC files, given as ``path`` and plain or gzipped ``content``, into one row per record.

    ``arc_offset`` is in uncompressed bytes and ``date`` is in ISO format. An HTTP response is split
    into ``head`` and ``payload``; any other record goes entirely into ``payload``. Corrupt data
    produces a row with only the file, offset and ``problem``, and parsing resumes at the next valid
    header line. A null or empty file produces no rows.
    """
    return parse_files(files, _iter_captures, CAPTURE_SCHEMA)


def parse_folder(
    spark: SparkSession, path: str, parse: RecordParser, schema: pa.Schema
) -> DataFrame:
    """Stream each file in a folder through a record parser, buffering one batch per task."""
    folder = InputFolder(spark, path)
    parse_batches = partial(_iter_record_batches, parse, schema)
    return folder.map_files(folder.files(), parse_batches, from_arrow_schema(schema))


def parse_files(files: DataFrame, parse: RecordParser, schema: pa.Schema) -> DataFrame:
    """Apply a record parser to the file in each row, decompressing on the fly."""

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_files = (
            (path.as_py(), io.BufferedReader(io.BytesIO(content.as_py() or b"")))
            for batch in batches
            for path, content in zip(batch["path"], batch["content"])
        )
        return _iter_record_batches(parse, schema, open_files)

    files = files.select(col("path").cast("string"), col("content").cast("binary"))
    return files.mapInArrow(parse_partition, from_arrow_schema(schema))


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Non-HTTP blocks get empty headers."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = HTTP_HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("The file ends inside a record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _iter_record_batches(
    parse: RecordParser, schema: pa.Schema, files: OpenFiles
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, stream in files:
        is_gzipped = stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        for row in parse(
            path, gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_captures(path: str, stream: BinaryIO) -> Iterator[dict]:
    version, offset, is_resyncing = 1, 0, False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            if line.startswith(VERSION_BLOCK_PREFIX):
                version = 2 if HEADER_PATTERNS[2].fullmatch(line) else 1
            position = {"arc_file": path, "arc_offset": offset}
            if header := HEADER_PATTERNS[version].fullmatch(line):
                block = read_exactly(stream, int(header["length"]))
                yield position | _parse_capture_fields(header, block, version)
                offset, is_resyncing = offset + len(block), False
            elif line.strip() and not is_resyncing:
                yield position | {"problem": "bad_header"}
                is_resyncing = True
            offset += len(line)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"arc_file": path, "arc_offset": offset, "problem": "cut_off"}


def _parse_capture_fields(header: re.Match, block: bytes, version: int) -> dict:
    if header["url"].startswith(VERSION_BLOCK_PREFIX) and not block.startswith(
        b"%d " % version
    ):
        return {"problem": "bad_version"}
    fields = {
        name: header[name].decode(errors="replace")
        for name in ("url", "ip", "date", "mime")
    }
    try:
        timestamp = datetime.fromisoformat(f"{fields['date'][:8]}T{fields['date'][8:]}")
    except ValueError:
        return {"problem": "bad_date"}
    for name in ("result_code", "checksum", "location") if version == 2 else ():
        fields[name] = (
            None if header[name] == b"-" else header[name].decode(errors="replace")
        )
    http_headers, payload = split_http_response(block)
    return fields | {
        "date": f"{timestamp.isoformat()}Z",
        "head": http_headers,
        "payload": payload,
    }
