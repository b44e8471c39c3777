"""Distributed listing and reading of input directories.

Spark's built-in file sources keep the full listing on the driver, and skip files that are empty or
whose name begins with ``_`` or ``.``. Here the listing is a regular DataFrame, and executor tasks
open the files in it. They use Arrow, which supports mounted disks, HDFS, S3, GCS and Azure with the
credentials from the executors' environment.
"""

import codecs
import io
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.functions.sql import exprs
from broadsheet.operators.joins import spread, union_all
from broadsheet.sources.filesystem import Folder
from broadsheet.workspace import materialize

# Non-data files created by Hadoop writers: job markers, checksums and incomplete uploads.
MARKER_FILE_PATTERN = r"_SUCCESS|_temporary|\..+\.crc|.+\._COPYING_"
# Extensions of compressed files, which are decompressed on read and are not splittable.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Target input size per task, and the estimated cost of opening a file, in bytes.
BLOCK_BYTES = 64 << 20
OPEN_COST_BYTES = 64 << 10
# Batch size limits that bound each task's memory use.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 10_000

# Schema of a directory entry. Subdirectories have a null size.
_FILE_ENTRY_SCHEMA = "file_name STRING, bytes LONG, modified LONG"

# (file name, binary stream) pairs. Each stream stays open until the iterator advances.
OpenFiles = Iterator[tuple[str, BinaryIO]]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and the path within it."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    scheme = ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    return fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())


class InputFolder:
    """Reader for a directory tree or a single file. File names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._spark = spark
        self._uri = folder.uri()
        self._only_file = None
        if folder.is_file():
            self._uri, _, name = self._uri.rpartition("/")
            self._only_file = unquote(name)

    def files(self, with_times: bool = False) -> DataFrame:
        """Recursively list each file's ``file_name`` and ``bytes``, skipping Hadoop marker files.

        ``with_times`` adds the last ``modified`` time in epoch nanoseconds. Directories at the same
        depth are listed in parallel. The listing is materialized, so later actions and retries see
        the same snapshot.
        """
        columns = (
            ["file_name", "bytes", "modified"] if with_times else ["file_name", "bytes"]
        )
        # All downstream size estimates derive from this row. An RDD's size is unknown, whereas a
        # one-row range would let Spark broadcast the listing and any data read from its files.
        root_rdd = self._spark.sparkContext.parallelize([(self._only_file or "",)], 1)
        directories = self._spark.createDataFrame(root_rdd, "prefix STRING")
        listings = []
        if self._only_file:
            return materialize(
                self._per_row(directories, _stat_entry, _FILE_ENTRY_SCHEMA).select(
                    columns
                )
            )
        while True:
            entries = materialize(self._entries_of(directories))
            listings.append(entries.where("bytes IS NOT NULL").select(columns))
            subdirectories = entries.where("bytes IS NULL").selectExpr(
                "file_name || '/' AS prefix"
            )
            if subdirectories.isEmpty():
                return union_all(listings)
            directories = spread(subdirectories, "prefix")

    def read_whole(self, files: DataFrame) -> DataFrame:
        """Read each listed file as a single row of ``file_name`` and ``content``."""
        files = files.select("file_name", "bytes")
        num_tasks, _ = _estimate_workload(files)
        contents = self._per_row(
            files.repartition(num_tasks), _read_file_content, "name STRING, data BINARY"
        )
        return contents.selectExpr("name AS file_name", "string(data) AS content")

    def map_files(
        self,
        files: DataFrame,
        parse: Callable[[OpenFiles], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``parse`` to each partition of the listed files, without decompressing them."""
        uri, (num_tasks, _) = self._uri, _estimate_workload(files)
        file_names = files.select("file_name").repartition(num_tasks)
        return file_names.mapInArrow(
            lambda batches: parse(_iter_open_files(uri, batches)), schema
        )

    def read_lines(self, files: DataFrame) -> DataFrame:
        """Read the listed text files as ``file_name``, 1-based ``line_no`` and ``raw_line``.

        Lines end with LF, CR or CRLF. Files are read up to their listed size, and large files are
        split into blocks that are read in parallel. The lines in each block are counted first, so
        line numbers can be assigned without shuffling the lines.
        """
        num_tasks, max_file_size = _estimate_workload(files)
        block_size = when(
            col("file_name").rlike(COMPRESSED_FILE_PATTERN), col("bytes")
        ).otherwise(BLOCK_BYTES)
        blocks = (
            files.where("bytes > 0")
            .withColumn(
                "start", explode(sequence(lit(0), col("bytes") - 1, block_size))
            )
            .select(
                "file_name", "bytes", "start", (col("start") + block_size).alias("end")
            )
        )
        if max_file_size <= BLOCK_BYTES:
            blocks = blocks.withColumn("lines_before", lit(0))
        else:
            schema = "file_name STRING, bytes LONG, start LONG, end LONG, lines LONG"
            line_counts = materialize(
                self._per_row(blocks.repartition(num_tasks), _count_lines, schema)
            )
            line_offset_sql = (
                "sum(lines) OVER (PARTITION BY file_name ORDER BY start) - lines"
            )
            blocks = line_counts.selectExpr(
                "* EXCEPT (lines)", f"{line_offset_sql} AS lines_before"
            )
        schema = "file_name STRING, before LONG, lines ARRAY<BINARY>"
        return (
            self._per_row(blocks.repartition(num_tasks), _read_numbered_lines, schema)
            .selectExpr("file_name", "before", "posexplode(lines) AS (place, line)")
            .selectExpr(
                "file_name", "before + place + 1 AS line_no", "string(line) AS raw_line"
            )
        )

    def _entries_of(self, directories: DataFrame) -> DataFrame:
        """List the entries of the given directories. A single task streams each directory's names.

        Remote stores return sizes with the listing. On a mounted disk each size needs a separate
        stat call, so those calls are distributed across all cores, even for one flat directory.
        """
        if urlsplit(self._uri).scheme != "file":
            return self._per_row(directories, _list_entries, _FILE_ENTRY_SCHEMA).hint(
                "rebalance"
            )
        file_names = self._per_row(directories, _list_local_names, "file_name STRING")
        parallelism = self._spark.sparkContext.defaultParallelism
        return self._per_row(
            file_names.repartition(parallelism, "file_name"),
            _stat_entry,
            _FILE_ENTRY_SCHEMA,
        )

    def _per_row(
        self, df: DataFrame, visit: Callable[..., Iterable], schema: str
    ) -> DataFrame:
        """Flat-map ``visit`` over ``df``, passing the file system, root path and row values."""
        schema = StructType.fromDDL(schema)
        return df.mapInArrow(
            partial(_map_file_batches, self._uri, visit, to_arrow_schema(schema)),
            schema,
        )


def _estimate_workload(files: DataFrame) -> tuple[int, int]:
    """Return the number of tasks to use for ``files`` and the largest file size in bytes."""
    num_files, total_bytes, max_file_size = files.agg(
        *exprs("count(*)", "sum(bytes)", "max(bytes)")
    ).first()
    cost = (total_bytes or 0) + num_files * OPEN_COST_BYTES
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    max_blocks = num_files + (total_bytes or 0) // BLOCK_BYTES
    return (
        max(1, min(max_blocks, max(parallelism, math.ceil(cost / BLOCK_BYTES)))),
        max_file_size or 0,
    )


def _map_file_batches(
    uri: str,
    visit: Callable[..., Iterable],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    system, root = resolve_filesystem(uri)
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for values in zip(*batch.to_pydict().values()):
            for row in visit(system, root.rstrip("/"), *values):
                buffer.append(row)
                buffered_bytes += _get_payload_size(row[-1])
                if len(buffer) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(map(list, zip(*buffer))), schema)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema)


def _iter_open_files(uri: str, batches: Iterator[pa.RecordBatch]) -> OpenFiles:
    system, root = resolve_filesystem(uri)
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            source = system.open_input_stream(
                f"{root.rstrip('/')}/{name}", compression=None
            )
            with io.BufferedReader(source, 1 << 16) as stream:
                yield name, stream


def _get_payload_size(value: object) -> int:
    if isinstance(value, list):
        return len(value) + sum(map(len, value))
    return len(value) if isinstance(value, bytes) else 0


def _list_entries(system: fs.FileSystem, root: str, prefix: str) -> Iterator[tuple]:
    for info in system.get_file_info(fs.FileSelector(f"{root}/{prefix}")):
        yield from _file_info_to_entry(prefix + info.base_name, info)


def _list_local_names(
    system: fs.FileSystem, root: str, prefix: str
) -> Iterator[tuple[str]]:
    # Unlike Arrow's listing, os.scandir does not load all entries into memory at once.
    with os.scandir(f"{root}/{prefix}") as entries:
        yield from ((prefix + entry.name,) for entry in entries)


def _stat_entry(system: fs.FileSystem, root: str, name: str) -> Iterator[tuple]:
    return _file_info_to_entry(name, system.get_file_info(f"{root}/{name}"))


def _file_info_to_entry(
    name: str, info: fs.FileInfo
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield a file or directory entry, skipping marker files and paths deleted since listing."""
    if info.type in (fs.FileType.File, fs.FileType.Directory):
        if not re.fullmatch(MARKER_FILE_PATTERN, info.base_name, re.DOTALL):
            yield name, info.size if info.is_file else None, info.mtime_ns


def _read_file_content(
    system: fs.FileSystem, root: str, name: str, size: int
) -> Iterator[tuple[str, bytes]]:
    with system.open_input_stream(f"{root}/{name}") as file:
        yield name, file.read(
            None if size and re.search(COMPRESSED_FILE_PATTERN, name) else size
        )


def _count_lines(
    system: fs.FileSystem, root: str, name: str, size: int, start: int, end: int
) -> Iterator[tuple]:
    """Yield a block with its line count, or 0 for a file's last block, whose count is not needed."""
    line_batches = (
        _read_line_batches(system, f"{root}/{name}", size, start, end)
        if end < size
        else []
    )
    yield name, size, start, end, sum(map(len, line_batches))


def _read_numbered_lines(
    system: fs.FileSystem,
    root: str,
    name: str,
    size: int,
    start: int,
    end: int,
    before: int,
) -> Iterator[tuple[str, int, list[bytes]]]:
    for lines in _read_line_batches(system, f"{root}/{name}", size, start, end):
        yield name, before, lines
        before += len(lines)


def _read_line_batches(
    system: fs.FileSystem, path: str, size: int, start: int, end: int
) -> Iterator[list[bytes]]:
    """Yield a block's lines in batches, aligning block boundaries to the next line feed or EOF."""
    if re.search(COMPRESSED_FILE_PATTERN, path):
        source = system.open_input_stream(path)
        size = math.inf
        end = math.inf
    else:
        source = system.open_input_file(path)
        end = min(end, size)
    with io.BufferedReader(source, 1 << 16) as file:
        position = file.seek(start - 1) + len(file.readline()) if start else 0
        while position < end and (data := file.read(min(BATCH_BYTES, end - position))):
            if not data.endswith(b"\n"):
                data += file.readline()
            chunk = data[: min(len(data), size - position)]
            yield (
                chunk if position else chunk.removeprefix(codecs.BOM_UTF8)
            ).splitlines()
            position += len(data)
