"""Convert ARC captures to WARC 1.1 records, and read and write WARC files."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from broadsheet.functions.sql import exprs
from broadsheet.llm import arc
from broadsheet.llm.frames import checkpoint_and_cleanup
from broadsheet.operators.joins import skew_safe_join
from broadsheet.sources.filesystem import Folder
from broadsheet.sources.folders import resolve_filesystem

# RFC 4122 namespace for name-based UUIDs of URLs.
URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
# Maps each column name to its WARC header field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
    # Extension fields for values that exist only in ARC version 2.
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
END_OF_RECORD = b"\r\n\r\n"
WARCINFO_BODY = b"software: broadsheet\r\nformat: WARC File Format 1.1\r\n"


def convert_to_warc(
    captures: DataFrame, min_revisit_bytes: int = 100, precedence: Column | None = None
) -> DataFrame:
    """Convert captures from `arc.parse_captures` to WARC records, skipping any with a ``problem``.

    Version blocks become 'metadata' records, HTTP responses 'response' and the rest 'resource'.
    Record ids are name-based UUIDs of the file and offset, so they are stable across reruns.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated. The one
    with the lowest ``precedence`` (default: date; nulls last, ties broken by id) keeps its payload,
    and the others become 'revisit' records that refer to it. Payloads are shuffled only once, and
    a heavily duplicated payload is spread across tasks to avoid skew.

    A null head or payload is treated as empty. Extra input columns can be used in ``precedence``
    but are dropped from the output.
    """
    captures = _fill_null_blocks(captures)
    precedence = col("date") if precedence is None else precedence
    is_version_block = col("url").startswith(arc.VERSION_BLOCK_PREFIX.decode())
    is_http = length("head") > 0
    valid_captures = captures.filter(col("problem").isNull()).select(
        *arc.CAPTURE_SCHEMA.names,
        _record_id(col("arc_offset")).alias("record_id"),
        replace(col("url"), lit(" "), lit("%20")).alias("uri"),
        _sha256_digest(col("payload")).alias("payload_digest"),
        struct(precedence.isNull(), precedence).alias("precedence"),
        (is_http & (length("payload") >= min_revisit_bytes)).alias("revisitable"),
    )
    originals = checkpoint_and_cleanup(
        valid_captures.filter("revisitable")
        .groupBy("payload_digest")
        .agg(
            *exprs(
                "min(struct(precedence, record_id, uri, date)) AS original",
                "count(*) AS n",
            )
        )
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = col("revisitable") & (col("original.record_id") != col("record_id"))
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    columns = {
        "record_type": when(is_version_block, "metadata")
        .when(is_revisit, "revisit")
        .when(is_http, "response")
        .otherwise("resource"),
        "target_uri": col("uri"),
        "ip": when(~col("ip").isin("-", "0", "0.0.0.0"), col("ip")),
        "refers_to": when(is_revisit, col("original.record_id")),
        "refers_to_uri": when(is_revisit, col("original.uri")),
        "refers_to_date": when(is_revisit, col("original.date")),
        "profile": when(is_revisit, REVISIT_PROFILE),
        "payload_digest": when(~is_version_block, col("payload_digest")),
        "block_digest": _sha256_digest(concat("head", payload)),
        "content_type": when(is_http, HTTP_RESPONSE_CONTENT_TYPE).otherwise(
            col("mime")
        ),
        "payload": payload,
    }
    joined = skew_safe_join(valid_captures, originals, "payload_digest", "left")
    return joined.withColumns(columns).select(*RECORD_SCHEMA.names)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records to a new folder of ``.warc.gz`` files, with one gzip member per record.

    Each non-empty partition is written and committed by its task as one file, starting with a
    'warcinfo' record. A file becomes visible only once complete and a retried task overwrites it,
    so no record is lost or duplicated. A ``_SUCCESS`` marker is written when the folder is complete.

    A null head or payload is treated as empty, null header fields are omitted, and line breaks in
    header values are percent-encoded.
    """
    output_folder = Folder(records.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} already holds files")
    records = _fill_null_blocks(records)
    block = concat("head", "payload")
    lines = [
        concat(lit(f"{name}: "), _escape_newlines(column))
        for column, name in HEADER_FIELDS.items()
    ]
    content_length = concat(lit("Content-Length: "), length(block).cast("string"))
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, content_length, lit("\r\n"))
    record = concat(header.cast("binary"), block, lit(END_OF_RECORD))
    write_fn = partial(_write_partition, output_folder.uri(), datetime.now(UTC))
    record_counts = records.select(record.alias("record")).mapInArrow(
        write_fn, "records LONG"
    )
    totals = record_counts.selectExpr(
        "count(*) AS files", "coalesce(sum(records), 0) AS records"
    )
    output_folder.write_note("_SUCCESS", totals.first().asDict())


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder of WARC files of any count and size. See `parse_records`."""
    return arc.parse_folder(spark, folder, _iter_records, RECORD_SCHEMA)


def parse_records(files: DataFrame) -> DataFrame:
    """Parse WARC files into the output schema of `convert_to_warc`, raising on corrupt input."""
    return arc.parse_files(files, _iter_records, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, key: Column) -> DataFrame:
    """Return each response and revisit with its ``key`` and its full payload's size and SHA-256.

    For a revisit, the size, digest and ``original_key`` come from the referenced response. All
    three are null if that response is missing from ``records``. Payloads are never shuffled.
    """
    payload_stats = checkpoint_and_cleanup(
        records.filter("record_type IN ('response', 'revisit')").select(
            key.alias("key"),
            "record_type",
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            coalesce("refers_to", "record_id").alias("holder"),
        )
    )
    responses = payload_stats.filter("record_type = 'response'")
    originals = responses.drop("record_type").withColumnRenamed("key", "original_key")
    revisits = payload_stats.filter("record_type = 'revisit'").select(
        "key", "record_type", "holder"
    )
    resolved = skew_safe_join(
        revisits, originals.dropDuplicates(["holder"]), "holder", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def _fill_null_blocks(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: coalesce(column, lit(b"")) for column in ("head", "payload")}
    )


def _escape_newlines(column: str) -> Column:
    return replace(replace(column, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _record_id(offset: Column) -> Column:
    name = concat_ws("#", "arc_file", offset.cast("string")).cast("binary")
    hex_digest = sha1(concat(lit(URL_NAMESPACE), name))
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    hex_digest = overlay(hex_digest, variant, 17)
    uuid_pattern = r"^(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>")


def _sha256_digest(content: Column) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def _write_partition(
    uri: str, now: datetime, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to a hidden per-attempt temp file, then rename it to its final path."""
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    task_context, (fs, root) = TaskContext.get(), resolve_filesystem(uri)
    file_name = f"part-{task_context.partitionId():06}.warc.gz"
    temp_path = f"{root}/.{file_name}.{task_context.taskAttemptId()}._COPYING_"
    fs.create_dir(root)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(_build_warcinfo_record(f"{uri}/{file_name}", now))
        for count, record in enumerate(chain([first_record], records), 1):
            file.write(zlib.compress(record, 1, wbits=31))
    fs.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"records": [count]})


def _build_warcinfo_record(file_uri: str, now: datetime) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_uri).urn}>",
        "WARC-Date": f"{now:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(WARCINFO_BODY).hexdigest()}",
        "Content-Type": "application/warc-fields",
        "Content-Length": len(WARCINFO_BODY),
    }
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + WARCINFO_BODY + END_OF_RECORD, mtime=0
    )


def _iter_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    column_by_field = {
        name.lower().encode(): column for column, name in HEADER_FIELDS.items()
    }
    while version_line := stream.readline(arc.MAX_LINE_BYTES):
        if not version_line.startswith(b"WARC/1."):
            raise ValueError(f"{path} has no WARC record where one should begin")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip().decode(errors="replace")
        block = arc.read_exactly(stream, int(fields[b"content-length"]))
        if stream.read(len(END_OF_RECORD)) != END_OF_RECORD:
            raise ValueError(f"{path} has a record that is longer than it declares")
        record = {column: fields.get(name) for name, column in column_by_field.items()}
        is_http = fields.get(b"content-type", "").startswith("application/http")
        record["head"], record["payload"] = (
            arc.split_http_response(block) if is_http else (b"", block)
        )
        yield record
