"""Term frequencies by language and source, without tokenizing the full text of each document.

Terms never span whitespace, so the document-term matrix is the product of two others: a
document-chunk matrix, where *chunks* are whitespace-delimited and only need a split to count, and
a chunk-term matrix, for which each distinct chunk in the corpus is tokenized once.

The document-chunk matrix is stored in blocks of documents. Only a block's distinct chunks are
shuffled for tokenization, and their terms are joined back to the block to compute the product. A
chunk that occurs in every document therefore produces only one row per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    spark_partition_id,
)

from broadsheet.functions.sql import exprs
from broadsheet.llm import arrays
from broadsheet.llm.frames import checkpoint_and_cleanup, text_or_empty
from broadsheet.operators.joins import spread

# Matches runs of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
GROUP_COLUMNS = ["lang", "source"]
BLOCK_BYTES = 12 << 20
# Document indices within a block are stored as 16-bit integers.
MAX_DOCS_PER_BLOCK = 1 << 16

_BLOCK_SCHEMA = "lang STRING, source STRING, counts BINARY"
_TERM_COUNTS_SCHEMA = "lang STRING, source STRING, term ARRAY<STRING>, documents ARRAY<INT>, occurrences ARRAY<INT>"


def select_group_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings."""
    group_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in GROUP_COLUMNS
    )
    return docs.select(*group_cols, text_or_empty().alias("text"))


def term_frequencies(
    docs: DataFrame, pattern: str = TERM_PATTERN, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count ``documents`` and total ``occurrences`` per ``lang``, ``source`` and ``term``.

    Terms are the matches of ``pattern`` after ASCII lowercasing; the pattern must not match
    whitespace. Null languages, sources and texts are treated as empty strings. IDs are not read,
    so a duplicate row counts as a separate document. A text larger than ``block_bytes`` gets its
    own block. Other columns are ignored, and empty input returns no rows.
    """
    blocks = checkpoint_and_cleanup(
        _count_chunks(select_group_texts(docs), block_bytes)
    )
    block_chunks = blocks.mapInArrow(
        _explode_chunks, "block LONG, place INT, chunk STRING"
    )
    # Wrap the regex in a generator so that filters on its result aren't pushed below the distinct.
    terms = explode(
        array(array_join(regexp_extract_all("chunk", lit(pattern), 0), " "))
    )
    tokenized = block_chunks.select("chunk").distinct().withColumn("terms", terms)
    # Chunks that tokenize to themselves don't need to be joined back.
    chunk_terms = block_chunks.join(
        tokenized.filter("terms != chunk").hint("merge"), "chunk"
    ).drop("chunk")
    block_term_counts = checkpoint_and_cleanup(
        spread(blocks.withColumnRenamed("block", "owner"), "owner")
        .groupBy("owner")
        .cogroup(spread(chunk_terms, "block").groupBy("block"))
        .applyInArrow(_multiply, _TERM_COUNTS_SCHEMA)
    )
    return (
        block_term_counts.selectExpr(
            *GROUP_COLUMNS, "inline(arrays_zip(term, documents, occurrences))"
        )
        .repartition("lang", "term")
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(*exprs("sum(documents) AS documents", "sum(occurrences) AS occurrences"))
    )


def _count_chunks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Count chunks per block, partitioning so each block has one group and a small vocabulary."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch(batches, block_bytes, MAX_DOCS_PER_BLOCK):
            group_codes = (
                batch[name].dictionary_encode().indices.to_numpy()
                for name in GROUP_COLUMNS
            )
            for start, length in zip(*arrays.find_runs(*group_codes)):
                yield _build_block(batch.slice(start, length))

    # Use the input partition ID as the last range key so a large group can span many partitions.
    return (
        texts.withColumn("origin", spark_partition_id())
        .repartitionByRange(*GROUP_COLUMNS, "origin")
        .sortWithinPartitions(*GROUP_COLUMNS)
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
        .withColumn("block", monotonically_increasing_id())
    )


def _build_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one row whose ``counts`` serializes each chunk's occurrence count and posting list."""
    doc_chunks = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    chunks = doc_chunks.flatten().dictionary_encode()
    chunk_codes = chunks.indices.to_numpy()
    posting_chunks, doc_indices, _ = arrays.count_pairs(
        chunk_codes, pc.list_parent_indices(doc_chunks).to_numpy()
    )
    # Delta-encode the document indices modulo 2**16; deltas compress far better than raw values.
    deltas = pa.LargeListArray.from_arrays(
        arrays.lengths_to_offsets(np.bincount(posting_chunks)),
        np.diff(doc_indices, prepend=0).astype(np.uint16),
    )
    counts = pa.record_batch(
        {
            "chunk": chunks.dictionary,
            "occurrences": np.bincount(chunk_codes),
            "steps": deltas,
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, counts.schema, options=options) as writer:
        writer.write_batch(counts)
    return docs.select(GROUP_COLUMNS)[:1].append_column(
        "counts", pa.array([sink.getvalue().to_pybytes()])
    )


def _deserialize_counts(counts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(counts.as_py()).read_next_batch()


def _explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, counts in zip(batch["block"], batch["counts"]):
            chunks = _deserialize_counts(counts)["chunk"]
            block_ids = pa.repeat(block, len(chunks))
            positions = np.arange(len(chunks), dtype=np.int32)
            yield pa.record_batch(
                {"block": block_ids, "place": positions, "chunk": chunks}
            )


def _multiply(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Compute one block's term frequencies by multiplying its chunk counts by the chunks' terms.

    ``answers`` holds the terms of the chunks that tokenization changed. A document counts once per
    term, even if several of its chunks contain that term.
    """
    counts = _deserialize_counts(block["counts"][0])
    take_indices = np.arange(len(counts))
    take_indices[answers["place"].to_numpy()] = len(counts) + np.arange(len(answers))
    term_strings = pa.concat_arrays([counts["chunk"], *answers["terms"].chunks]).take(
        take_indices
    )
    lists = pc.split_pattern(
        pc.if_else(pc.equal(term_strings, ""), None, term_strings), " "
    )
    terms = lists.flatten().dictionary_encode()
    chunk_indices = pc.list_parent_indices(lists).to_numpy()

    doc_indices = np.cumsum(counts["steps"].values.to_numpy(), dtype=np.uint16)
    offsets = counts["steps"].offsets.to_numpy()
    term_codes = terms.indices.to_numpy()
    doc_counts = np.diff(offsets)[chunk_indices]
    term_doc_pairs = (
        np.repeat(term_codes, doc_counts),
        doc_indices[arrays.concat_ranges(offsets[chunk_indices], doc_counts)],
    )
    columns = {
        "term": terms.dictionary,
        "documents": np.bincount(arrays.count_pairs(*term_doc_pairs)[0]).astype(
            np.int32
        ),
        "occurrences": np.bincount(
            term_codes, counts["occurrences"].take(chunk_indices)
        ).astype(np.int32),
    }
    lists = {
        name: arrays.to_single_row_list(values) for name, values in columns.items()
    }
    return pa.table({name: block[name] for name in GROUP_COLUMNS} | lists)
