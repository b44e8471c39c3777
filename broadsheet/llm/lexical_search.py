"""Top-k document retrieval for a set of queries, using BM25 in integer arithmetic.

Let N be the number of documents with terms, L their total term count and n the length of the
scored document. A term with document frequency df and term frequency tf contributes

    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + k1 * m)),
    where m = 100 - b + (b n N div L), with k1 in tenths and b in hundredths.

The index is partitioned by document into shards of bounded size, so building it needs no shuffle
and posting lists stay short even for very common terms. Query blocks are joined to the shards, each
shard is searched with ``interval_search``, and only its top documents per query are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from broadsheet.functions.sql import exprs
from broadsheet.llm import arrays
from broadsheet.llm.frames import (
    select_id_and_text,
    lower_ascii,
    checkpoint_and_cleanup,
    text_or_empty,
)
from broadsheet.llm.interval_search import MAX_DOCUMENTS, PostingLists, search_top_k
from broadsheet.operators.joins import estimate_size_bytes, skew_safe_join
from broadsheet.operators.ordering import first_per_group

# A term is a run of ASCII alphanumeric or non-ASCII characters, as a regex and a byte lookup table.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

DEFAULT_TOP_K = 10
SHARD_BYTES = 12 << 20
# Approximate number of terms in a query block.
TERMS_PER_BLOCK = 1 << 15
MAX_BROADCAST_BYTES = 32 << 20

# Documents in a shard are sorted by id. ``holders`` stores the concatenated posting lists as 16-bit
# document indices, and ``repeats`` the corresponding 32-bit term frequencies.
_SHARD_SCHEMA = (
    "doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, terms ARRAY<STRING>, documents ARRAY<INT>, "
    "holders BINARY, repeats BINARY"
)
_LengthNormFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_hundredths: int = 90

    def dampings(
        self, n_documents: int, n_terms: int, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length norm k1 * m per document, using Python integers to avoid overflow."""
        relative_lengths = (
            self.b_hundredths * n_documents * lengths.astype(object) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_hundredths + relative_lengths.astype(np.int64)
        )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index of ``docs`` with one row per shard. Persist it before searching.

    Every row is a separate document, including duplicates and rows with a null id. Texts without
    terms, such as null or empty ones, are skipped. A text larger than ``shard_bytes`` gets its own
    shard. Other columns are ignored, and empty input returns an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch(batches, shard_bytes, MAX_DOCUMENTS):
            yield from _build_shard(batch.sort_by("doc_id"))

    return select_id_and_text(docs).mapInArrow(index_partition, _SHARD_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    bm25_params: Bm25Params = Bm25Params(),
    block_terms: int = TERMS_PER_BLOCK,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive ``score`` per ``item_id``, with their ``rank``.

    ``queries`` has an integer ``item_id`` and a ``text`` of any length, whose terms are deduplicated.
    Rows with the same id, including null, form one query. A query with no indexed terms, such as a
    null or empty text, returns no rows. Ties are broken by ``doc_id``, nulls last. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("A search returns at least one document per query")
    total_terms_sql = "sum(aggregate(lengths, 0L, (total, length) -> total + length))"
    n_documents, n_terms = index.agg(
        *exprs("sum(size(lengths))", total_terms_sql)
    ).first()
    terms = explode(
        regexp_extract_all(lower_ascii(text_or_empty()), lit(TERM_PATTERN), 0)
    )
    query_terms = queries.select(
        col("item_id").cast("long").alias("item_id"), terms.alias("term")
    )
    query_terms = checkpoint_and_cleanup(query_terms.distinct())
    can_broadcast = estimate_size_bytes(query_terms) <= max_broadcast_bytes
    n_blocks = max(1, math.ceil(query_terms.count() / block_terms))

    query_blocks = checkpoint_and_cleanup(
        _with_term_weights(query_terms, index, n_documents or 0, can_broadcast)
        .groupBy(pmod(xxhash64("item_id"), lit(n_blocks)).alias("block"))
        .agg(expr("sort_array(collect_list(struct(item_id, term, weight))) AS asked"))
    )
    shard_blocks = index.withColumn(
        "block", expr(f"explode(sequence(0L, {n_blocks - 1}L))")
    )
    if can_broadcast:
        shard_blocks = shard_blocks.join(broadcast(query_blocks), "block")
    else:
        # Salt the join key. Joining on the block alone would send the whole index to one task.
        n_salts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_blocks = query_blocks.withColumn(
            "lane", expr(f"explode(sequence(0L, {n_salts - 1}L))")
        )
        shard_blocks = shard_blocks.withColumn(
            "lane", expr(f"pmod(xxhash64(doc_ids), {n_salts})")
        )
        shard_blocks = shard_blocks.join(salted_blocks.hint("merge"), ["block", "lane"])

    search_partition = partial(
        _search_shards, partial(bm25_params.dampings, n_documents, n_terms), k
    )
    candidates = shard_blocks.mapInArrow(
        search_partition, "item_id LONG, doc_id LONG, score LONG"
    )
    ranked = first_per_group(candidates, "item_id", "score DESC, doc_id NULLS LAST", k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _with_term_weights(
    query_terms: DataFrame, index: DataFrame, n_documents: int, can_broadcast: bool
) -> DataFrame:
    """Add each term's IDF ``weight`` over all shards, keeping only terms with a positive weight."""
    doc_freqs = index.selectExpr(
        "inline(arrays_zip(terms, documents)) AS (term, documents)"
    )
    if can_broadcast:
        doc_freqs = doc_freqs.join(
            broadcast(query_terms.select("term")), "term", "left_semi"
        )
    idf_sql = (
        f"floor(1000 * ln({2 * n_documents + 2}D / (2 * sum(documents) + 1))) AS weight"
    )
    weights = doc_freqs.groupBy("term").agg(expr(idf_sql))
    return skew_safe_join(query_terms, weights.filter("weight > 0"), "term")


def _build_shard(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, lengths = _split_terms(docs["text"])
    if len(terms) == 0:
        return
    terms = terms.dictionary_encode()
    has_terms = lengths > 0
    term_ids, doc_indices, term_freqs = arrays.count_pairs(
        terms.indices.to_numpy(), arrays.owners(lengths[has_terms])
    )
    columns = {
        "doc_ids": arrays.to_single_row_list(docs["doc_id"].filter(has_terms)),
        "lengths": arrays.to_single_row_list(lengths[has_terms]),
        "terms": arrays.to_single_row_list(
            terms.dictionary.cast(pa.binary()).view(pa.string())
        ),
        "documents": arrays.to_single_row_list(np.bincount(term_ids).astype(np.int32)),
        "holders": [doc_indices.astype("<u2").tobytes()],
        "repeats": [term_freqs.astype("<u4").tobytes()],
    }
    yield pa.record_batch(columns)


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts as a flat array, and the term count of each text."""
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    in_term = IS_TERM_BYTE[data]
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    lengths = np.flatnonzero(in_term & ~continues_term[1:]) + 1 - starts
    terms = arrays.split_bytes(data[in_term], arrays.lengths_to_offsets(lengths))
    return terms, np.diff(np.searchsorted(starts, offsets))


def _search_shards(
    dampings: _LengthNormFn, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards in order, using earlier hits to raise the score thresholds."""
    current_block = top_scores = None
    for batch in batches:
        for row in range(len(batch)):
            shard = {name: batch[name][row] for name in batch.schema.names}
            item_ids, terms, weights = shard["asked"].values.flatten()
            query_ids = item_ids.dictionary_encode(null_encoding="encode")
            if current_block != shard["block"].as_py():
                current_block = shard["block"].as_py()
                top_scores = np.ones((len(query_ids.dictionary), k), np.int64)

            term_ids = (
                pc.index_in(terms, shard["terms"].values).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(term_ids >= 0)
            if len(matched) == 0:
                continue
            postings, list_indices = _load_posting_lists(
                shard, term_ids[matched], weights.to_numpy()[matched], dampings
            )
            terms_per_query = np.bincount(
                query_ids.indices.to_numpy()[matched], minlength=len(top_scores)
            )
            hits = search_top_k(
                postings, list_indices, terms_per_query, top_scores[:, 0], k
            )

            new_scores = np.ones_like(top_scores)
            new_scores[
                hits.queries, arrays.concat_ranges(0, arrays.find_runs(hits.queries)[1])
            ] = hits.scores
            top_scores = np.sort(np.hstack([top_scores, new_scores]))[:, k:]
            id_columns = query_ids.dictionary.take(hits.queries), shard[
                "doc_ids"
            ].values.take(hits.docs)
            yield pa.record_batch(
                [*id_columns, hits.scores], ["item_id", "doc_id", "score"]
            )


def _load_posting_lists(
    shard: dict[str, pa.Scalar],
    term_ids: np.ndarray,
    weights: np.ndarray,
    dampings: _LengthNormFn,
) -> tuple[PostingLists, np.ndarray]:
    """Return the shard's posting lists for ``term_ids``, and the list index of each term id."""
    doc_freqs = shard["documents"].values.to_numpy()
    unique_terms, first_indices, inverse = np.unique(
        term_ids, return_index=True, return_inverse=True
    )
    order = np.argsort(-doc_freqs[unique_terms])
    lengths = doc_freqs[unique_terms[order]]
    posting_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(doc_freqs)[unique_terms[order]], lengths
    )
    doc_indices = np.frombuffer(shard["holders"].as_buffer(), "<u2")[posting_indices]
    term_freqs = np.frombuffer(shard["repeats"].as_buffer(), "<u4")[
        posting_indices
    ].astype(np.int64)
    length_norms = dampings(shard["lengths"].values.to_numpy())[doc_indices]
    saturated_tf = 10**9 * term_freqs // (1000 * term_freqs + length_norms)
    impacts = np.repeat(weights[first_indices[order]], lengths) * saturated_tf
    return PostingLists(lengths, doc_indices, impacts), np.argsort(order)[inverse]
