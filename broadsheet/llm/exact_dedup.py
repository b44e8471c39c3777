"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each distinct chunk gets an ID that is
checked against its bytes to rule out hash collisions. A text's recipe is the ordered list of its
chunk IDs, so two texts are equal if and only if their recipes are. Chunk bytes are shuffled once,
after map-side deduplication; later stages shuffle only recipes. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from broadsheet.llm.frames import (
    evaluate_once,
    select_id_and_text,
    select_surviving_rows,
    lower_ascii,
    checkpoint_and_cleanup,
    text_or_empty,
)
from broadsheet.operators.joins import skew_safe_join

# Matches a sentence or line with its terminator, or 512 characters of a longer one.
SENTENCE_PATTERN = r"[^.\n]{1,512}[.\n]?|[.\n]"
MEAN_CHUNK_SENTENCES = 16
MAX_CHUNK_SENTENCES = 64
MAX_BROADCAST_BYTES = 8 << 20


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's largest ID),
    ``group_size``, ``kept`` and ``text_sha256`` of the lowercased text. Null and empty texts form
    one group. Exactly one row per group is kept, even if that row is duplicated. Non-null IDs take
    precedence over null IDs. ``fingerprint_bits`` only affects how many hash collisions have to be
    resolved by comparing chunk bytes.
    """
    texts = select_id_and_text(docs).select(
        "doc_id", lower_ascii(col("text")).alias("text")
    )
    chunks = (
        texts.withColumn("text_sha256", sha2("text", 256))
        .select(
            "doc_id", "text_sha256", posexplode_outer(split_into_chunks(col("text")))
        )
        .toDF("doc_id", "text_sha256", "place", "chunk")
        .withColumn("fingerprint", shiftright(xxhash64("chunk"), 64 - fingerprint_bits))
    )
    resolved_chunks = chunks.join(
        _resolve_hash_collisions(chunks), ["fingerprint", "chunk"], "left"
    )
    chunk_ref = struct(
        "place", "fingerprint", coalesce("variant", lit(0)).alias("variant")
    )
    recipes = checkpoint_and_cleanup(
        resolved_chunks.groupBy("doc_id", "text_sha256").agg(
            sort_array(collect_set(chunk_ref)).alias("recipe"),
            count_if(col("place") == 0).alias("copies"),
        )
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    exploded = _explode_copies(skew_safe_join(recipes, groups, "recipe", "left"))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("copy") == 0)
    return exploded.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that `find_exact_duplicates` keeps, with all their columns."""
    keys_to_keep = (
        find_exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    )
    return select_surviving_rows(
        docs, sha2(lower_ascii(text_or_empty()), 256), keys_to_keep
    )


def split_into_chunks(text: Column) -> Column:
    """Split ``text`` after each sentence whose hash is a multiple of `MEAN_CHUNK_SENTENCES`.

    Boundaries depend on content, so an edit changes only nearby chunks. A chunk has at most
    `MAX_CHUNK_SENTENCES` sentences, and an empty text yields one empty chunk.
    """

    def chunk_sentences(sentences: Column) -> Column:
        last_index = greatest(size(sentences) - 1, lit(0))

        def is_boundary(index: Column) -> Column:
            return (index == last_index) | (
                xxhash64(get(sentences, index)) % MEAN_CHUNK_SENTENCES == 0
            )

        def build_chunk(start: Column, end: Column) -> Column:
            indices = sequence(start, least(end, start + MAX_CHUNK_SENTENCES - 1))
            return array_join(
                transform(indices, lambda index: get(sentences, index)), ""
            )

        def split_segment(prev_end: Column, end: Column) -> Column:
            starts = sequence(
                coalesce(prev_end + 1, lit(0)), end, lit(MAX_CHUNK_SENTENCES)
            )
            return transform(starts, lambda start: build_chunk(start, end))

        def split_at_boundaries(ends: Column) -> Column:
            return flatten(
                transform(ends, lambda end, i: split_segment(get(ends, i - 1), end))
            )

        return evaluate_once(
            F.filter(sequence(lit(0), last_index), is_boundary), split_at_boundaries
        )

    return evaluate_once(
        regexp_extract_all(text, lit(SENTENCE_PATTERN), 0), chunk_sentences
    )


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Assign ``variant`` numbers, in sort order, to distinct chunks that share a fingerprint.

    The first chunk of each fingerprint is implicitly variant 0 and is omitted from the result.
    """
    collisions = checkpoint_and_cleanup(
        chunks.groupBy("fingerprint")
        .agg(collect_set("chunk").alias("contents"))
        .filter(size("contents") > 1)
        .select(
            "fingerprint", posexplode(sort_array("contents")).alias("variant", "chunk")
        )
        .filter("variant > 0")
    )
    estimated_bytes = collisions.agg(F.sum(octet_length("chunk") + 64)).first()[0] or 0
    return (
        broadcast(collisions) if estimated_bytes <= MAX_BROADCAST_BYTES else collisions
    )


def _explode_copies(df: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to keep the arrays small."""
    last_index = col("copies") - 1
    blocks = df.withColumn("first", explode(sequence(lit(0), last_index, lit(block))))
    copy_indices = sequence("first", least(last_index, col("first") + block - 1))
    return blocks.withColumn("copy", explode(copy_indices))
