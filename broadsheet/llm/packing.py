"""Pack tokenized documents into training sequences without unnecessary splits.

`tokenize_and_split` produces pieces, `pack_pieces` assigns each a sequence and offset, and
`assemble_sequences` builds the sequences. `pack_documents` runs all three steps within each input
partition, so no tokens are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from broadsheet.llm import arrays
from broadsheet.llm.bin_completion import pack_bin_completion
from broadsheet.llm.frames import select_id_and_text, checkpoint_and_cleanup
from broadsheet.llm.words import encode_by_word, concat_lists
from broadsheet.operators.joins import spread

MAX_SEQUENCE_TOKENS = 2048
SLAB_BYTES = 40 << 20
WORDS_PER_CALL = 128
SEPARATOR = " ^ "
# Characters that Unicode normalization never composes with a neighbour. All marks sort before "a".
PLAIN_LETTERS, PLAIN_MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", " \n.,;:!?#*$%&"
PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
SEQUENCE_SCHEMA = (
    "ids BINARY, doc_ids ARRAY<LONG>, pieces ARRAY<INT>, offsets ARRAY<LONG>"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian uint32. A null or empty text yields one piece containing only
    ``eos_id``. Every input row gets its own pieces, other columns are ignored and empty input
    returns no rows. ``tokenizer_path`` is a ``tokenizers`` library file. The tokenizer must split
    words on spaces, because each distinct word in a batch is encoded only once.
    """
    split_into_pieces = _make_piece_splitter(
        docs.sparkSession, tokenizer_path, capacity, eos_id
    )
    return select_id_and_text(docs).mapInArrow(split_into_pieces, PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    eos_id: int = 0,
    shard_pieces: int = 2_048,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Build training sequences with their token ``ids``, ``doc_ids``, ``pieces`` and ``offsets``.

    Texts are split as in `tokenize_and_split`, and each partition is packed in shards of about
    ``shard_pieces`` pieces. This packs as tightly as `pack_pieces` unless the input is sorted by
    length.
    """
    split_into_pieces = _make_piece_splitter(
        docs.sparkSession, tokenizer_path, capacity, eos_id
    )

    def flush_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(buffer)
        buffer.clear()
        lengths = shard["length"].to_numpy()
        max_steps = steps_per_piece * max(len(shard), shard_pieces)
        sequence_indices, offsets = _assign_sequences(lengths, capacity, max_steps)
        order = np.lexsort((offsets, sequence_indices))
        piece_counts = np.bincount(sequence_indices)
        sequence_bounds = arrays.lengths_to_offsets(piece_counts)
        for chunk in arrays.slice_by_weight(
            np.bincount(sequence_indices, 4 * lengths), arrays.MAX_BATCH_BYTES
        ):
            rows = order[sequence_bounds[chunk.start] : sequence_bounds[chunk.stop]]
            yield _build_sequence_batch(
                shard.take(rows),
                offsets[rows],
                arrays.lengths_to_offsets(piece_counts[chunk]),
            )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for pieces in split_into_pieces(batches):
            buffer.append(pieces)
            if sum(map(len, buffer)) >= shard_pieces:
                yield from flush_buffer(buffer)
        if buffer:
            yield from flush_buffer(buffer)

    packed = select_id_and_text(docs).mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each piece based on its ``length``.

    Pieces are distributed evenly, regardless of their values, into shards of about ``shard_pieces``,
    and each shard is packed by bin completion. Rounding up wastes less than one sequence in
    thousands per shard. The search uses only lengths, and existing ``sequence_id`` and ``offset``
    columns are replaced. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    rows = checkpoint_and_cleanup(
        rows.withColumn("number", monotonically_increasing_id())
    )
    length = col("row.length").cast("long")
    n_pieces, n_valid = rows.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("number", "ascending")])
        max_steps = steps_per_piece * max(len(shard), shard_pieces)
        sequence_indices, offsets = _assign_sequences(
            shard["length"].to_numpy(), capacity, max_steps
        )
        sequence_ids = (shard["shard"][0].as_py() << 32) + sequence_indices
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shard_id = pmod(xxhash64("number"), lit(max(-(-n_pieces // shard_pieces), 1)))
    assignments = (
        spread(
            rows.select("number", length.alias("length"), shard_id.alias("shard")),
            "shard",
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "number LONG, sequence_id LONG, offset LONG")
    )
    return rows.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _make_piece_splitter(
    spark: SparkSession, tokenizer_path: str, capacity: int, eos_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_word_encoder(Tokenizer.from_str(broadcast_tokenizer.value))
        for batch in arrays.split_batches(batches, limit=SLAB_BYTES):
            for chunk, ids in encode_by_word(batch["text"], encode):
                yield _build_piece_batch(batch["doc_id"][chunk], ids, capacity, eos_id)

    return split_partition


def _assign_sequences(
    lengths: np.ndarray, capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack a shard by bin completion and return each piece's zero-based sequence index and offset."""
    bins = pack_bin_completion(lengths.tolist(), capacity, max_steps)
    piece_counts = np.array([len(bin_lengths) for bin_lengths in bins])
    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    starts = arrays.lengths_to_offsets(packed_lengths)[:-1]
    offsets = starts - np.repeat(
        starts[arrays.lengths_to_offsets(piece_counts)[:-1]], piece_counts
    )
    packed_indices = np.argsort(packed_lengths, kind="stable")[
        np.argsort(np.argsort(lengths, kind="stable"))
    ]
    return arrays.owners(piece_counts)[packed_indices], offsets[packed_indices]


def _build_sequence_batch(
    pieces: pa.RecordBatch, offsets: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    """Build one sequence row from the pieces between each pair of consecutive ``bounds``."""
    data, byte_offsets = arrays.flatten_bytes(pieces["ids"])
    ids = arrays.split_bytes(data, byte_offsets[bounds]).cast(pa.binary())
    piece_columns = pieces["doc_id"], pieces["piece"], offsets
    list_columns = (
        pa.ListArray.from_arrays(bounds.astype(np.int32), values)
        for values in piece_columns
    )
    return pa.record_batch(
        [ids, *list_columns], ["ids", "doc_ids", "pieces", "offsets"]
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Return the run encoder if it matches the word encoder on a probe, else the word encoder."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array(
        [*added_tokens, *(f" The{mark}Ünd{mark * 3}é" for mark in PLAIN_MARKS)]
    )
    can_encode_runs = _encode_runs(tokenizer, probe).equals(
        _encode_words(tokenizer, probe)
    )
    return partial(_encode_runs if can_encode_runs else _encode_words, tokenizer)


def _encode_runs(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode plain words as lowercased runs of letters or marks, which have far lower cardinality."""
    is_plain = pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}{PLAIN_MARKS}]*$")
    data, word_offsets = arrays.flatten_bytes(
        pc.if_else(is_plain, pc.ascii_lower(words), words)
    )
    is_letter = data >= ord("a")
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = (is_letter[1:] != is_letter[:-1]) & np.repeat(
        is_plain, np.diff(word_offsets)
    )[1:]
    boundaries[word_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    runs = arrays.split_bytes(data, boundaries).dictionary_encode()
    ids = _encode_words(tokenizer, runs.dictionary.cast(pa.string())).take(runs.indices)
    return concat_lists(ids, np.searchsorted(boundaries, word_offsets))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, joining words where possible to amortize per-call overhead."""

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def try_encode_joined(texts: list[str]) -> pa.ListArray | None:
        ids = np.array(encode([SEPARATOR.join([*texts, ""])])[0], np.int32)
        separator_positions = np.flatnonzero(ids == separator_ids[0])
        if len(separator_positions) != len(texts):
            return None
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))

    # The separator encodes to a single token only if the tokenizer drops the surrounding spaces.
    (separator_ids,) = encode([SEPARATOR])
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), WORDS_PER_CALL):
        texts = (
            words[start : start + WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = try_encode_joined(texts) if len(separator_ids) == 1 else None
        chunks.append(pa.array(encode(texts), chunks[0].type) if ids is None else ids)
    return pa.concat_arrays(chunks)


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
    tokens = np.insert(
        ids.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_id
    ).astype("<u4")
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = arrays.owners(piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    piece_bytes = arrays.split_bytes(
        tokens.view(np.uint8),
        tokens.itemsize * arrays.lengths_to_offsets(piece_lengths),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": piece_bytes.cast(pa.binary()),
        }
    )
