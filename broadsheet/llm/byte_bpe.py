"""Byte-level byte-pair encoding (BPE) and decoding, using an in-process DuckDB in each task.

Words are exploded into one row per token position. A recursive query joins adjacent tokens to the
merge table and merges each word's leftmost lowest-rank pair until no mergeable pair remains.
Decoding joins ids to their bytes and concatenates them in order. No shuffle is required.

The query runs one iteration per merge, so its cost is quadratic in word length. Long words are
therefore encoded in overlapping windows, which are spliced at a token that both windows share.
The result is exact: the first merge across a boundary between two output tokens would also occur
in a window containing both, and every pair of adjacent tokens comes from a single window.
"""

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from broadsheet.llm import arrays
from broadsheet.llm.frames import select_id_and_text
from broadsheet.llm.words import encode_by_word, concat_lists

# Pre-tokenization pattern used with the rank files; a token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SLAB_BYTES = 20 << 20
ROWS_PER_QUERY = 1 << 18
WINDOW_BYTES, WINDOW_STRIDE = 128, 96

# Each row also stores the next token, which avoids a self-join to form pairs in every iteration.
MERGE_PAIRS_SQL = """
WITH RECURSIVE parts(word, place, token, follower, settled) AS (
    SELECT word, place, token, follower, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN place > spot THEN place - 1 ELSE place END,
           CASE WHEN place = spot + 1 THEN merged ELSE token END,
           CASE WHEN place = spot - 1 THEN merged ELSE follower END,
           spot IS NULL
    FROM parts
    LEFT JOIN (
        SELECT word,
               (min((merged::BIGINT << 32) + place) >> 32)::INT AS merged,
               (min((merged::BIGINT << 32) + place) & 4294967295)::INT AS spot
        FROM parts JOIN merges USING (token, follower)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM spot
)
SELECT word, place, token FROM parts WHERE settled
"""

CONCAT_BYTES_SQL = """
SELECT owner,
       CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY place)) END
FROM positions LEFT JOIN vocabulary USING (token)
GROUP BY owner
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line has a Base64 token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row; null or empty text gives an empty list.

    No special tokens are used. With ``round_trip``, the same task also decodes the ids into
    ``decoded``, which avoids sending them to a second Python worker. Texts and words may have any
    length. Duplicate rows are kept, other columns are ignored and empty input gives empty output.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(_validate_ranks(ranks))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BpeCodec(broadcast_ranks.value)) as codec:
            for batch in arrays.split_batches(batches, limit=SLAB_BYTES):
                for chunk, ids in encode_by_word(batch["text"], codec.encode):
                    decoded = {"decoded": codec.decode(ids)} if round_trip else {}
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk], "ids": ids, **decoded}
                    )

    schema = "doc_id LONG, ids ARRAY<INT>" + (", decoded BINARY" if round_trip else "")
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` to ``decoded`` bytes, which may be invalid UTF-8.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(
        _validate_ranks(ranks)
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BpeCodec(broadcast_ranks.value)) as codec:
            for batch in batches:
                decoded = codec.decode(batch["ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_partition, "doc_id LONG, decoded BINARY")


def _validate_ranks(ranks: Mapping[bytes, int]) -> dict[bytes, int]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return dict(ranks)


class BpeCodec:
    """BPE encoder and decoder backed by a per-task DuckDB with vocabulary and merge tables."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = np.array(list(ranks.values()), np.int32)
        self._sizes = np.zeros(self._ids.max() + 1, np.int64)
        self._sizes[self._ids] = arrays.byte_lengths(self._tokens)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.register(
            "ranks", pa.table({"bytes": self._tokens, "token": self._ids})
        )
        self._db.execute("""
            SET enable_progress_bar = false;
            CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS digits FROM ranks;
            CREATE TABLE merges AS
            SELECT head.token, tail.token AS follower, whole.token AS merged
            FROM (SELECT *, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) whole
            JOIN vocabulary head ON head.digits = whole.digits[:cut]
            JOIN vocabulary tail ON tail.digits = whole.digits[cut + 1:];
            -- The size of a recursive table cannot be estimated, so joins keep their written order.
            SET disabled_optimizers = 'join_order,build_side_probe_side';
            """)

    def close(self) -> None:
        """Close the database connection."""
        self._db.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        chunks = arrays.slice_by_weight(
            arrays.byte_lengths(texts), arrays.MAX_BATCH_BYTES
        )
        word_chunks = (
            map(pretokenize, texts[chunk].to_numpy(zero_copy_only=False))
            for chunk in chunks
        )
        matches = pa.chunked_array(word_chunks, pa.list_(pa.string())).combine_chunks()
        words = matches.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_lists(ids, matches.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = ids.flatten()
        row_idx = arrays.owners(ids.value_lengths().fill_null(0).to_numpy())
        row_parts: list[list[bytes | None]] = [[] for _ in range(len(ids))]
        for start in range(0, len(tokens), ROWS_PER_QUERY):
            chunk = slice(start, start + ROWS_PER_QUERY)
            positions = np.arange(len(row_idx[chunk]), dtype=np.int32)
            token_table = pa.table(
                {"owner": row_idx[chunk], "place": positions, "token": tokens[chunk]}
            )
            self._db.register("positions", token_table)
            for row, part in self._db.execute(CONCAT_BYTES_SQL).fetchall():
                row_parts[row].append(part)
        return pa.array(
            [None if None in parts else b"".join(parts) for parts in row_parts],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = arrays.byte_lengths(words)
        vocab_idx = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        # A word in the vocabulary maps directly to its token, even if no merge sequence produces it.
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        results = [(in_vocab, np.zeros_like(in_vocab), self._ids[vocab_idx[in_vocab]])]
        short_idx = np.flatnonzero((vocab_idx < 0) & (lengths <= WINDOW_BYTES))
        for chunk in arrays.slice_by_weight(lengths[short_idx], ROWS_PER_QUERY):
            word_idx, positions, token_ids = self._contract(
                words.take(short_idx[chunk])
            )
            results.append((short_idx[chunk][word_idx], positions, token_ids))
        long_idx = np.flatnonzero((vocab_idx < 0) & (lengths > WINDOW_BYTES))
        for word_idx, token_ids in zip(
            long_idx, self._encode_long(words.take(long_idx))
        ):
            results.append(
                (
                    np.full(len(token_ids), word_idx),
                    np.arange(len(token_ids)),
                    token_ids,
                )
            )
        word_idx, positions, token_ids = map(np.concatenate, zip(*results))
        offsets = arrays.lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
        ids = np.empty(len(token_ids), np.int32)
        ids[offsets[word_idx] + positions] = token_ids
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_long(self, words: pa.Array) -> Iterator[list[int]]:
        for chunk in arrays.slice_by_weight(arrays.byte_lengths(words), ROWS_PER_QUERY):
            texts = words[chunk].to_pylist()
            windows = {
                text[i : i + WINDOW_BYTES] for text in texts for i in _starts(text)
            }
            cache = self._cuts(windows)
            for text in texts:
                yield [
                    self._ranks[text[a:b]]
                    for a, b in pairwise(self._splice(text, cache))
                ]

    def _splice(self, word: bytes, cache: dict[bytes, list[int]]) -> list[int]:
        """Return a long word's token offsets by splicing the per-window offsets in ``cache``.

        In repetitive text, two windows can be misaligned. The later one is then re-encoded from a
        token boundary of the earlier one, backtracking further each time until they share a token.
        """
        offsets: list[int] = []
        for start in _starts(word):
            end, lookback = start + WINDOW_BYTES, 1
            while True:
                if word[start:end] not in cache:
                    cache |= self._cuts({word[start:end]})
                window_offsets = [start + offset for offset in cache[word[start:end]]]
                shared_spans = set(pairwise(window_offsets)) & set(
                    pairwise(offsets[bisect_left(offsets, start) :])
                )
                if shared_spans or start == 0:
                    break
                lookback *= 2
                start = offsets[max(len(offsets) - 1 - lookback, 0)]
            splice_at = min(shared_spans)[0] if shared_spans else 0
            offsets[bisect_left(offsets, splice_at) :] = window_offsets[
                window_offsets.index(splice_at) :
            ]
        return offsets

    def _cuts(self, windows: set[bytes]) -> dict[bytes, list[int]]:
        """Run the merge query and return the byte offsets of each window's token boundaries."""
        windows = pa.array(list(windows), pa.binary())
        offsets_by_window = {}
        for chunk in arrays.slice_by_weight(
            arrays.byte_lengths(windows), ROWS_PER_QUERY
        ):
            window_idx, positions, token_ids = self._contract(windows[chunk])
            token_lengths = self._sizes[token_ids[np.lexsort((positions, window_idx))]]
            lengths_per_window = np.split(
                token_lengths, np.cumsum(np.bincount(window_idx))[:-1]
            )
            offsets = (
                arrays.lengths_to_offsets(lengths).tolist()
                for lengths in lengths_per_window
            )
            offsets_by_window.update(zip(windows[chunk].to_pylist(), offsets))
        return offsets_by_window

    def _contract(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        data, offsets = arrays.flatten_bytes(words)
        lengths = np.diff(offsets)
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": arrays.owners(lengths).astype(np.int32),
            "place": arrays.concat_ranges(0, lengths).astype(np.int32),
            "token": tokens,
            "follower": next_tokens,
        }
        self._db.register("word_bytes", pa.table(columns))
        return tuple(self._db.execute(MERGE_PAIRS_SQL).fetchnumpy().values())


def _starts(word: bytes) -> range:
    """Return the window start offsets for a long word; each window extends past the previous one."""
    return range(0, len(word) - WINDOW_BYTES + WINDOW_STRIDE, WINDOW_STRIDE)
