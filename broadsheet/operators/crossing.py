"""Block nested loop cross join that avoids replicating rows for each pair of partitions.

A shuffle writes a row once for every task that needs it. When most tasks need most rows, shuffle
files grow with the product of the two table sizes. Instead, each table is shuffled once, into
*blocks* on one side and *shards* on the other, which are serialized and stored for the cross join
to read. Each task holds one block in memory and streams a bounded number of shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import ROUNDING_SCALE, TIE_TOLERANCE
from broadsheet.workspace import settle

SHARDS_PER_TASK = 32
# Storing partitions beats shuffling while tasks read at most this multiple of the shuffle volume.
READS_PER_COPY = 16
# Serialized partitions are split into chunks of this size, one per row.
PIECE_BYTES = 1 << 20
# Maximum rows per batch of merged results returned to Spark.
BATCH_ROWS = 1 << 16


def max_part_size(rows: DataFrame) -> int:
    """Return the row count of the largest ``part``."""
    return rows.groupBy("part").count().agg(F.max("count")).first()[0] or 0


def store_parts(
    rows: DataFrame, count: int, pack: Callable[[pa.Table], Any]
) -> DataFrame:
    """Apply ``pack`` to the rows of each ``part`` in ``[0, count)`` and store the pickled result.

    Each part gets its own partition, holding an empty sentinel chunk (``piece`` 0) followed by the
    numbered data chunks.
    """
    chunk_size = PIECE_BYTES

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        # This package's classes are shipped to tasks by value, so plain pickle cannot resolve them.
        data = cloudpickle.dumps(
            pack(pa.Table.from_batches([first_batch, *batches]).drop("part"))
        )
        pa.default_memory_pool().release_unused()
        part_id = first_batch["part"][0].as_py()
        n_chunks = math.ceil(len(data) / chunk_size)
        for chunk_id in range(n_chunks + 1):
            chunk = data[max(chunk_id - 1, 0) * chunk_size : chunk_id * chunk_size]
            yield pa.record_batch([[part_id], [chunk_id], [n_chunks], [chunk]], columns)

    columns = ["part", "piece", "pieces", "data"]
    schema = "part LONG, piece LONG, pieces LONG, data BINARY"
    return settle(
        rows.repartitionById(count, "part").mapInArrow(serialize_partition, schema)
    )


def tasks_per_block(n_shards: int) -> int:
    """Return the number of tasks needed to process one block against all shards."""
    return math.ceil(n_shards / SHARDS_PER_TASK)


def cross_join_parts(
    blocks: DataFrame,
    shards: DataFrame,
    n_tasks: int,
    reduce_fn: Callable[[Any, Iterator[Any]], Iterable[dict | pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cross join stored blocks and shards and apply ``reduce_fn``, using ``n_tasks`` per block."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _reassemble_parts(batches)
        buffered_shards = []
        for is_block, part in parts:
            if is_block:
                remaining_shards = (shard for _, shard in parts)
                yield from map(
                    pa.record_batch,
                    reduce_fn(part, chain(buffered_shards, remaining_shards)),
                )
            else:
                buffered_shards.append(part)
        pa.default_memory_pool().release_unused()

    # Join each chunk only to the other side's sentinel, so it arrives once per block-shard pair.
    return (
        shards.coalesce(n_tasks)
        .alias("shard")
        .crossJoin(blocks.alias("block").hint("shuffle_replicate_nl"))
        .filter("least(shard.piece, block.piece) = 0 AND shard.piece != block.piece")
        .selectExpr(
            "block.piece > 0 AS is_block",
            *(
                f"IF(block.piece > 0, block.{c}, shard.{c}) AS {c}"
                for c in blocks.columns
            ),
        )
        .mapInArrow(reduce_partition, schema)
    )


class TopKAccumulator:
    """Track the running top ``k`` rows by ``score`` for each of the given ``ids``.

    ``floors`` holds a per-id score threshold below which a new row cannot enter the top ``k``.
    """

    def __init__(self, ids: pa.Array, owner: str, tie_breaker: str, k: int):
        self.floors = np.full(len(ids), -np.inf)
        self._ids = ids
        self._owner = owner
        self._tie_breaker = tie_breaker
        self._k = k
        self._rows: list[pa.RecordBatch] = []
        self._ranks = np.zeros(0, np.int32)

    def add(self, candidates: Iterable[dict | pa.RecordBatch]) -> None:
        """Merge candidate rows into the running top ``k``."""
        if not (new_batches := list(filter(len, map(pa.record_batch, candidates)))):
            return
        rows = pa.concat_batches(self._rows + new_batches)
        self._rows = new_batches = []
        group_idx = pc.index_in(rows[self._owner], self._ids)
        scores = rows["score"].to_numpy()
        sort_keys = {
            "owner": group_idx,
            "score": -np.floor(scores * ROUNDING_SCALE + 0.5),
            "tie": rows[self._tie_breaker],
        }
        order = pc.sort_indices(
            pa.record_batch(sort_keys), [(key, "ascending") for key in sort_keys]
        )
        order = order.to_numpy()
        sizes = np.bincount(group_idx, minlength=len(self._ids))
        starts = np.cumsum(sizes) - sizes
        is_full = sizes >= self._k
        ranks = np.arange(1, len(rows) + 1, dtype=np.int32) - starts.astype(
            np.int32
        ).repeat(sizes)
        self.floors[is_full] = (
            scores[order[starts[is_full] + self._k - 1]] - TIE_TOLERANCE
        )
        self._rows, self._ranks = [rows.take(order[ranks <= self._k])], ranks[
            ranks <= self._k
        ]

    def ranked(self) -> Iterator[pa.RecordBatch]:
        """Yield the top rows in batches, with ``rank`` as the last column."""
        for batch in self._rows:
            batch = batch.select(
                [name for name in batch.column_names if name != "rank"]
            )
            yield from pa.table(batch).append_column("rank", [self._ranks]).to_batches(
                BATCH_ROWS
            )


def _reassemble_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, Any]]:
    """Yield ``(is_block, deserialized part)`` once per part, as soon as all its chunks arrive."""
    pending, completed = {}, set()
    for batch in batches:
        metadata = (
            batch.select(["is_block", "part", "piece", "pieces"]).to_pydict().values()
        )
        for is_block, part_id, chunk_id, n_chunks, data in zip(
            *metadata, batch["data"]
        ):
            if (is_block, part_id) in completed:
                continue
            chunks = pending.setdefault((is_block, part_id), {})
            chunks[chunk_id] = data.as_py()
            if len(chunks) == n_chunks:
                completed.add((is_block, part_id))
                yield is_block, cloudpickle.loads(
                    b"".join(map(chunks.pop, sorted(chunks)))
                )
