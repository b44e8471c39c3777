"""Shuffle packed vector blocks between tasks during iterative training.

Shuffling one row per vector in each step would spend most of the time sorting and converting IDs.
Training therefore resolves IDs once. After that, the matrix entries stay in their partitions and
only vector packets are shuffled between steps, in an order known to both sender and receiver.
"""

import pickle
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, cycle, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.functions.vectors import from_matrix, to_matrix
from broadsheet.session import clone_session
from broadsheet.workspace import Scratch, bind_to_session, settle

# Training loops checkpoint to free their shuffle files before the files exceed this size.
MAX_SHUFFLED_BYTES = 4 << 30
# Approximate number of values per chunk when sending and receiving vectors.
MAX_CHUNK_VALUES = 1 << 19
# Task input up to this size is delivered in one batch, which allows a simpler query plan.
MAX_UNCHUNKED_BYTES = 16 << 20
# Number of Arrow batches with unencoded strings held at once while partitioning matrix entries.
TEXT_BATCHES = 10

_ARROW_RECORD_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("task", pa.int32()),
        # Sort key for a task's records of the same kind. For packets, this is the sender ID.
        ("number", pa.int32()),
        # Sort key for packets from the same sender.
        ("piece", pa.int32()),
        ("data", pa.binary()),
        # Used by 'vector' records, the unpacked input and output rows of a training loop.
        ("side", pa.string()),
        ("id", pa.string()),
        ("factors", pa.list_(pa.float64())),
    ]
)
RECORD_SCHEMA = from_arrow_schema(_ARROW_RECORD_SCHEMA)


class Inbox(NamedTuple):
    """A task's input for one step: batches of ``packets`` and all non-packet ``records``."""

    records: pa.Table
    packets: Iterator[pa.Table]

    def vectors(self, dim: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(row slice, vectors)`` for each chunk of packets, ordered by sender."""
        offset = 0
        for packets in self.packets:
            chunk = receive_vectors(packets, dim)
            yield slice(offset, offset + len(chunk)), chunk
            offset += len(chunk)

    def all_vectors(self, count: int, dim: int) -> np.ndarray:
        """Collect all ``count`` vectors from the packets into one matrix."""
        vectors = np.empty((count, dim))
        for row_slice, chunk in self.vectors(dim):
            vectors[row_slice] = chunk
        return vectors


StepFunction = (
    Callable[[pa.Table], Iterable[pa.Table]] | Callable[[Inbox], Iterable[pa.Table]]
)
MaterializeFunction = Callable[[DataFrame], DataFrame]


def task_id_sql(columns: str, num_tasks: int) -> str:
    """Return a SQL expression that hashes the key columns to a task ID."""
    return f"int(pmod(xxhash64({columns}), {num_tasks}))"


class TrainingTasks:
    """Run the tasks of a training loop with cached per-task state from ``build_state_record``.

    State records are shuffled once and cached in their partitions until this object is garbage
    collected. If an executor is lost, its partitions are reloaded from the checkpoint.

    The loop's shuffles are fixed, so adaptive execution is disabled: it would replan the whole
    chain after each step with no effect. ``step_bytes`` is the estimated shuffle size per step.

    Each step receives a single table of records, or an ``Inbox`` if ``in_pieces`` is set.
    """

    def __init__(
        self,
        state_df: DataFrame,
        count: int,
        step_bytes: int = 0,
        store: MaterializeFunction = settle,
        in_pieces: bool = False,
    ):
        self._in_pieces = in_pieces
        self._is_streamed = in_pieces and step_bytes > count * MAX_UNCHUNKED_BYTES
        self._count = count
        self._stretch = max(1, MAX_SHUFFLED_BYTES // max(step_bytes, 1))
        stored_df = store(
            state_df.selectExpr("task AS owner", "kind AS sort", "data AS content")
        )
        spark_conf = {"spark.sql.adaptive.enabled": "false"}
        if self._is_streamed:
            spark_conf["spark.sql.execution.arrow.maxBytesPerBatch"] = str(
                8 * MAX_CHUNK_VALUES
            )
        self._session = clone_session(stored_df.sparkSession, spark_conf)
        self._resident = (
            bind_to_session(stored_df, self._session)
            .repartitionById(count, "owner")
            .persist()
        )
        weakref.finalize(self, self._resident.unpersist).atexit = False

    def run(
        self,
        records_df: DataFrame,
        steps: Iterable[StepFunction],
        state_kinds: Sequence[str] = (),
        store: MaterializeFunction = settle,
    ) -> DataFrame:
        """Apply ``steps`` to materialized records and materialize the result with ``store``.

        Only one checkpoint interval's files are kept on disk, regardless of the number of steps.
        """
        spark = records_df.sparkSession
        steps = list(steps)
        checkpoint_interval = self._stretch
        state_kinds = list(islice(cycle(state_kinds), len(steps)))
        with Scratch() as scratch:
            while len(steps) > checkpoint_interval:
                records_df = scratch.store(
                    self.chain(
                        records_df,
                        steps[:checkpoint_interval],
                        state_kinds[:checkpoint_interval],
                    )
                )
                scratch.keep_newest()
                steps, state_kinds = (
                    steps[checkpoint_interval:],
                    state_kinds[checkpoint_interval:],
                )
            return bind_to_session(
                store(self.chain(records_df, steps, state_kinds)), spark
            )

    def chain(
        self,
        records_df: DataFrame,
        steps: Iterable[StepFunction],
        state_kinds: Sequence[str] = (),
    ) -> DataFrame:
        """Chain ``steps``, shuffling records to their tasks before each one.

        ``state_kinds`` is cycled to select the single kind of state record each step receives.
        """
        state_dfs = [
            self._resident.where(col("sort") == kind) for kind in state_kinds
        ] or [self._resident]
        current_df = bind_to_session(records_df, self._session)
        for step, state_df in zip(steps, cycle(state_dfs)):
            current_df = (self._stream if self._is_streamed else self._deliver)(
                current_df, step, state_df
            )
        return current_df

    def _deliver(
        self, records_df: DataFrame, step: StepFunction, state_df: DataFrame
    ) -> DataFrame:
        in_pieces = self._in_pieces

        def run_step(incoming: pa.Table, state: pa.Table) -> pa.Table:
            tables = [
                _ARROW_RECORD_SCHEMA.empty_table(),
                incoming,
                state.rename_columns(["task", "kind", "data"]),
            ]
            inbox = pa.concat_tables(tables, promote_options="permissive").cast(
                _ARROW_RECORD_SCHEMA
            )
            if in_pieces:
                inbox = Inbox(
                    inbox.filter(pc.not_equal(inbox["kind"], "packet")), iter([inbox])
                )
            outputs = [table.combine_chunks() for table in step(inbox) if len(table)]
            return pa.concat_tables(outputs or [_ARROW_RECORD_SCHEMA.empty_table()])

        grouped = records_df.repartitionById(self._count, "task").groupBy("task")
        return grouped.cogroup(state_df.groupBy("owner")).applyInArrow(
            run_step, RECORD_SCHEMA
        )

    def _stream(
        self, records_df: DataFrame, step: StepFunction, state_df: DataFrame
    ) -> DataFrame:
        """Like ``_deliver``, but sort in Spark so that Python holds only a few packets at once."""

        def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for inbox in _iter_inboxes(batches):
                for table in step(inbox):
                    yield from filter(len, table.to_batches())
            pa.default_memory_pool().release_unused()

        missing_fields = (
            field for field in RECORD_SCHEMA if field.name not in records_df.columns
        )
        state_columns = {"kind": "sort", "task": "owner", "data": "content"}
        # No rows match, so the full join acts as a union that avoids shuffling the cached state.
        never_matches = expr("task = owner AND kind < sort AND kind > sort")
        return (
            records_df.withColumns(
                {field.name: lit(None).cast(field.dataType) for field in missing_fields}
            )
            .repartitionById(self._count, "task")
            .join(state_df.hint("shuffle_hash"), never_matches, "full")
            .withColumns(
                {
                    name: coalesce(name, state_col)
                    for name, state_col in state_columns.items()
                }
            )
            .select(RECORD_SCHEMA.names)
            .sortWithinPartitions("task", col("kind") == "packet", "number", "piece")
            .mapInArrow(run_step, RECORD_SCHEMA)
        )


def _iter_inboxes(batches: Iterator[pa.RecordBatch]) -> Iterator[Inbox]:
    """Yield one inbox per task. Records must be sorted by task, with packets last."""

    def iter_segments() -> Iterator[tuple[int, int, pa.Table]]:
        for batch in batches:
            table = pa.table(batch).cast(_ARROW_RECORD_SCHEMA)
            keys = (
                2 * table["task"].to_numpy()
                + pc.equal(table["kind"], "packet").to_numpy()
            )
            for key, start, size in zip(
                *np.unique(keys, return_index=True, return_counts=True)
            ):
                yield key // 2, key % 2, table.slice(start, size)

    for _, task_segments in groupby(iter_segments(), lambda segment: segment[0]):
        non_packets = [_ARROW_RECORD_SCHEMA.empty_table()]
        first_packets = []
        for _, is_packet, table in task_segments:
            (first_packets if is_packet else non_packets).append(table)
            if is_packet:
                break
        yield Inbox(
            pa.concat_tables(non_packets),
            chain(first_packets, (table for *_, table in task_segments)),
        )


def pieces(count: int, dim: int) -> Iterator[slice]:
    """Return slices that split ``count`` vectors into chunks of bounded size."""
    chunk_size = max(1, MAX_CHUNK_VALUES // dim)
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def dictionary_encode_batches(
    batches: Iterator[pa.RecordBatch],
) -> tuple[dict[str, np.ndarray], dict[str, pa.Array]]:
    """Return the columns as NumPy arrays, plus a sorted dictionary for each string column.

    Strings are replaced by dictionary indices as batches arrive, to avoid holding a copy per row.
    """
    column_chunks = {}
    dictionaries = {}
    batches = iter(batches)
    while batch_group := list(islice(batches, TEXT_BATCHES)):
        table = pa.Table.from_batches(batch_group)
        for name, column in zip(table.column_names, table.columns):
            if column.type in (pa.string(), pa.large_string()):
                dictionary = dictionaries.get(name, pa.array([], column.type))
                dictionaries[name] = pc.unique(
                    pa.chunked_array([dictionary, *column.chunks])
                )
                column = pc.index_in(column, dictionaries[name])
            column_chunks.setdefault(name, []).append(column.to_numpy().copy())
    columns = {
        name: np.concatenate(column_chunks.pop(name)) for name in list(column_chunks)
    }
    for name, dictionary in dictionaries.items():
        dictionaries[name] = dictionary.sort()
        columns[name] = pc.index_in(dictionary, dictionaries[name]).to_numpy()[
            columns[name]
        ]
    pa.default_memory_pool().release_unused()
    return columns, dictionaries


def filter_by_kind(inbox: pa.Table, *kinds: str) -> pa.Table:
    """Return the records whose kind is in ``kinds``."""
    return inbox.filter(pc.is_in(inbox["kind"], pa.array(kinds)))


def records(kind: str, **columns: Sequence) -> pa.Table:
    """Build records of the given kind, filling unspecified columns with nulls."""
    num_rows = len(columns["task"])
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _ARROW_RECORD_SCHEMA
    }
    return pa.table(
        {**null_columns, "kind": [kind] * num_rows, **columns}, _ARROW_RECORD_SCHEMA
    )


def build_state_record(kind: str, task_id: int, values: tuple) -> pa.Table:
    """Serialize a task's state arrays into a single record."""
    return records(kind, task=[task_id], data=[pickle.dumps(tuple(values))])


def kept(inbox: pa.Table, kind: str) -> Iterator[tuple[int, tuple]]:
    """Yield the task ID and values saved by ``build_state_record``, if the task has any."""
    for index in pc.indices_nonzero(
        pc.equal(inbox["kind"], kind).combine_chunks()
    ).to_pylist():
        yield inbox["task"][index].as_py(), pickle.loads(
            inbox["data"][index].as_buffer()
        )


def build_packets(
    sender: int, receivers: np.ndarray, vectors: np.ndarray, chunk_index: int = 0
) -> pa.Table:
    """Build one packet per task in ``receivers``, a sorted array with one entry per vector.

    The packets share memory with ``vectors``, which must not be modified afterwards. A task that
    sends multiple chunks in one step must number them with ``chunk_index``.
    """
    task_ids, starts = np.unique(receivers, return_index=True)
    offsets = pa.array(np.append(starts, len(vectors)) * vectors[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(vectors))]
    data = pa.Array.from_buffers(pa.binary(), len(task_ids), buffers)
    sort_keys = {"number": [sender] * len(data), "piece": [chunk_index] * len(data)}
    return records("packet", task=task_ids, **sort_keys, data=data)


def receive_vectors(inbox: pa.Table, dim: int) -> np.ndarray:
    """Concatenate the vectors from all packets in sender order, copying the data only once."""
    indices = pc.indices_nonzero(pc.equal(inbox["kind"], "packet"))
    sort_keys = [
        inbox[column].take(indices).to_numpy() for column in ("piece", "number")
    ]
    indices = indices.to_numpy()[np.lexsort(sort_keys)]
    sizes = pc.binary_length(inbox["data"]).take(indices).to_numpy()
    buffer = np.empty(sizes.sum(), np.uint8)
    for index, size, end in zip(indices, sizes, np.cumsum(sizes)):
        buffer[end - size : end] = np.frombuffer(
            inbox["data"][index].as_buffer(), np.uint8
        )
    return buffer.view(float).reshape(-1, dim)


def unpack_matrices(buffers: Iterable[bytes], dim: int) -> np.ndarray:
    """Deserialize packed matrices and stack them vertically."""
    return np.frombuffer(b"".join(buffers)).reshape(-1, dim)


def take_vectors(inbox: pa.Table, indices: pa.Array, dim: int) -> np.ndarray:
    """Gather the ``factors`` of the vector rows at ``indices`` without an extra full copy."""
    if indices.null_count:
        raise ValueError("The model lacks the reader or the article of a cell")
    vectors = np.empty((len(indices), dim))
    indices = indices.to_numpy()
    offset = 0
    for factors in inbox["factors"].chunks:
        rows = np.flatnonzero((indices >= offset) & (indices < offset + len(factors)))
        if len(rows):
            vectors[rows] = to_matrix(factors.take(indices[rows] - offset))
        offset += len(factors)
    return vectors


def build_vector_rows(
    task_id: int, sides: Sequence[str], ids: pa.Array, vectors: np.ndarray
) -> pa.Table:
    """Convert a matrix to 'vector' records, one per row."""
    factors = from_matrix(vectors)
    return records(
        "vector", task=[task_id] * len(ids), side=sides, id=ids, factors=factors
    )
