"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import clone_session
from broadsheet.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Unlike Parquet's default, this codec also compresses non-repetitive text, such as hashed ids.
COMPACT_CODEC = "zstd"


class _Scope(threading.local):
    """Thread-local holder of the active ``Scratch``. It pickles as empty when shipped to tasks."""

    scratch = None

    def __reduce__(self):
        return type(self), ()


_scope = _Scope()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating their lineage.

    Inside ``temporary_results``, the checkpoint is deleted when that block exits.
    """
    return _scope.scratch.store(rows) if _scope.scratch else _checkpoint(rows)


def settle(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but also delete the upstream shuffle files immediately.

    Spark would otherwise keep them until the driver runs garbage collection, so an iterative job
    could fill the disks.
    """
    return (
        _scope.scratch.store(rows) if _scope.scratch else _checkpoint_and_release(rows)
    )


@contextmanager
def temporary_results() -> Iterator[None]:
    """Scope a job step so that only the outputs it writes remain on disk.

    Results that this thread materializes in the block release their shuffle files immediately and
    are deleted on exit. They must not be read afterwards.
    """
    with Scratch() as scratch, _use_scratch_dir(scratch):
        yield


def only_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``compute`` with ``settle`` and delete its intermediate results."""
    with Scratch() as scratch:
        with _use_scratch_dir(scratch):
            result_df = compute()
        return settle(result_df)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a session that deletes their shuffle files once the rows are written."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return bind_to_session(rows, clone_session(rows.sparkSession, settings))


class Scratch:
    """Context manager that stores temporary results and deletes them on exit.

    It only deletes directories written by its own ``store`` and ``compress`` methods.
    """

    def __init__(self):
        self._written: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.keep_newest(0)

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` like ``settle`` and register the checkpoint for deletion."""
        checkpointed_df = _checkpoint_and_release(rows)
        path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        self._written.append((rows.sparkSession, path))
        return checkpointed_df

    def compress(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Store ``rows`` as Parquet, which is far smaller than a checkpoint.

        Returns the stored DataFrame and its size in bytes.
        """
        spark = rows.sparkSession
        path = new_scratch_path(rows.sparkSession, "scratch")
        self._written.append((spark, path))
        with_shuffle_cleanup(rows).write.parquet(path, compression=COMPACT_CODEC)
        return spark.read.schema(rows.schema).parquet(path), Folder(spark, path).size()

    def keep_newest(self, count: int = 1) -> None:
        """Delete all but the latest ``count`` results. Deleted results must not be read again."""
        while len(self._written) > count:
            spark, path = self._written.pop(0)
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``rows`` to a sibling session, so that further planning uses its configuration."""
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def _checkpoint(rows: DataFrame) -> DataFrame:
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _checkpoint_and_release(rows: DataFrame) -> DataFrame:
    checkpointed_df = _checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def _use_scratch_dir(scratch: Scratch) -> Iterator[None]:
    previous_scratch, _scope.scratch = _scope.scratch, scratch
    try:
        yield
    finally:
        _scope.scratch = previous_scratch


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="broadsheet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
