"""Exactly-once incremental file loading at any scale, with support for retracting loaded files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from broadsheet.operators.joins import broadcast_if_small, skew_safe_join
from broadsheet.sources.storage import COMMIT_MARKER, VersionedTable
from broadsheet.workspace import materialize

# Loads the given files under the given run number and returns their manifest entries.
LoadFn = Callable[[DataFrame, int], DataFrame]


class IncrementalTable(VersionedTable):
    """A table that is appended to on each run and whose rows identify their source file."""

    def enter(
        self, df: DataFrame, run_no: int, withdrawn_df: DataFrame | None = None
    ) -> None:
        """Append a run's rows and delete those of withdrawn files, atomically and idempotently.

        ``withdrawn_df`` holds the file key columns and the ``run_no`` that loaded each file. Parts
        written before the earliest of those runs are not read, so retracting recent files is cheap.
        """
        if self.is_current(run_no=run_no):
            return
        (min_run_no,) = (
            (None,)
            if withdrawn_df is None
            else withdrawn_df.agg(F.min("run_no")).first()
        )
        if min_run_no is None:
            self.upsert(df, [], run_no=run_no)
            return
        version = self.current()
        file_keys_df = broadcast_if_small(withdrawn_df.drop("run_no"))
        older_parts = [
            part
            for part in version.notes["parts"]
            if self._last_run_in(part) < min_run_no
        ]
        newer_df = self._read_version(version, skip=len(older_parts))
        retained_df = skew_safe_join(
            newer_df, file_keys_df, file_keys_df.columns, "left_anti"
        )
        self._add_part(df.unionByName(retained_df), older_parts, {"run_no": run_no})

    def _last_run_in(self, part: dict) -> int:
        return self._folder.read_note(f"{part['name']}/{COMMIT_MARKER}")["run_no"]


class Manifest(IncrementalTable):
    """A table with one row per loaded file, including the ``run_no`` that loaded it.

    A run first persists the list of files it plans to load and commits them to the manifest last.
    An interrupted run is retried with the same run number and files, even if more have arrived
    since. An output that records its latest run number can therefore detect a replayed run.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = ("file_name",)
    ):
        super().__init__(spark, path)
        self._key, self._planned = list(key), VersionedTable(
            spark, f"{self.path}/planned"
        )
        self._withdrawn = VersionedTable(spark, f"{self.path}/withdrawn")

    def last_run(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        version = self.latest()
        return version.notes["run_no"] if version else 0

    def load_new(self, files_df: DataFrame, load_fn: LoadFn) -> None:
        """Complete any interrupted run, then load the files that are not yet in the manifest.

        Nothing is written if there are no new files, except that the first run creates the outputs.
        """
        self._finish(load_fn)
        if self.last_run():
            files_df = materialize(files_df.join(self.read(), self._key, "left_anti"))
            if files_df.isEmpty():
                return
        self._planned.write(files_df, run_no=self.last_run() + 1)
        self._finish(load_fn)

    def load_changed(
        self, files_df: DataFrame, load_fn: LoadFn, drop_missing: bool = False
    ) -> None:
        """Like ``load_new``, but also reload each file that differs from its manifest entry.

        The stale entries are reported by ``withdrawn``. With ``drop_missing``, so are the entries
        of files that are absent from ``files_df``.
        """
        self._finish(load_fn)
        if not self.last_run():
            self.load_new(files_df, load_fn)
            return
        manifest_df = self.read()
        changed_df = materialize(
            files_df.join(manifest_df, files_df.columns, "left_anti")
        )
        stale_df = manifest_df.join(changed_df, self._key, "left_semi")
        if drop_missing:
            stale_df = stale_df.union(
                manifest_df.join(files_df, self._key, "left_anti")
            )
        stale_df = materialize(stale_df.select(*self._key, "run_no"))
        if changed_df.isEmpty() and stale_df.isEmpty():
            return
        self._withdrawn.write(stale_df)
        self._planned.write(changed_df, run_no=self.last_run() + 1, withdraws=True)
        self._finish(load_fn)

    def withdrawn(self) -> DataFrame | None:
        """Return the entries whose records the current run retracts, or None if it only appends."""
        return (
            self._withdrawn.read() if self._planned.is_current(withdraws=True) else None
        )

    def _finish(self, load_fn: LoadFn) -> None:
        """Execute the planned run if it has not been committed yet."""
        run_no = self.last_run() + 1
        if self._planned.is_current(run_no=run_no):
            entries_df = load_fn(self._planned.read(), run_no).withColumn(
                "run_no", lit(run_no)
            )
            self.enter(entries_df, run_no, self.withdrawn())
