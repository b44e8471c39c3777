"""Tests for streaming jobs with out-of-order rows, multiple batches and restarts."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from broadsheet.queries import ingestion_sql, streams_sql
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import SCHEMAS, table_path
from broadsheet.streaming import ingestion
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

STREAMED_TABLES = ("page_views", "event_lines", "served_lists")


def write_input_batch(
    source_dir: str, input_dir: Path, start_fraction: float, end_fraction: float
) -> None:
    """Write a slice of each streamed table's randomly ordered rows to ``input_dir``.

    Static tables are written in full with the first batch.
    """
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        table_dir = Path(table_path(str(input_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in STREAMED_TABLES:
            permutation = random.Random(name).sample(range(len(table)), len(table))
            batch_indices = permutation[
                int(start_fraction * len(table)) : int(end_fraction * len(table))
            ]
            pq.write_table(
                table.take(batch_indices), table_dir / f"{start_fraction}.parquet"
            )
        elif start_fraction == 0:
            pq.write_table(table, table_dir / "all.parquet")


def test_stream_ingests_event_files_as_they_arrive(spark, awkward_site, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    files = run_sql(
        awkward_site,
        """SELECT file_name, string_agg(raw_line || chr(10), '' ORDER BY line_no)
        FROM event_lines GROUP BY 1 ORDER BY 1 DESC""",
    )
    job = ingestion.follow_event_files(
        spark, str(input_dir), f"{tmp_path}/out", every="1 second"
    )
    manifest = VersionedTable(spark, f"{tmp_path}/out/manifest")
    try:
        for file_name, contents in zip(*files.to_pydict().values()):
            (input_dir / f"{file_name}._COPYING_").write_text(contents)
            (input_dir / f"{file_name}._COPYING_").rename(input_dir / file_name)
            deadline = time.monotonic() + 120
            while not (
                manifest.latest()
                and (file_name,) in collect_sorted_rows(manifest.read(), "file_name")
            ):
                assert time.monotonic() < deadline and not job.queries[
                    0
                ].awaitTermination(1)
    finally:
        job.stop()

    assert_same_rows(job.read(), run_sql(awkward_site, streams_sql.STREAM_EVENT_FILES))
    rejected_df = VersionedTable(spark, f"{tmp_path}/out/rejected_lines").read()
    assert_same_rows(
        rejected_df, run_sql(awkward_site, ingestion_sql.EVENT_LINE_REJECTS)
    )
