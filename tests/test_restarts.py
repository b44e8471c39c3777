"""Tests for failure recovery and idempotency of batch jobs."""

import pytest

from broadsheet.plans import ingestion
from broadsheet.queries import ingestion_sql
from broadsheet.sources.storage import VersionedOutput, VersionedTable
from broadsheet.sources.tables import table_path
from tests.helpers import assert_same_rows, run_sql, stop_before_completing


def versions(spark, path):
    return list(VersionedOutput(spark, str(path)).versions())[::-1]


@pytest.mark.parametrize(
    ("job", "inputs", "table", "statement"),
    [
        (
            ingestion.merge_events,
            ["page_views", "event_lines"],
            "events",
            "MERGE_EVENT_DELIVERY",
        ),
        (
            ingestion.upsert_metadata,
            ["article_meta", "article_files"],
            "metadata",
            "UPSERT_ARTICLE_METADATA",
        ),
    ],
)
def test_ingestion_recovers_from_interruption_and_is_idempotent(
    spark, awkward_site, tmp_path, job, inputs, table, statement
):
    job_args = [
        spark,
        *(table_path(awkward_site, name) for name in inputs),
        str(tmp_path),
    ]
    expected = run_sql(awkward_site, getattr(ingestion_sql, statement))
    with stop_before_completing(table, after=1):
        job(*job_args)
    assert_same_rows(job(*job_args), expected)

    rerun_df = job(*job_args)
    assert_same_rows(rerun_df.drop("outcome"), expected.drop_columns("outcome"))
    assert rerun_df.filter("outcome IN ('inserted', 'updated')").isEmpty()
