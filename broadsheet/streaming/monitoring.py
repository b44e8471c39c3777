"""Streaming metrics for site traffic and served recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.clock import local_date
from broadsheet.functions.sql import exprs
from broadsheet.operators.interactions import USER_ITEM_KEY
from broadsheet.operators.joins import union_all
from broadsheet.sources.keyed import KeyedTable
from broadsheet.streaming.inputs import stream_table
from broadsheet.streaming.runner import (
    Running,
    added_to,
    first_arrivals,
    start_batches,
    stored_rows,
)

CLICK_WINDOW_SECONDS = 86_400


def follow_daily_stats(
    spark: SparkSession, events: str, output: str, every: str | None = None
) -> Running:
    """Maintain exact distinct counts of events, users and articles in ``daily_stats``.

    Late-arriving rows update the counts of past days.
    """
    table = KeyedTable(spark, f"{output}/daily_stats", "local_date")
    unpivot_expr = """stack(3,
        nvl2(doc_id, 'article_event', 'other_event'), string(event_id),
        'user', user_id,
        'article', doc_id
    ) AS (kind, id)"""
    distinct_ids_df = first_arrivals(
        stream_table(spark, events, "page_views")
        .withColumn("local_date", local_date("event_time"))
        .selectExpr("local_date", unpivot_expr)
        .filter("id IS NOT NULL")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.selectExpr(
            "local_date",
            "bigint(kind IN ('article_event', 'other_event')) AS events",
            "bigint(kind = 'article_event') AS article_events",
            "bigint(kind = 'user') AS users",
            "bigint(kind = 'article') AS articles",
        )
        table.upsert_once(added_to(table, increments_df), table.by, batch_id=batch_id)

    return start_batches(distinct_ids_df, process_batch, table, every)


def follow_list_ctr(
    spark: SparkSession,
    served_lists: str,
    events: str,
    output: str,
    window_seconds: int = CLICK_WINDOW_SECONDS,
    every: str | None = None,
) -> Running:
    """Maintain each recommender's daily click-through rate in ``list_ctr``.

    An impression counts as clicked if the user opened the article within ``window_seconds`` after
    it was served.
    """
    impression_key = [*USER_ITEM_KEY, "recommender", "served_time"]
    ctr_key = ["recommender", "local_date"]
    ctr_table = KeyedTable(spark, f"{output}/list_ctr", *ctr_key)
    impressions_table = KeyedTable(spark, f"{output}/impressions", *impression_key)
    outcomes_df = _compute_impression_outcomes(
        stream_table(spark, served_lists, "served_lists"),
        stream_table(spark, events, "page_views"),
        window_seconds,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = stored_rows(impressions_table, batch_df)
        increments_df = (
            batch_df.selectExpr("*", "1L AS impressions")
            .unionByName(previous_df.selectExpr("*", "-1L AS impressions"))
            .withColumn("local_date", local_date("served_time"))
            .selectExpr(
                *ctr_key, "impressions", "IF(is_clicked, impressions, 0) AS clicked"
            )
        )
        totals_df = added_to(ctr_table, increments_df).selectExpr(
            "*", "clicked / impressions AS ctr"
        )
        ctr_table.upsert_once(totals_df, ctr_key, batch_id=batch_id)
        impressions_table.upsert_once(batch_df, impression_key, batch_id=batch_id)

    return start_batches(outcomes_df, process_batch, ctr_table, every)


def _compute_impression_outcomes(
    served_df: DataFrame, clicks_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Return impressions with an ``is_clicked`` flag, re-emitted whenever it may have changed.

    Time is bucketed into periods of ``window_seconds``. An impression is clicked if the last click
    in its own period is at or after it, or the first click in the next period is within the window.
    The state therefore holds only two click timestamps per user, article and period, and clicks
    never need to be joined to impressions.
    """
    impressions_df = served_df.selectExpr(
        *USER_ITEM_KEY,
        f"served_time DIV {window_seconds} AS period",
        "struct(recommender, served_time) AS shown",
    )
    click_periods_expr = f"""stack(2,
        event_time DIV {window_seconds}, event_time, NULL,
        event_time DIV {window_seconds} - 1, NULL, event_time
    ) AS (period, own_click, next_click)"""
    is_clicked = (
        f"own_click >= served_time OR next_click <= served_time + {window_seconds}"
    )
    return (
        union_all(
            [
                impressions_df,
                clicks_df.filter("doc_id IS NOT NULL").selectExpr(
                    *USER_ITEM_KEY, click_periods_expr
                ),
            ]
        )
        .groupBy(*USER_ITEM_KEY, "period")
        .agg(
            *exprs(
                "collect_set(shown) AS shown",
                "max(own_click) AS own_click",
                "min(next_click) AS next_click",
            )
        )
        .selectExpr("*", "inline(shown)")
        .selectExpr(
            *USER_ITEM_KEY,
            "recommender",
            "served_time",
            f"({is_clicked}) IS TRUE AS is_clicked",
        )
    )
