"""Time-based train/test splits of an event log."""

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from broadsheet.functions.clock import SITE_TIMEZONE, epoch_to_date, start_of_day_epoch
from broadsheet.functions.sql import exprs
from broadsheet.operators.ordering import NumberedRows, number_rows

TEST_DAYS = 30
TRAIN_FRACTION = 0.8
TIME_BUCKET_SECONDS = 3600


def get_event_sort_columns(events: DataFrame) -> list[str]:
    """Return the columns that sort events by time. Redelivered raw lines sort by file and line."""
    tiebreakers = ["log_file", "line_no"] if "line_no" in events.columns else []
    return ["event_time", "event_id", *tiebreakers]


def number_events(events: DataFrame) -> NumberedRows:
    """Sort events by time and add their row number as ``seq``."""
    return number_rows(events, get_event_sort_columns(events), "seq")


def get_holdout_start(
    df: DataFrame,
    days: int = TEST_DAYS,
    time_col: str = "event_time",
    timezone: str = SITE_TIMEZONE,
) -> int | None:
    """Return the epoch second at which the last ``days`` calendar days start, or None if empty."""
    (max_time,) = df.agg(F.max(time_col)).first()
    if max_time is None:
        return None
    return start_of_day_epoch(
        epoch_to_date(max_time, timezone) - timedelta(days=days - 1), timezone
    )


def resolve_holdout_period(
    df: DataFrame,
    days: int = TEST_DAYS,
    time_col: str = "event_time",
    timezone: str = SITE_TIMEZONE,
    last_day: date | str | None = None,
) -> tuple[DataFrame, int]:
    """Return the rows through ``last_day`` and the epoch second at which the last ``days`` start.

    ``last_day`` defaults to the date of the latest row, so one bad timestamp can shift the holdout.
    """
    if last_day is None:
        return df, get_holdout_start(df, days, time_col, timezone) or 0
    end_date = date.fromisoformat(str(last_day)) + timedelta(days=1)
    return df.filter(
        col(time_col) < start_of_day_epoch(end_date, timezone)
    ), start_of_day_epoch(end_date - timedelta(days=days), timezone)


def split_last_days(
    df: DataFrame,
    days: int = TEST_DAYS,
    time_col: str = "event_time",
    timezone: str = SITE_TIMEZONE,
    last_day: date | str | None = None,
) -> DataFrame:
    """Add ``split``: 'test' for the last ``days`` calendar days of the log, else 'train'.

    If ``last_day`` is given, later rows are dropped. The boundaries are literals in epoch seconds,
    which avoids a per-row time zone conversion.
    """
    df, holdout_start = resolve_holdout_period(df, days, time_col, timezone, last_day)
    return df.withColumn("split", assign_split(time_col, holdout_start - 1))


def assign_split(order_col: str, train_cutoff: int) -> Column:
    """Return 'train' up to and including ``train_cutoff``, 'test' after it, and null for null."""
    return expr(
        f"CASE WHEN {order_col} <= {train_cutoff} THEN 'train' "
        f"WHEN {order_col} > {train_cutoff} THEN 'test' END"
    )


def compute_train_size(num_events: int, fraction: float = TRAIN_FRACTION) -> int:
    """Return the number of training events, using exact arithmetic to avoid floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The train fraction must lie between 0 and 1, not {fraction}")
    return math.floor(num_events * Fraction(str(fraction)))


def split_by_fraction(events: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' for exactly the earliest ``fraction`` of all events, else 'test'.

    To avoid a global sort, hourly counts locate the bucket that contains the cutoff, and only the
    events in that bucket are sorted.
    """
    bucket_expr = f"event_time - pmod(event_time, {TIME_BUCKET_SECONDS})"
    bucket_counts = sorted(events.groupBy(expr(bucket_expr)).count().collect())
    remaining = compute_train_size(sum(count for _, count in bucket_counts), fraction)
    bucket_start = 0
    for bucket_start, count in bucket_counts:
        if remaining <= count:
            break
        remaining -= count

    in_cutoff_bucket = f"event_time >= {bucket_start} AND event_time < {bucket_start + TIME_BUCKET_SECONDS}"
    ranked = number_rows(
        events.filter(in_cutoff_bucket), get_event_sort_columns(events), "rank"
    ).rows
    other_events = events.filter(f"NOT ({in_cutoff_bucket})").withColumn(
        "split", assign_split("event_time", bucket_start)
    )
    return other_events.unionByName(
        ranked.withColumn("split", assign_split("rank", remaining)).drop("rank")
    )


def estimate_cutoff(
    events: DataFrame, fraction: float = TRAIN_FRACTION, rank_error: float = 1e-4
) -> DataFrame:
    """Return the approximate ``fraction`` quantile as ``cutoff_time``, with exact split counts.

    The cutoff is inclusive and comes from a mergeable quantile sketch. Events in the same second
    always fall on the same side of it.
    """
    approx_quantile = percentile_approx(
        "event_time", fraction, math.ceil(1 / rank_error)
    )
    (cutoff_time,) = events.agg(approx_quantile).first()
    cutoff_sql = f"bigint({'NULL' if cutoff_time is None else cutoff_time})"
    return events.agg(
        *exprs(
            "count(*) AS events",
            f"{cutoff_sql} AS cutoff_time",
            f"count_if(event_time <= {cutoff_sql}) AS train_events",
            f"count_if(event_time > {cutoff_sql}) AS test_events",
        )
    )
