"""Data profiling reports for a click log.

Exact distinct counts shuffle on both the group key and the counted value, so a hot user,
article or day is distributed across all tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from broadsheet.functions.clock import epoch_to_date, local_date
from broadsheet.functions.sql import exprs
from broadsheet.operators.joins import skew_safe_join, fill_missing_groups
from broadsheet.operators.splits import TEST_DAYS, get_holdout_start

SCOPES = ("all", "train", "test")
COLD_START_KINDS = ("warm", "cold_user", "cold_article", "cold_both")


def count_events_per_file(events: DataFrame) -> DataFrame:
    """Count loaded events per ``file_name``, with a grand total row flagged ``is_total``."""
    return events.rollup("file_name").agg(
        *exprs("grouping(file_name) = 1 AS is_total", "count(*) AS events")
    )


def compute_ingest_stats(events: DataFrame) -> DataFrame:
    """Compute event, distinct event, late event and user counts and the time range per daily file.

    A total row covers the whole log. Rows that share an ``event_id`` are assumed to be
    duplicates, as they are in the stored log.
    """
    is_late = "replace(string(day), '-', '') < log_file"
    user_stats = (
        events.withColumn("day", local_date("event_time"))
        .groupBy("log_file", "user_id")
        .agg(
            *exprs(
                "count(*) AS events",
                "count(DISTINCT event_id) AS distinct_events",
                f"count_if({is_late}) AS late_events",
                "min(event_time) AS first_time",
                "max(event_time) AS last_time",
            )
        )
    )
    report = user_stats.rollup("log_file").agg(
        *exprs(
            "grouping(log_file) = 1 AS is_total",
            "sum(events) AS events",
            "sum(distinct_events) AS distinct_events",
            "count(DISTINCT user_id) AS users",
            "sum(late_events) AS late_events",
            "min(first_time) AS first_time",
            "max(last_time) AS last_time",
        )
    )
    count_cols = ["events", "distinct_events", "users", "late_events"]
    # A rollup over empty input produces no total row, so make sure there is one.
    total_row = events.sparkSession.range(1).selectExpr("id = 0 AS is_total")
    return total_row.join(report, "is_total", "full").fillna(
        {"log_file": "TOTAL", **dict.fromkeys(count_cols, 0)}
    )


def summarize_splits(events: DataFrame) -> DataFrame:
    """Compute event counts, user counts and time ranges for train, test and both combined."""
    report = (
        events.groupBy("split", "user_id")
        .agg(
            *exprs(
                "count(*) AS n", "min(event_time) AS first", "max(event_time) AS last"
            )
        )
        .withColumn("scope", expr("explode(array('all', split))"))
        .groupBy("scope")
        .agg(
            *exprs(
                "sum(n) AS events",
                "count(DISTINCT user_id) AS users",
                "min(first) AS first_time",
                "max(last) AS last_time",
            )
        )
    )
    return fill_missing_groups(report, {"scope": SCOPES}, ["events", "users"])


def build_holdout_calendar(events: DataFrame, num_days: int = TEST_DAYS) -> DataFrame:
    """Return daily traffic for the holdout period, including days with no events."""
    holdout_start = get_holdout_start(events, num_days)
    daily_traffic = (
        events.filter(f"event_time >= {holdout_start or 0}")
        .groupBy(local_date("event_time").alias("local_date"))
        .agg(
            *exprs(
                "count(*) AS events",
                "count(DISTINCT user_id) AS users",
                "count(DISTINCT doc_id) AS articles",
            )
        )
    )
    dates = [
        epoch_to_date(holdout_start or 0) + timedelta(days=offset)
        for offset in range(num_days)
    ]
    count_cols = ["events", "users", "articles"]
    calendar = fill_missing_groups(
        daily_traffic, {"local_date": dates}, count_cols
    ).selectExpr(
        "local_date",
        f"datediff(DATE '{dates[-1]}', local_date) AS days_back",
        *count_cols,
    )
    return calendar.limit(0) if holdout_start is None else calendar


def compute_common_user_activity(events: DataFrame) -> DataFrame:
    """Count events and distinct articles per split for each user in both train and test."""
    return (
        events.groupBy("user_id", "doc_id")
        .agg(
            *exprs(
                "count_if(split = 'train') AS train", "count_if(split = 'test') AS test"
            )
        )
        .groupBy("user_id")
        .agg(
            *exprs(
                "sum(train) AS train_events",
                "sum(test) AS test_events",
                "count_if(train > 0 AND doc_id IS NOT NULL) AS train_reads",
                "count_if(test > 0 AND doc_id IS NOT NULL) AS test_reads",
            )
        )
        .filter("train_events > 0 AND test_events > 0")
    )


def matrix_stats(interactions: DataFrame) -> DataFrame:
    """Compute the dimensions and density of each split's user-item matrix."""
    return (
        interactions.groupBy("split")
        .agg(
            *exprs(
                "count(DISTINCT user_id) AS users",
                "count(DISTINCT doc_id) AS articles",
                "count(*) AS ones",
            )
        )
        .selectExpr(
            "*",
            "users * articles AS cells",
            "100 * ones / cells AS density_pct",
            "round(try_divide(100 * ones, cells - ones), 2) AS ones_per_zero_pct",
        )
    )


def estimate_matrix_stats(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate user-item matrix sizes in a single pass that shuffles only HyperLogLog sketches.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    distinct_keys = {
        "users": "user_id",
        "articles": "doc_id",
        "ones": "user_id, doc_id",
    }
    sketch_exprs = (
        f"hll_sketch_agg(xxhash64({cols}), {precision}) AS {name}"
        for name, cols in distinct_keys.items()
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in distinct_keys
    )
    report = (
        events.filter("doc_id IS NOT NULL")
        .groupBy("split")
        .agg(*exprs("count(*) AS events", *sketch_exprs))
        .withColumn("scope", expr("explode(array('all', split))"))
        .groupBy("scope")
        .agg(*exprs("sum(events) AS events", *estimate_exprs))
    )
    return fill_missing_groups(report, {"scope": SCOPES}, ["events", *distinct_keys])


def build_cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test interactions by whether their user and article appear in the training set."""
    known_users = train.selectExpr("user_id", "true AS known_user").distinct()
    known_articles = train.selectExpr("doc_id", "true AS known_article").distinct()
    kind_expr = """CASE
        WHEN known_user AND known_article THEN 'warm'
        WHEN known_article THEN 'cold_user'
        WHEN known_user THEN 'cold_article'
        ELSE 'cold_both'
    END AS kind"""
    report = (
        test.transform(skew_safe_join, known_users, "user_id", "left")
        .transform(skew_safe_join, known_articles, "doc_id", "left")
        .groupBy(expr(kind_expr))
        .agg(
            *exprs(
                "count(*) AS pairs",
                "count(DISTINCT user_id) AS users",
                "count(DISTINCT doc_id) AS articles",
            )
        )
    )
    counts_by_kind = fill_missing_groups(
        report, {"kind": COLD_START_KINDS}, ["pairs", "users", "articles"]
    )
    return counts_by_kind.withColumn(
        "share", expr(f"try_divide(pairs, {test.count()})")
    )


def get_most_active_users(events: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` users by distinct event count, with their ``rank``."""
    return (
        events.groupBy("user_id")
        .agg(expr("count(DISTINCT event_id) AS events"))
        .orderBy(desc("events"), "user_id")
        .limit(n)
        # The library's only unpartitioned window; safe because its input is limited to n rows.
        .selectExpr("row_number() OVER (ORDER BY events DESC, user_id) AS rank", "*")
    )


def compute_reading_breadth(events: DataFrame) -> DataFrame:
    """Count distinct clicked articles and active days per user."""
    return (
        events.withColumn("day", local_date("event_time"))
        .groupBy("user_id")
        .agg(
            *exprs(
                "count(DISTINCT doc_id) AS articles",
                "int(count(DISTINCT day)) AS active_days",
            )
        )
    )
