"""Per-user views of an event log labelled with train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadsheet.functions.clock import local_date
from broadsheet.functions.sql import exprs
from broadsheet.functions.text import sanitize_user_id
from broadsheet.operators.ordering import number_within

MAX_SEGMENT_EVENTS = 1_000
# Full histories are sorted in time buckets of this length, which can run on separate tasks.
SORT_BUCKET_SECONDS = 86_400

_VISIT_COLUMNS = ["event_time", "event_id", "doc_id"]


def build_history_segments(
    events: DataFrame, max_events: int = MAX_SEGMENT_EVENTS
) -> DataFrame:
    """Build user histories per split and ``local_date``, in segments of at most ``max_events``.

    Use this when a history may be too large for one row. Concatenating the segments by date and
    the 1-based ``piece_no`` gives the arrays returned by ``build_user_histories``.
    """
    partition_cols = ["split", "user_id", "local_date"]
    visits = events.select(
        "split",
        "user_id",
        local_date("event_time").alias("local_date"),
        *_VISIT_COLUMNS,
    )
    return (
        number_within(visits, partition_cols, _VISIT_COLUMNS, "place")
        .withColumn("piece_no", expr(f"int((place - 1) DIV {max_events} + 1)"))
        .transform(_collect_visits, "local_date", "piece_no")
    )


def _collect_visits(events: DataFrame, *piece: str) -> DataFrame:
    """Collect visits into arrays, counting duplicates before the shuffle and expanding after."""

    def expand_duplicates_sql(column: str) -> str:
        return (
            f"flatten(transform(visits, v -> array_repeat(v.{column}, int(v.copies))))"
        )

    return (
        events.groupBy("split", "user_id", *piece, *_VISIT_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .groupBy("split", "user_id", *piece)
        .agg(
            *exprs(
                "sum(copies) AS events",
                "min(event_time) AS first_time",
                "max(event_time) AS last_time",
                "sort_array(collect_list(struct(event_time, event_id, doc_id, copies))) AS visits",
            )
        )
        .selectExpr(
            "split",
            "user_id",
            *piece,
            "events",
            "first_time",
            "last_time",
            f"{expand_duplicates_sql('event_id')} AS event_ids",
            f"{expand_duplicates_sql('doc_id')} AS doc_ids",
        )
    )


def build_user_histories(events: DataFrame) -> DataFrame:
    """Build one row per user and split with the full history as aligned, time-ordered arrays.

    Time buckets are sorted in parallel, so the task that emits a row only concatenates them.
    """
    return (
        events.withColumn("stretch", expr(f"event_time DIV {SORT_BUCKET_SECONDS}"))
        .transform(_collect_visits, "stretch")
        .groupBy("split", "user_id")
        .agg(
            *exprs(
                "sum(events) AS events",
                "min(first_time) AS first_time",
                "max(last_time) AS last_time",
                "sort_array(collect_list(struct(first_time, event_ids, doc_ids))) AS pieces",
            )
        )
        .selectExpr(
            "* EXCEPT (pieces)",
            "flatten(pieces.event_ids) AS event_ids",
            "flatten(pieces.doc_ids) AS doc_ids",
        )
    )


def build_user_file_manifest(events: DataFrame) -> DataFrame:
    """List the file name for each split and user, flagging names that collide between users."""
    return (
        events.groupBy("split", "user_id")
        .count()
        .groupBy("split", sanitize_user_id("user_id").alias("file_key"))
        .agg(
            *exprs(
                "sort_array(collect_list(user_id)) AS user_ids",
                "sum(count) AS events",
                "count(*) > 1 AS collides",
            )
        )
    )


def get_lowest_user_ids(events: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` lowest user IDs as a deterministic sample for spot checks."""
    return events.select("user_id").distinct().orderBy("user_id").limit(n)
