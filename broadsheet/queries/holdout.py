"""Queries that hold out the last 30 days and build the train and test interaction matrices."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.clock import local_time
from broadsheet.operators import profiling, splits
from broadsheet.operators.interactions import Holdout, get_distinct_reads
from broadsheet.plans import collaborative
from broadsheet.sources.tables import read_table, table_path
from broadsheet.workspace import new_scratch_path


def split_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its local time and train/test split label."""
    events_df = _load_split_log(spark, data_dir).withColumn(
        "local_time", local_time("event_time")
    )
    return events_df.selectExpr(
        "event_id",
        "user_id",
        "doc_id",
        "local_time",
        "date(local_time) AS local_date",
        "split",
    )


def holdout_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic for the holdout period, including empty days to expose gaps."""
    return profiling.build_holdout_calendar(read_table(spark, data_dir, "page_views"))


def common_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-split activity counts for users present in both splits."""
    return profiling.compute_common_user_activity(_load_split_log(spark, data_dir))


def build_rating_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero entries of the train and test matrices with row and column indices."""
    events_path = table_path(data_dir, "page_views")
    return collaborative.build_matrices(
        spark, events_path, new_scratch_path(spark, "matrices")
    )


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape and density of the train and test matrices."""
    return profiling.matrix_stats(
        get_distinct_reads(_load_split_log(spark, data_dir), "split")
    )


def approx_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sizes of the matrices without building them."""
    return profiling.estimate_matrix_stats(_load_split_log(spark, data_dir))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many test reads involve users or articles absent from the train split."""
    holdout = read_holdout(spark, data_dir)
    return profiling.build_cold_start_report(holdout.train, holdout.test)


def read_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Load the stored event log and split it into train and test reads."""
    return Holdout.of(read_table(spark, data_dir, "page_views"))


def _load_split_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_last_days(read_table(spark, data_dir, "page_views"))
