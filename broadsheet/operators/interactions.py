"""The sparse user-item interaction matrix, stored as one row per non-zero entry."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from broadsheet.functions.clock import epoch_to_date
from broadsheet.functions.sql import exprs
from broadsheet.operators.joins import skew_safe_join, translate, union_all
from broadsheet.operators.ordering import number_rows
from broadsheet.operators.splits import TEST_DAYS, resolve_holdout_period, assign_split
from broadsheet.workspace import materialize

USER_ITEM_KEY = ["user_id", "doc_id"]


def build_interactions(events: DataFrame, *group_cols: str) -> DataFrame:
    """Build one row per user and opened article, with rating 1 and the first and last event time.

    A separate matrix is built for each combination of ``group_cols``, such as the split.
    """
    return (
        events.filter("doc_id IS NOT NULL")
        .groupBy(*group_cols, *USER_ITEM_KEY)
        .agg(
            *exprs(
                "1D AS rating",
                "min(event_time) AS first_time",
                "max(event_time) AS last_time",
            )
        )
    )


def get_distinct_reads(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct pairs of user and opened article."""
    return (
        events.filter("doc_id IS NOT NULL")
        .select(*group_cols, *USER_ITEM_KEY)
        .distinct()
    )


def compute_mean_ratings(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each pair's mean explicit ``rating``, or null if it has only zeros ("not rated")."""
    is_valid_rating = "rating != 0 AND abs(rating) < double('inf')"
    return (
        ratings.filter("doc_id IS NOT NULL")
        .groupBy(*group_cols, *USER_ITEM_KEY)
        .agg(expr(f"avg(IF({is_valid_rating}, rating, NULL)) AS rating"))
    )


def get_rated_pairs(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Return the mean rating of each user-item pair that has an explicit rating."""
    return compute_mean_ratings(ratings, *group_cols).filter("rating IS NOT NULL")


def with_default_rating(interactions: DataFrame) -> DataFrame:
    """Add a ``rating`` column of 1, the implicit rating of a click, if the column is missing."""
    return (
        interactions
        if "rating" in interactions.columns
        else interactions.withColumn("rating", lit(1.0))
    )


def explode_sides(interactions: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each interaction into a 'user' and an 'item' row, keyed by ``side`` and ``id``."""
    return interactions.selectExpr(
        "stack(2, 'user', user_id, 'item', doc_id) AS (side, id)", *columns
    )


def get_users_in_both_splits(df: DataFrame) -> DataFrame:
    """Return the users who appear in both the train and test splits."""
    return (
        df.groupBy("user_id")
        .agg(expr("bool_or(split = 'train') AND bool_or(split = 'test') AS in_both"))
        .filter("in_both")
        .select("user_id")
    )


@dataclass(frozen=True)
class Holdout:
    """A click log, its holdout start time and last day, and each split's materialized reads."""

    events: DataFrame
    test_start: int
    last_day: date
    reads: DataFrame

    @classmethod
    def of(
        cls,
        events: DataFrame,
        days: int = TEST_DAYS,
        last_day: date | str | None = None,
    ) -> "Holdout":
        """Split a click log, up to ``last_day`` if given, and materialize its distinct reads."""
        events, test_start = resolve_holdout_period(events, days, last_day=last_day)
        last_day = epoch_to_date(test_start) + timedelta(days=days - 1)
        labelled = events.withColumn(
            "split", assign_split("event_time", test_start - 1)
        )
        return cls(
            events,
            test_start,
            last_day,
            materialize(get_distinct_reads(labelled, "split")),
        )

    @property
    def train_events(self) -> DataFrame:
        """Events before the holdout period, using a filter that is pushed down to the scan."""
        return self.events.filter(f"event_time < {self.test_start}")

    @property
    def test_events(self) -> DataFrame:
        """Events in the holdout period, using a filter that is pushed down to the scan."""
        return self.events.filter(f"event_time >= {self.test_start}")

    @property
    def train(self) -> DataFrame:
        """Distinct reads in the train split."""
        return self.reads.filter("split = 'train'").drop("split")

    @property
    def test(self) -> DataFrame:
        """Distinct reads in the test split."""
        return self.reads.filter("split = 'test'").drop("split")

    @property
    def returning_users(self) -> DataFrame:
        """Users who opened an article in both periods."""
        return get_users_in_both_splits(self.reads)


class IndexedMatrices(NamedTuple):
    """Train and test interactions with integer IDs, and the lookup tables for those IDs."""

    cells: DataFrame
    users: DataFrame
    articles: DataFrame


def build_indexed_matrices(events: DataFrame) -> IndexedMatrices:
    """Build the train and test matrices for tools that need integer row and column indices.

    ``uid`` indexes the train users in ID order. ``tid`` indexes the train articles by first
    appearance when scanning user histories in that order. Test interactions reuse these indices,
    with null for unseen users and articles, so the two matrices are aligned.
    """
    visits = materialize(
        events.groupBy("split", *USER_ITEM_KEY).agg(
            expr("min(event_time) AS first_time")
        )
    )
    interactions = visits.filter("doc_id IS NOT NULL")
    train = interactions.filter("split = 'train'")
    users = number_rows(train.select("user_id").distinct(), ["user_id"], "uid").rows
    first_seen = train.groupBy("doc_id").agg(
        expr("min(struct(user_id, first_time)) AS debut")
    )
    articles = number_rows(first_seen, ["debut", "doc_id"], "tid").rows.drop("debut")
    common_users = get_users_in_both_splits(visits).withColumn("is_common", lit(True))
    indexed = (
        interactions.transform(skew_safe_join, users, "user_id", "left")
        .transform(skew_safe_join, common_users, "user_id", "left")
        .transform(skew_safe_join, articles, "doc_id", "left")
        .selectExpr(
            "split",
            *USER_ITEM_KEY,
            "uid",
            "tid",
            "1D AS rating",
            "first_time",
            "is_common IS NOT NULL AS is_common",
        )
    )
    return IndexedMatrices(indexed, users, articles)


def with_negative_samples(
    reads: DataFrame, negatives_per_read: int, seed: int
) -> DataFrame:
    """Return reads with rating 1, plus up to ``negatives_per_read`` unread articles each, rated 0.

    A model trained only on positives learns a constant. Half of the negatives are sampled
    uniformly from all articles and half in proportion to their reader count, so that popularity
    alone does not predict the positives. Sampling hashes each read, so task retries are
    deterministic.
    """
    samples = [reads.selectExpr(*USER_ITEM_KEY, "1D AS rating")]
    popularity_pool = reads.select("doc_id")
    for pool, n_samples in (
        (popularity_pool.distinct(), (negatives_per_read + 1) // 2),
        (popularity_pool, negatives_per_read // 2),
    ):
        if n_samples:
            indexed_pool, pool_size = number_rows(pool, ["doc_id"], "lot")
            sample_index_sql = f"1 + pmod(xxhash64({seed}, user_id, doc_id, draw), {max(pool_size, 1)})"
            samples.append(
                reads.selectExpr(
                    *USER_ITEM_KEY, f"explode(sequence(1, {n_samples})) AS draw"
                )
                .selectExpr("user_id", f"{sample_index_sql} AS lot", "0D AS rating")
                .transform(
                    translate, "lot", indexed_pool.select("lot", "doc_id"), "doc_id"
                )
            )
    return union_all(samples).groupBy(*USER_ITEM_KEY).agg(expr("max(rating) AS rating"))
