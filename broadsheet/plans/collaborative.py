"""Collaborative filtering jobs. Training holds out the last days of the log as a test set."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from broadsheet.functions.clock import epoch_to_date, start_of_day_epoch
from broadsheet.operators import hybrid
from broadsheet.operators.articles import enrich_recommendations, build_word_corpus
from broadsheet.operators.errors import compare_predictors
from broadsheet.operators.factorization import als, scoring
from broadsheet.operators.factorization.model import FactorModel
from broadsheet.operators.graph_refinement import TARGET_RECALL
from broadsheet.operators.interactions import (
    USER_ITEM_KEY,
    Holdout,
    get_distinct_reads,
    build_indexed_matrices,
)
from broadsheet.operators.joins import translate, union_all
from broadsheet.operators.lists import compare_recommenders
from broadsheet.operators.neighbourhood import (
    ID_COLUMN,
    DEFAULT_LIST_LENGTH,
    DEFAULT_NEIGHBOURS,
    Kind,
    Neighbourhood,
)
from broadsheet.operators.ordering import with_monotonic_id
from broadsheet.operators.popularity import most_read
from broadsheet.operators.profiling import matrix_stats
from broadsheet.operators.splits import TEST_DAYS, get_holdout_start, split_last_days
from broadsheet.session import run_concurrently
from broadsheet.sources.event_log import EventLog, open_event_log
from broadsheet.sources.metadata_csv import read_metadata
from broadsheet.sources.models import read_factor_tables, read_model
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import read_stop_words
from broadsheet.workspace import materialize, only_result, settle, temporary_results

FACTOR_METRICS = ["recommendations", "mean_recall", "mean_error", "mean_f1"]
# Limits how many backtest weeks run concurrently, since each keeps intermediate files on disk.
MAX_CONCURRENT_WEEKS = 2


def load_holdout(
    spark: SparkSession,
    events: str,
    test_days: int = TEST_DAYS,
    last_day: str | None = None,
) -> Holdout:
    """Load a click log and hold out its last ``test_days``, ending on ISO date ``last_day`` if set."""
    return Holdout.of(open_event_log(spark, events).events, test_days, last_day)


def load_reads(
    spark: SparkSession, logs: Sequence[str], quarantine: str | None = None
) -> DataFrame:
    """Load the distinct reads from several click logs.

    ``first_log`` is the index of the first log containing each read. Invalid lines are written to
    the ``quarantine`` directory, if given.
    """
    event_logs = [open_event_log(spark, path) for path in logs]
    events_df = union_all(
        log.events.select(*USER_ITEM_KEY, lit(index).alias("log"))
        for index, log in enumerate(event_logs)
    )
    rejected_dfs = [log.rejects for log in event_logs if log.rejects is not None]
    if quarantine and rejected_dfs:
        EventLog(events_df, union_all(rejected_dfs)).quarantine(quarantine)
    reads_df = (
        events_df.filter("doc_id IS NOT NULL")
        .groupBy(*USER_ITEM_KEY)
        .agg(expr("min(log) AS first_log"))
    )
    return materialize(reads_df)


def build_matrices(
    spark: SparkSession,
    events: str,
    output: str,
    test_days: int = TEST_DAYS,
    last_day: str | None = None,
) -> DataFrame:
    """Write the train and test ``matrices`` and the ``users`` and ``articles`` index mappings."""
    events_df = open_event_log(spark, events).events
    matrices = build_indexed_matrices(
        split_last_days(events_df, test_days, last_day=last_day)
    )
    VersionedTable(spark, f"{output}/users").write(matrices.users)
    VersionedTable(spark, f"{output}/articles").write(matrices.articles)
    return VersionedTable(spark, f"{output}/matrices").write(
        matrices.cells, partition_by=["split"]
    )


def recommend_by_neighbours(
    spark: SparkSession,
    events: str,
    output: str,
    kind: Kind = "item",
    n: int = DEFAULT_LIST_LENGTH,
    k: int = DEFAULT_NEIGHBOURS,
    test_days: int = TEST_DAYS,
    recall: float = 1.0,
    last_day: str | None = None,
) -> DataFrame:
    """Write the top ``n`` unread articles per user, based on the ``k`` nearest users or items.

    If ``recall`` is below 1, neighbours are approximated by graph refinement.
    """
    model = Neighbourhood(
        load_holdout(spark, events, test_days, last_day).train, recall=recall
    )
    return VersionedTable(spark, f"{output}/recommendations").write(
        model.recommend(kind, n, k)
    )


def refine_neighbours(
    spark: SparkSession,
    events: str,
    output: str,
    kind: Kind = "user",
    k: int = DEFAULT_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    test_days: int = TEST_DAYS,
    last_day: str | None = None,
) -> DataFrame:
    """Write the approximate ``k`` nearest neighbours of each user or item, excluding itself.

    Intended for data where users or items overlap heavily. The recall measured in each iteration
    is stored as ``recalls`` in the version metadata of ``neighbours``.
    """
    model = Neighbourhood(load_holdout(spark, events, test_days, last_day).train)
    neighbours_df, recalls, is_exact = model.refined_neighbours(kind, k, recall)
    neighbours_df = neighbours_df.select(
        ID_COLUMN[kind], "neighbour_id", "rank", "cosine"
    )
    return VersionedTable(spark, f"{output}/neighbours").write(
        neighbours_df, recalls=recalls, is_exact=is_exact
    )


def recommend_by_factors(
    spark: SparkSession,
    events: str,
    output: str,
    n: int = DEFAULT_LIST_LENGTH,
    test_days: int = TEST_DAYS,
    last_day: str | None = None,
    n_factors: int = als.DEFAULT_SETTING.n_factors,
    user_reg: float = als.PENALTY,
    item_reg: float = als.PENALTY,
    n_iter: int = als.DEFAULT_ITERATIONS,
) -> DataFrame:
    """Train an ALS model and write the top ``n`` unread articles per returning user."""
    holdout = load_holdout(spark, events, test_days, last_day)
    model = als.fit_als(
        holdout.train, als.AlsSetting(n_factors, user_reg, item_reg), n_iter
    )
    return _write_enriched_recommendations(model, holdout, n, output)


def recommend_by_stored_factors(
    spark: SparkSession,
    events: str,
    user_factors: str,
    article_factors: str,
    output: str,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Write the top ``n`` unread articles for every user in the stored factor tables."""
    model = read_factor_tables(spark, user_factors, article_factors)
    recs_df = scoring.recommend(
        model, get_distinct_reads(open_event_log(spark, events).events), n
    )
    return VersionedTable(spark, f"{output}/recommendations").write(recs_df)


def recommend_by_saved_model(
    spark: SparkSession,
    events: str,
    model: str,
    output: str,
    deliveries: Sequence[str] = (),
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Write the top ``n`` unread articles for every user in a model saved by a training job.

    Articles read in ``events`` or in later ``deliveries`` are excluded, and ``is_new_user`` flags
    users with no reads in ``events``. Scores include bias terms if the model has them.
    """
    saved_model = read_model(spark, model)
    reads_df = load_reads(spark, [events, *deliveries])
    has_biases = saved_model.settings["method"] == "sgd"
    recs_df = (scoring.recommend_with_biases if has_biases else scoring.recommend)(
        saved_model, reads_df, n
    )
    known_users_df = (
        reads_df.filter("first_log = 0")
        .selectExpr("user_id", "false AS is_new_user")
        .distinct()
    )
    flagged_df = recs_df.join(known_users_df, "user_id", "left").fillna(
        {"is_new_user": True}
    )
    return VersionedTable(spark, f"{output}/recommendations").write(flagged_df)


def recommend_hybrid(
    spark: SparkSession,
    events: str,
    metadata: str,
    output: str,
    stop_words: str | None = None,
    n: int = DEFAULT_LIST_LENGTH,
    cf_weight: float = 0.5,
    test_days: int = TEST_DAYS,
    last_day: str | None = None,
) -> DataFrame:
    """Write the top ``n`` unread articles per user, blending item-based CF and content similarity."""
    holdout = load_holdout(spark, events, test_days, last_day)
    collaborative_df = Neighbourhood(holdout.train).recommend("item", n)
    content_df = _generate_content_candidates(holdout, metadata, stop_words)
    recs_df = hybrid.blend_candidates(collaborative_df, content_df, n, cf_weight)
    return VersionedTable(spark, f"{output}/recommendations").write(recs_df)


def run_collaborative_filtering(
    spark: SparkSession,
    events: str,
    output: str,
    n: int = DEFAULT_LIST_LENGTH,
    test_days: int = TEST_DAYS,
    threshold: float = scoring.READ_THRESHOLD,
    last_day: str | None = None,
) -> DataFrame:
    """Recommend with the factor model, then evaluate it and the four neighbourhood predictors.

    Writes ``matrix_stats``, ``recommendations`` and ``report``, and returns the report. A score at
    or above ``threshold`` counts as a predicted read.
    """
    holdout = load_holdout(spark, events, test_days, last_day)
    VersionedTable(spark, f"{output}/matrix_stats").write(matrix_stats(holdout.reads))

    def recommend_and_evaluate() -> DataFrame:
        model = als.fit_als(holdout.train)
        with temporary_results():
            _write_enriched_recommendations(model, holdout, n, output)
        return scoring.training_report(
            model, holdout.train, holdout.returning_users, n, threshold
        )

    factor_metrics_df = (
        only_result(recommend_and_evaluate)
        .withColumn("method", lit("mf"))
        .unpivot("method", FACTOR_METRICS, "metric", "value")
    )
    mse_df = compare_predictors(Neighbourhood(holdout.train), holdout.test)
    report_df = factor_metrics_df.union(mse_df.selectExpr("method", "'mse'", "mse"))
    return VersionedTable(spark, f"{output}/report").write(report_df)


def compare_methods(
    spark: SparkSession,
    events: str,
    metadata: str,
    stop_words: str | None = None,
    n: int = DEFAULT_LIST_LENGTH,
    test_days: int = TEST_DAYS,
    last_day: str | None = None,
) -> DataFrame:
    """Evaluate the factor, neighbourhood and hybrid recommenders on returning users' test reads."""
    holdout = load_holdout(spark, events, test_days, last_day)
    users_df = materialize(holdout.returning_users)
    neighbourhood = Neighbourhood(holdout.train)
    item_cf_df = materialize(neighbourhood.recommend("item", n, users=users_df))
    recs_by_method = {
        "mf": materialize(
            scoring.recommend(als.fit_als(holdout.train), holdout.train, n, users_df)
        ),
        "user_cf": materialize(neighbourhood.recommend("user", n, users=users_df)),
        "item_cf": item_cf_df,
        "hybrid": hybrid.blend_candidates(
            item_cf_df, _generate_content_candidates(holdout, metadata, stop_words), n
        ),
    }
    return compare_recommenders(recs_by_method, holdout.test, users_df)


def backtest(
    spark: SparkSession, events: str, weeks: int = 4, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Backtest item-based CF against the most-read baseline for each of the last ``weeks``.

    Each week's recommendations use only earlier events and are evaluated on users with reads both
    before and during that week. An empty log produces an empty result.
    """
    events_df = open_event_log(spark, events).events
    holdout_start = get_holdout_start(events_df, 7 * weeks)
    week_starts = [
        epoch_to_date(holdout_start or 0) + timedelta(weeks=week)
        for week in range(weeks)
    ]
    # Week 0 contains all events before the first backtest week.
    week_index = sum(
        (col("event_time") >= start_of_day_epoch(day)).cast("int")
        for day in week_starts
    )
    reads_df = only_result(
        lambda: _encode_ids(
            get_distinct_reads(events_df.withColumn("week", week_index), "week")
        )
    )

    def evaluate_week(week: int, week_start: date) -> DataFrame:
        train_df = materialize(get_distinct_reads(reads_df.filter(f"week < {week}")))
        test_df = reads_df.filter(f"week = {week}").drop("week")
        users_df = materialize(
            test_df.select("user_id").intersect(train_df.select("user_id").distinct())
        )
        recs_by_method = {
            "item_cf": Neighbourhood(train_df).recommend("item", n, users=users_df),
            "most_read": most_read(train_df, n, users_df),
        }
        return compare_recommenders(recs_by_method, test_df, users_df).select(
            lit(week_start).alias("week_start"), "*"
        )

    tasks = [
        partial(only_result, partial(evaluate_week, *week))
        for week in enumerate(week_starts, start=1)
    ]
    reports = []
    for offset in range(0, weeks, MAX_CONCURRENT_WEEKS):
        reports += run_concurrently(
            spark, *tasks[offset : offset + MAX_CONCURRENT_WEEKS]
        )
    return union_all(reports).filter(lit(holdout_start is not None))


def _encode_ids(reads_df: DataFrame) -> DataFrame:
    """Replace user and article IDs with order-preserving integers for cheaper joins and sorts."""
    encoded_df = reads_df = materialize(reads_df)
    for key in USER_ITEM_KEY:
        codes_df = with_monotonic_id(reads_df.select(key).distinct(), [key], "code")
        encoded_df = translate(encoded_df, key, codes_df, key)
    return encoded_df


def _write_enriched_recommendations(
    model: FactorModel, holdout: Holdout, n: int, output: str
) -> DataFrame:
    recs_df = settle(
        scoring.recommend(model, holdout.train, n, holdout.returning_users)
    )
    enriched_df = enrich_recommendations(recs_df, holdout.test_events)
    return VersionedTable(recs_df.sparkSession, f"{output}/recommendations").write(
        enriched_df
    )


def _generate_content_candidates(
    holdout: Holdout, metadata: str, stop_words: str | None
) -> DataFrame:
    spark = holdout.events.sparkSession
    corpus = build_word_corpus(
        read_metadata(spark, metadata), read_stop_words(spark, stop_words)
    )
    return hybrid.generate_content_candidates(
        holdout.train_events, holdout.train, corpus
    )
