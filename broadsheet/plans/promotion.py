"""Promote a newly trained factor model only if it outperforms the current one."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from broadsheet.operators.factorization import als, scoring
from broadsheet.operators.factorization.model import N_FACTORS
from broadsheet.operators.lists import compare_recommenders
from broadsheet.operators.neighbourhood import DEFAULT_LIST_LENGTH
from broadsheet.operators.splits import TEST_DAYS
from broadsheet.plans.collaborative import load_holdout
from broadsheet.sources.models import publish_model, read_factor_tables, save_model
from broadsheet.sources.storage import VersionedTable
from broadsheet.workspace import materialize


def promote_factor_model(
    spark: SparkSession,
    events: str,
    user_factors: str,
    article_factors: str,
    output: str,
    last_day: str | None = None,
    test_days: int = TEST_DAYS,
    n_factors: int = N_FACTORS,
    reg: float = 0.1,
    n_iter: int = 10,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Train a candidate model, evaluate it against the stored model and publish the better one.

    Each model recommends ``n`` unread articles to its own users. Both are evaluated on all users
    with reads before and during the ``test_days`` ending on ``last_day``. The candidate is promoted
    only if it has strictly more hits.

    Writes ``candidate``, ``comparison`` and finally ``published``, which holds the winning model
    and its recommendations and can be passed as the stored factors of the next run. Returns the
    comparison.
    """
    holdout = load_holdout(spark, events, test_days, last_day)
    test_period = {"last_day": str(holdout.last_day), "test_days": test_days}
    candidate = als.fit_als(holdout.train, als.AlsSetting(n_factors, reg, reg), n_iter)
    candidate = replace(candidate, settings=candidate.settings | test_period)
    models = {
        "candidate": save_model(candidate, f"{output}/candidate"),
        "stored": read_factor_tables(spark, user_factors, article_factors),
    }
    recs_by_model = {
        name: materialize(scoring.recommend(model, holdout.train, n))
        for name, model in models.items()
    }
    report_df = materialize(
        compare_recommenders(recs_by_model, holdout.test, holdout.returning_users)
    )
    hits = dict(report_df.select("method", "hits").collect())
    winner = "candidate" if hits["candidate"] > hits["stored"] else "stored"

    report_df = report_df.withColumn("is_published", col("method") == winner)
    report_df = VersionedTable(spark, f"{output}/comparison").write(
        report_df.withColumnRenamed("method", "model")
    )
    publish_model(
        models[winner],
        recs_by_model[winner],
        f"{output}/published",
        winner=winner,
        **test_period,
    )
    return report_df
