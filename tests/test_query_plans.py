"""Tests for physical plan properties that only affect performance at scale."""

import pytest

from broadsheet.operators import articles, joins
from broadsheet.operators.content import merge_seed_lists
from broadsheet.operators.factorization.packets import TrainingTasks
from broadsheet.operators.interactions import Holdout
from broadsheet.operators.joins import skew_safe_join
from broadsheet.operators.neighbourhood import Neighbourhood
from broadsheet.operators.ordering import first_per_group
from broadsheet.operators.sparse_join import Limits, SparseJoin
from broadsheet.queries import holdout
from broadsheet.sources import event_files
from broadsheet.sources.event_log import open_event_log
from broadsheet.sources.tables import read_table, table_path
from tests.helpers import collect_sorted_rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    clicks_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS x"
    )
    counts_df = clicks_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        result_df = (
            joined_df.groupBy("key")
            .agg({"x": "max", "count": "sum"})
            .filter("`max(x)` < '0001'")
        )
        result_df.collect()
        return "skew=true" in get_query_plan(result_df, capsys)

    assert not uses_skew_join(clicks_df.join(counts_df, "key"))
    assert uses_skew_join(skew_safe_join(clicks_df, counts_df, "key"))


def test_first_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert "5, Partial" in get_query_plan(first_per_group(df, "key", "id", 5), capsys)


def test_train_test_split_filter_is_pushed_down_to_scan(
    spark, awkward_site, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    split = Holdout.of(
        open_event_log(spark, table_path(awkward_site, "page_views")).events
    )
    assert "LessThan(event_time," in get_query_plan(split.train_events, capsys)
    assert "GreaterThanOrEqual(event_time," in get_query_plan(split.test_events, capsys)


def test_matrix_stats_prunes_scan_to_three_columns(spark, awkward_site, capsys):
    plan = get_query_plan(holdout.matrix_stats(spark, awkward_site), capsys)
    assert "ReadSchema: struct<user_id:string,doc_id:string,event_time:bigint>" in plan


def test_event_lines_are_parsed_once_in_jvm_without_shuffle(
    spark, awkward_site, capsys
):
    parsed_df = event_files.parse_event_lines(
        read_table(spark, awkward_site, "event_lines")
    )
    plan = get_query_plan(
        event_files.get_valid_events(parsed_df).filter("doc_id IS NOT NULL"), capsys
    )
    assert (
        plan.count("from_json") == 1 and "Python" not in plan and "Exchange" not in plan
    )


def test_broadcast_join_is_chosen_only_from_runtime_statistics(spark, capsys):
    joined_df = spark.range(10).join(spark.range(5).selectExpr("id + 1 AS id"), "id")
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    joined_df.collect()
    assert "BroadcastHashJoin" in get_query_plan(joined_df, capsys)


def test_training_step_adds_no_extra_shuffle(spark, capsys):
    df = spark.range(4).selectExpr(
        "'links' AS kind", "int(id) AS task", "X'00' AS data"
    )
    tasks = TrainingTasks(df, 4)
    result_df = tasks.chain(df, [lambda inbox: [inbox]] * 2)
    assert len(result_df.collect()) == 12
    final_plan = get_query_plan(result_df, capsys)
    assert (
        "ENSURE_REQUIREMENTS" not in final_plan
        and final_plan.count("InMemoryTableScan") == 2
    )


def test_adaptive_execution_is_disabled_only_in_training_loop(spark, capsys):
    df = spark.range(4).selectExpr(
        "'links' AS kind", "int(id) AS task", "X'00' AS data"
    )
    tasks = TrainingTasks(df, 4)
    steps = [lambda inbox: [inbox]]
    assert "AdaptiveSparkPlan" not in get_query_plan(tasks.chain(df, steps), capsys)
    assert "AdaptiveSparkPlan" in get_query_plan(
        tasks.run(df, steps).distinct(), capsys
    )


def test_small_catalog_defers_enrichment_and_avoids_shuffle(
    spark, awkward_site, capsys
):
    clicks_df, metadata_df, stop_words_df = (
        read_table(spark, awkward_site, name)
        for name in ("page_views", "article_meta", "stop_words")
    )
    matched_df, enrich = articles.enrich_events_deferred(
        clicks_df, articles.build_article_documents(metadata_df, stop_words_df)
    )
    assert set(matched_df.columns) == set(clicks_df.columns)
    assert "hashpartitioning" not in get_query_plan(enrich(matched_df), capsys)


def test_predict_full_skips_unused_joins_and_totals(spark, awkward_site, capsys):
    split = holdout.read_holdout(spark, awkward_site)
    plan = get_query_plan(
        Neighbourhood(split.train).predict_full(split.test, ["user"]), capsys
    )
    join_nodes = [
        line for line in plan.splitlines() if "Join" in line and "foot_rank" in line
    ]
    assert "item_total" not in plan
    assert (
        len(join_nodes) == 0
        and plan.count("MapInArrow") == 2
        and "Generate" not in plan
    )


def test_common_feature_tails_are_computed_once(spark, capsys):
    vectors_df = spark.range(50).selectExpr("id", "id % 2 AS feature", "1D AS weight")
    join = SparseJoin(
        vectors_df, vectors_df, limits=Limits(rare_targets=5, cheap_products=0)
    )
    assert "Window" not in get_query_plan(join.pairs(0.5), capsys)


def test_user_with_many_tied_seeds_is_ranked_without_window(spark, capsys):
    seeds_df = spark.range(3000).selectExpr(
        "'crawler' AS user_id", "string(id) AS doc_id", "1 AS rank", "id AS event_id"
    )
    neighbours_df = spark.range(3000).selectExpr(
        "string(id) AS doc_id",
        "stack(2, 1, string(id), 1D, 2, string(id + 1), 0.5D) AS (rank, neighbour_id, cosine)",
    )
    merged_df = merge_seed_lists(seeds_df, neighbours_df)
    assert collect_sorted_rows(merged_df, "rank", "doc_id") == [
        (n + 1, str(n)) for n in range(3001)
    ]
    assert "Window" not in get_query_plan(merged_df, capsys)
