"""Test that ids are resolved for all item pairs sharing a user without shuffling the pairs."""

from broadsheet.operators import sparse_tiles
from broadsheet.operators.neighbourhood import Neighbourhood
from tests.disk_use import bytes_added
from tests.helpers import assert_same_rows


def test_pairs_are_not_shuffled_when_id_lookup_is_too_large_to_broadcast(
    spark, configure
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    interactions = spark.range(900).selectExpr(
        "string(id % 3) AS user_id", "md5(string(id)) AS doc_id"
    )
    pairs = Neighbourhood(interactions).similar_pairs("item")
    with bytes_added(spark) as get_added_bytes:
        count = len(pairs.toArrow())
        assert count == 3 * 300 * 299 // 2 and get_added_bytes() < 2 * count


def test_ids_are_resolved_in_every_block_and_shard(spark, monkeypatch):
    monkeypatch.setattr(sparse_tiles, "TILE_SOURCE_ENTRIES", 100)
    monkeypatch.setattr(sparse_tiles, "TILE_TARGET_ENTRIES", 100)
    id_exprs = "string(id % 23) AS user_id", "md5(string(id % 90)) AS doc_id"
    model = Neighbourhood(spark.range(250).selectExpr(*id_exprs))
    assert_same_rows(
        model.similar_pairs("item"), model.similar_pairs("item", 0.001).toArrow()
    )
