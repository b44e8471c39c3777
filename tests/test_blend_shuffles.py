"""Test that blending shuffles a non-skewed user's candidates once. All candidates are synthetic."""

from broadsheet.operators import hybrid
from tests.disk_use import measure_shuffle_bytes
from tests.helpers import assert_same_rows


def make_candidates(spark, start, count, user_expr="md5(string(id % 500))"):
    columns = f"{user_expr} AS user_id", "sha(string(id)) AS doc_id"
    score = f"(1 + pmod(hash(id, {start}), 90)) / 100 AS score"
    return spark.range(start, start + count).selectExpr(*columns, score)


def test_candidates_are_shuffled_once(spark):
    inputs = make_candidates(spark, 0, 10_000), make_candidates(spark, 9_000, 10_000)
    baseline_bytes = measure_shuffle_bytes(
        spark, inputs[0].union(inputs[1]).repartition("user_id").toArrow
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: hybrid.blend_candidates(*inputs).toArrow()
        )
        < 1.5 * baseline_bytes
    )


def test_user_exceeding_task_candidate_limit_gets_same_recommendations(
    spark, monkeypatch
):
    user_expr = "IF(id % 2 = 0, 'crawler', string(id % 100))"
    inputs = make_candidates(spark, 0, 1_000, user_expr), make_candidates(
        spark, 600, 1_000, user_expr
    )
    expected = hybrid.blend_candidates(*inputs).toArrow()
    original_blend = hybrid._blend_in_place
    seen_users = set()

    def blend_spy(candidates, *args):
        seen_users.update(row.user_id for row in candidates.collect())
        return original_blend(candidates, *args)

    monkeypatch.setattr(hybrid, "MAX_CANDIDATES_IN_ONE_TASK", 100)
    monkeypatch.setattr(hybrid, "_blend_in_place", blend_spy)
    assert_same_rows(hybrid.blend_candidates(*inputs), expected)
    assert len(seen_users) == 50 and "crawler" not in seen_users
