"""Test that top-k prediction shuffles only the lookups that can match a rating."""

from broadsheet.operators import neighbourhood
from broadsheet.operators.neighbourhood import Neighbourhood
from tests.disk_use import bytes_added
from tests.helpers import assert_same_rows


def test_lookups_without_rating_are_filtered_before_shuffle(spark, monkeypatch):
    def make_interactions(count, seed):
        id_exprs = (
            "string(id % 1500) AS user_id",
            f"string(pmod(hash(id, {seed}), 900)) AS doc_id",
        )
        return spark.range(count).selectExpr(*id_exprs).distinct()

    def predict_and_measure():
        scores = model.predict_top_k("item", make_interactions(10_000, 2), [5, 50])
        with bytes_added(spark) as get_added_bytes:
            return scores.toArrow(), get_added_bytes()

    model = Neighbourhood(make_interactions(12_000, 1))
    actual, filtered_bytes = predict_and_measure()
    monkeypatch.setattr(neighbourhood, "CODES_PER_LOOKUP", 0)
    expected, unfiltered_bytes = predict_and_measure()
    assert_same_rows(actual, expected)
    assert filtered_bytes < unfiltered_bytes / 2
