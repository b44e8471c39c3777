"""Test that a backtest encodes string ids as integers once, rather than for every week."""

from broadsheet.operators.neighbourhood import Neighbourhood
from broadsheet.plans import collaborative
from broadsheet.sources.tables import table_path


def test_every_week_is_trained_on_integer_ids(spark, awkward_site, monkeypatch):
    training_dtypes = []

    def neighbourhood_spy(interactions):
        training_dtypes.append(dict(interactions.dtypes))
        return Neighbourhood(interactions)

    monkeypatch.setattr(collaborative, "Neighbourhood", neighbourhood_spy)
    report = collaborative.backtest(
        spark, table_path(awkward_site, "page_views"), weeks=3
    )
    assert report.count() == 6
    assert training_dtypes == [{"user_id": "bigint", "doc_id": "bigint"}] * 3
