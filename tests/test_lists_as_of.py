"""Test point-in-time neighbour search over the articles known so far. All texts are synthetic."""

from broadsheet.operators.content import ContentIndex
from tests.helpers import make_df, collect_sorted_rows


def test_range_search_runs_only_for_queries_with_too_few_known_neighbours(
    spark, monkeypatch
):
    texts = [
        (f"d{n:02}", f"news topic{n % 3} place{n % 5} name{n % 7}") for n in range(40)
    ]
    index = ContentIndex(make_df(spark, texts, "doc_id STRING, text STRING"))
    arrival_order = {doc: 39 - n for n, (doc, _) in enumerate(texts)}
    queries = [(doc, cutoff) for doc in ("d00", "d17") for cutoff in (1, 3, 39, 40)]
    original_search = index._search_stretches
    searched_cutoffs = []

    def search_spy(remaining_queries, *args):
        searched_cutoffs.extend(row.known for row in remaining_queries.collect())
        return original_search(remaining_queries, *args)

    monkeypatch.setattr(index, "_search_stretches", search_spy)
    arrivals = make_df(spark, arrival_order.items(), "doc_id STRING, place LONG")
    actual = index.neighbours_as_of(
        make_df(spark, queries, "doc_id STRING, known LONG"), arrivals, 2
    )
    ranked = collect_sorted_rows(index.neighbours(40), "doc_id", "rank", "neighbour_id")
    expected = []
    for doc, cutoff in queries:
        eligible = [
            dst for src, _, dst in ranked if src == doc and arrival_order[dst] < cutoff
        ]
        expected += [
            (doc, cutoff, rank, dst) for rank, dst in enumerate(eligible[:2], start=1)
        ]
    assert (
        collect_sorted_rows(actual, "doc_id", "known", "rank", "neighbour_id")
        == expected
    )
    assert 1 in searched_cutoffs and max(searched_cutoffs) <= 3
