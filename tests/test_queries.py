"""Test every query against its reference SQL or brute-force check on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_site import write_site
from tests.expectations import get_all_queries

QUERIES = get_all_queries()
# These train for 100 iterations. test_tuning.py covers the small datasets with shorter runs.
LONG_RUNNING_QUERIES = ("als_grid_search", "als_learning_curve", "mf_tuned_recommend")
CASES = [
    (name, site)
    for site in ("sf0.01", "awkward", "empty")
    for name in QUERIES
    if site == "sf0.01" or name not in LONG_RUNNING_QUERIES
]


@pytest.fixture(scope="module")
def sites(test_data, awkward_site, tmp_path_factory):
    return {
        "sf0.01": str(test_data / "sf0.01"),
        "awkward": awkward_site,
        "empty": write_site(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def results(request, spark, sites):
    """Run the selected cases concurrently, because small jobs leave most cores idle."""

    def run_query(name, site):
        query, _ = QUERIES[name]
        return query(spark, sites[site]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    selected_cases = [test.callspec.params for test in tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["site"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "site"), CASES)
def test_query(name, site, sites, results):
    _, check = QUERIES[name]
    check(results.pop((name, site)).result(), sites[site])
