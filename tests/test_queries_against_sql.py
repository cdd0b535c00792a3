"""Tests that each predefined query returns the same result as its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.analytics import queries as analytics
from landfall.crosscheck import has_sql, load_sql
from landfall.learning import queries as learning
from landfall.operators import queries as operators
from landfall.plans import queries as plans
from landfall.quality import queries as quality
from landfall.sources import queries as sources
from tests.support import assert_matches_sql, collect_sorted, run_sql

QUERIES = [
    function
    for module in (analytics, learning, operators, plans, quality, sources)
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and has_sql(function)
]
every_input = pytest.mark.parametrize("inputs", ["delivered", "awkward", "empty"])


@pytest.fixture(scope="module")
def answers(spark, folders, request):
    """Yield futures for the selected cases, run concurrently since small jobs mostly wait."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected = [item for item in module_items if "answers" in item.fixturenames]
    cases = [
        (item.callspec.params["query"], item.callspec.params["inputs"])
        for item in selected
    ]

    def run_query(query, dataset):
        return query(spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@every_input
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(answers, folders, query, inputs):
    assert_matches_sql(
        answers[query, inputs].result(), load_sql(query), folders[inputs]
    )


@every_input
def test_facts_match_reference_sql_and_have_unique_ids(spark, folders, inputs):
    facts_df = plans.load_fact_immigration(spark, folders[inputs])
    sql = load_sql(plans.load_fact_immigration, "facts_without_their_ids")
    assert_matches_sql(facts_df.drop("immigration_id"), sql, folders[inputs])
    assert (
        facts_df.select("immigration_id").dropna().distinct().count()
        == facts_df.count()
    )


@every_input
def test_approx_distinct_admissions_are_within_tolerance(spark, folders, inputs):
    estimated = collect_sorted(
        analytics.approx_distinct_admissions(spark, folders[inputs])
    )
    sql = load_sql(analytics.approx_distinct_admissions, "exact_distinct_admissions")
    exact = collect_sorted(run_sql(sql, folders[inputs]))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    expected_counts = pytest.approx([row[3] for row in exact], rel=0.03, abs=1)
    assert [row[3] for row in estimated] == expected_counts


@pytest.mark.parametrize(
    "report",
    [analytics.top_countries, analytics.top_ports, analytics.arrivals_by_weekday],
)
def test_standard_reports_match_reference_sql_order(spark, folders, report):
    expected = run_sql(load_sql(report), folders["awkward"]).to_pylist()
    assert [
        row.asDict() for row in report(spark, folders["awkward"]).collect()
    ] == expected
