"""Compare each query that has a SQL equivalent against that SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.plans.registry import all_queries, equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected comparisons concurrently, since query planning dominates runtime on tables this small."""

    def compare(name, dataset):
        query = QUERIES[name]
        dataset_dir = datasets[dataset]
        assert_matches_sql(
            query(spark, dataset_dir), equivalent_sql(query), dataset_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()


@pytest.mark.parametrize(
    "name, order",
    [
        ("retail_dashboard_extract", ["event_time", "transaction_id"]),
        ("revenue_heatmap", ["month"]),
        ("top_categories", ["location", "category_rank"]),
        ("weekday_sales_profile", ["location", "dow_order"]),
    ],
)
def test_report_is_sorted(spark, data_dir, name, order):
    rows = QUERIES[name](spark, data_dir).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in order] for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_report_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, data_dir
):
    plan = get_physical_plan(QUERIES["top_categories"](spark, data_dir))
    assert "GreaterThanOrEqual(event_time,2024-03-01" in plan
    assert not any(
        fragment in plan
        for fragment in (
            "transaction_id",
            "manager",
            "Python",
            "Cartesian",
            "NestedLoop",
        )
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
