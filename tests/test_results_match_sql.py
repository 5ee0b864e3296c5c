"""Compare every predefined query that has a SQL equivalent against its DuckDB reference result."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql.types import DecimalType

from tests.compare import assert_matches_sql, get_physical_plan
from tests.decimal_types import DECIMAL_TYPES

MODULES = [
    "reports.queries",
    "curated.queries",
    "quality.queries",
    "insights.queries",
    "streaming.queries",
    "recipes.selections",
    "recipes.lookups",
    "recipes.summaries",
    "recipes.labels",
    "recipes.amounts",
    "recipes.storage",
]

ORDERED_QUERIES = {
    "conversion_gap_preview",
    "conversion_gap_live_preview",
    "daily_exception_trend",
    "top_orders",
    "top_orders_csv_export",
    "reconcile_order_totals",
    "curated_sql_mismatches",
    "orders_by_day_and_size",
    "largest_lines",
}

# These are tested separately, against a brute-force reference or an error bound.
QUERIES_WITHOUT_SQL = {
    "overlay_create_empty",
    "overlay_constraint_status",
    "checked_batch_append",
    "key_profile",
    "order_value_quantiles",
    "active_online_customers",
    "frequent_product_sets",
}


def iter_queries_with_sql():
    for module_name in MODULES:
        module = import_module(f"orderloom.{module_name}")
        sql_module = import_module(f"{module.__package__}.duckdb_sql")
        for name, query_fn in inspect.getmembers(module, inspect.isfunction):
            if (
                query_fn.__module__ == module.__name__
                and not name.startswith("_")
                and name not in QUERIES_WITHOUT_SQL
            ):
                yield name, (query_fn, getattr(sql_module, name.upper()))


QUERIES = dict(iter_queries_with_sql())


def compare(spark, folder, name):
    query_fn, sql = QUERIES[name]
    result_df = query_fn(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    decimal_types = [
        field.dataType
        for field in result_df.schema
        if isinstance(field.dataType, DecimalType)
    ]
    if name in DECIMAL_TYPES:
        assert [
            (dtype.precision, dtype.scale) for dtype in decimal_types
        ] == DECIMAL_TYPES[name]
    return assert_matches_sql(result_df, sql, folder, name in ORDERED_QUERIES)


def concurrent_queries(request, spark, folder):
    """Run the comparisons selected for a fixture concurrently and yield their futures by query name.

    Concurrency helps because small queries spend most of their time in planning.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = (test.callspec.params["name"] for test in tests)
        yield {name: pool.submit(compare, spark, folder, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, sample_folder):
    yield from concurrent_queries(request, spark, sample_folder)


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_folder):
    yield from concurrent_queries(request, spark, awkward_folder)


def test_expected_decimal_types_reference_known_queries():
    assert set(DECIMAL_TYPES) <= set(QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(sample_comparisons, name):
    assert sample_comparisons[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_boundary_values(awkward_comparisons, name):
    awkward_comparisons[name].result()
