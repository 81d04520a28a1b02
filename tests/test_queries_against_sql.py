"""Tests that each query with a SQL statement matches DuckDB's result on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from trendmart.queries.catalogue import QUERIES
from trendmart.queries.sql import load_statements

STATEMENTS = load_statements()


def compare(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, run concurrently because small queries mostly wait."""
    data_dir = request.getfixturevalue(request.param)
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, spark, data_dir, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "load_warehouse",
        "load_file_by_file",
        "quarantine_rejected_rows",
        "replay_waiting_rows",
        "repair_video_ids",
        "channel_alias_groups",
        "tag_pairs",
        "tag_centrality",
    ],
)
def test_salted_and_shuffled_plans_match_reference_sql(spark, odd_dir, name):
    compare(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - STATEMENTS.keys() - {"predict_missing_category"})
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).count() == 0


def test_category_prediction_raises_without_training_data(spark, empty_dir):
    with pytest.raises(ValueError, match="no videos to learn"):
        QUERIES["predict_missing_category"](spark, empty_dir)
