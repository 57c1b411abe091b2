"""Test that each named query with a reference SQL statement matches that statement's result in DuckDB."""

from functools import partial

import pytest

from stockflow.operators.baskets import BLOCK_SIZE_SETTING
from stockflow.operators.ordering import MIN_SPLIT_ROWS_SETTING
from stockflow.queries import discover_queries
from stockflow.statements import has_statement, load_statement
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    run_concurrently,
    run_duckdb,
    get_selected_param_values,
    settings,
)

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}

# Force small datasets through the code paths for skewed keys and tables too large to broadcast.
# Some of the edge-case orders have timestamps in this time zone's daylight saving gap.
LARGE_DATA_CONF = {
    MIN_SPLIT_ROWS_SETTING: 1,
    BLOCK_SIZE_SETTING: 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 4,
    "spark.sql.session.timeZone": "Europe/Paris",
}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def outcome(request, spark, awkward_dir, empty_dir):
    data_dir = {
        "generated": get_data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(spark, LARGE_DATA_CONF if request.param == "awkward" else {}):
        return data_dir, run_concurrently(
            {
                name: partial(run_query, QUERIES_WITH_SQL[name])
                for name in get_selected_param_values(request, "name")
            }
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcome, name):
    data_dir, futures = outcome
    assert_tables_equal(
        futures[name].result(), run_duckdb(data_dir, load_statement(name))
    )
