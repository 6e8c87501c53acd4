"""Compare queries with their reference SQL in DuckDB, and smoke test those that have none."""

import importlib
import importlib.util

import pytest

from tallyfold.operators.execution import run_concurrently
from tallyfold.plans.catalog import named_queries
from tests.support import assert_rows, run_sql

QUERIES = named_queries()


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query_name.upper()}_SQL", None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(
    spark, name, sample_dir, odd_dir, degenerate_dir, empty_dir
):
    def assert_matches_sql(data_dir):
        columns, expected = run_sql(get_reference_sql(name), data_dir)
        result_df = QUERIES[name](spark, data_dir)
        assert result_df.columns == columns
        assert_rows(result_df, expected)
        assert expected or data_dir in (degenerate_dir, empty_dir)

    run_concurrently(
        spark, assert_matches_sql, [sample_dir, odd_dir, degenerate_dir, empty_dir]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_schema_is_stable_across_inputs(
    spark, name, odd_dir, degenerate_dir, empty_dir
):
    def run_query(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return tuple(result_df.dtypes), len(result_df.collect())

    schemas, counts = zip(
        *run_concurrently(spark, run_query, [odd_dir, degenerate_dir, empty_dir])
    )
    assert len(set(schemas)) == 1
    assert counts[0] == max(counts) > 0
