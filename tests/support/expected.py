"""Validate query results against their SQL or brute-force reference implementations."""

from pyspark.sql import DataFrame

from tests.support.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.support.tables import assert_matches_sql, assert_same_rows
from tickertalk.plans import catalog, get_reference_sql

QUERIES = catalog()
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if get_reference_sql(query) or name in REFERENCE_IMPLEMENTATIONS
]


def assert_matches_reference(
    query_name: str, result_df: DataFrame, data_dir: str
) -> int:
    """Assert that the result matches the query's reference implementation and return the row count."""
    if query_name in REFERENCE_IMPLEMENTATIONS:
        expected = REFERENCE_IMPLEMENTATIONS[query_name](data_dir)
        assert_same_rows(result_df, expected)
        return len(expected)
    return assert_matches_sql(
        result_df, get_reference_sql(QUERIES[query_name]), data_dir
    )
