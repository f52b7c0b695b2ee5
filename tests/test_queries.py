"""Check queries against DuckDB reference SQL, where available, and on corrupted or empty tables."""

import importlib.util

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from candlemill.operators.skew import BLOCK_ROWS_SETTING
from candlemill.queries import all_queries
from tests.helpers import assert_rows_equal, run_sql, settings, write_tables
from tests.hostile import write_corrupted_copy


def get_reference_sql(query):
    sql_module_name = f"{query.__module__}_sql"
    if not importlib.util.find_spec(sql_module_name):
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


REFERENCE_SQL = {query: get_reference_sql(query) for query in all_queries().values()}
parametrize_queries_with_sql = pytest.mark.parametrize(
    "query", [query for query in REFERENCE_SQL if REFERENCE_SQL[query]]
)
parametrize_queries_without_sql = pytest.mark.parametrize(
    "query", [q for q in REFERENCE_SQL if not REFERENCE_SQL[q]]
)

# Together, these queries cover the store and every strategy for splitting skewed groups.
SMOKE_TEST_QUERIES = {
    "audit_bar_quality",
    "cross_section_scores",
    "find_missing_ranges",
    "news_event_returns",
    "refresh_factors",
}


def parametrize_smoke_by_default(queries):
    """Parametrize a test over queries, marking all but the smoke test queries as exhaustive."""
    cases = [
        pytest.param(
            query,
            marks=(
                () if query.__name__ in SMOKE_TEST_QUERIES else pytest.mark.exhaustive
            ),
        )
        for query in queries
    ]
    return pytest.mark.parametrize("query", cases)


@pytest.fixture(scope="module")
def hostile(data_root, tmp_path_factory):
    return write_corrupted_copy(
        f"{data_root}/sf0.01", tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@parametrize_queries_with_sql
def test_matches_reference_sql_on_sample_tables(spark, data_root, query):
    folder = f"{data_root}/sf0.01"
    expected = run_sql(folder, REFERENCE_SQL[query])
    assert expected.num_rows
    assert_rows_equal(query(spark, folder), expected)


@parametrize_smoke_by_default(query for query in REFERENCE_SQL if REFERENCE_SQL[query])
def test_matches_reference_sql_on_corrupted_tables_with_skew_handling(
    spark, hostile, strained, query
):
    with settings(spark, {BLOCK_ROWS_SETTING: 60}):
        assert_rows_equal(query(spark, hostile), run_sql(hostile, REFERENCE_SQL[query]))


@pytest.mark.exhaustive
@parametrize_queries_without_sql
def test_estimates_are_finite_on_corrupted_tables(spark, hostile, query):
    result = query(spark, hostile).toArrow()
    assert result.num_rows
    for column in result.itercolumns():
        assert (
            not pa.types.is_floating(column.type)
            or pc.all(pc.is_finite(column)).as_py()
        )


@parametrize_smoke_by_default(REFERENCE_SQL)
def test_handles_empty_tables(spark, empty, query):
    expected_count = (
        run_sql(empty, REFERENCE_SQL[query]).num_rows if REFERENCE_SQL[query] else 0
    )
    assert len(query(spark, empty).collect()) == expected_count
