"""Tests for the cost of evaluating candidate factor formulas."""

from candlemill.queries.research import vet_candidate_factors
from tests.helpers import (
    daily_bars,
    get_node_input_columns,
    capture_physical_plans,
    write_tables,
)


def test_candidate_scoring_shuffles_arrays_instead_of_individual_values(
    spark, tmp_path
):
    folder = write_tables(tmp_path, price_volume=daily_bars("A", [1.0, 2.0, 4.0]))
    plans = capture_physical_plans(
        spark, lambda: vet_candidate_factors(spark, folder, {"half": "Close / 2"})
    )
    shuffled_columns = set().union(*get_node_input_columns("Exchange", plans))
    assert "values" in shuffled_columns and "factor_value" not in shuffled_columns
