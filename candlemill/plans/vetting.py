"""Job that evaluates candidate factor formulas and stores those that qualify."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.factors.catalog import new_entries
from candlemill.factors.compute import explode_values
from candlemill.factors.evaluation import Evaluator, compile_candidates
from candlemill.functions.columns import string_map_literal
from candlemill.plans.catalog import utc_now
from candlemill.research.performance import (
    IS_DAILY,
    compute_spreads_from_arrays,
    get_known_next_returns,
    compute_sharpe_by_factor,
)
from candlemill.schemas import FACTOR_KEY, FACTOR_MASTER, FACTOR_VALUES, PRICE_VOLUME
from candlemill.session import materialize, write_scratch
from candlemill.store import Store
from candlemill.store.constraints import set_aside

log = logging.getLogger(__name__)

_REPORT_COLUMNS = [
    "factor_name",
    "n_values",
    "mean_value",
    "n_periods",
    "sharpe",
    "outcome",
]


def vet_candidates(
    store: Store,
    formulas: Mapping[str, str],
    threshold: float,
    now: datetime | None = None,
) -> DataFrame:
    """Evaluate named formulas on all bars and store those whose Sharpe ratio meets the threshold.

    Returns ``n_values``, ``mean_value``, ``n_periods``, ``sharpe`` and ``outcome`` per candidate.
    The outcome is the first that applies: ``taken`` (name already in the catalog), ``unscored``,
    ``weak`` or ``admitted``. Invalid formulas produce no values and go to the reject table.

    Existing values are never overwritten and catalog entries are written last, so reruns and
    retries of interrupted runs create no duplicates.
    """
    catalog_df = store.read(FACTOR_MASTER)
    bars_df = store.read(PRICE_VOLUME)
    candidates_df = new_entries(store.spark, formulas, now or utc_now())
    compiled_formulas, errors = compile_candidates(formulas, catalog_df)
    if errors:
        set_aside(
            store,
            FACTOR_MASTER,
            candidates_df,
            F.try_element_at(string_map_literal(errors), "factor_name"),
        )
    valid_names = [name for name in formulas if name not in errors]
    evaluator = Evaluator(compiled_formulas, bars_df, store.read(FACTOR_VALUES))
    arrays_df = write_scratch(evaluator.arrays(valid_names), "candidates")
    values_df = explode_values(arrays_df, valid_names)
    forward_returns_df = get_known_next_returns(bars_df.where(IS_DAILY))
    spreads_df = compute_spreads_from_arrays(
        arrays_df.where(IS_DAILY), valid_names, forward_returns_df, evaluator.times
    )

    existing_df = catalog_df.where(F.col("factor_name").isin(list(formulas)))
    results_df = materialize(
        _evaluate_candidates(
            candidates_df, values_df, spreads_df, existing_df, threshold
        )
    )
    _store_admitted_factors(store, results_df.where("outcome = 'admitted'"), values_df)
    return results_df.select(_REPORT_COLUMNS)


def _evaluate_candidates(
    candidates_df: DataFrame,
    values_df: DataFrame,
    spreads_df: DataFrame,
    existing_df: DataFrame,
    threshold: float,
) -> DataFrame:
    value_stats_df = values_df.groupBy("factor_name").agg(
        F.count("*").alias("n_values"), F.avg("factor_value").alias("mean_value")
    )
    outcome = (
        F.when(F.col("is_taken"), "taken")
        .when(F.isnull("sharpe"), "unscored")
        .when(F.col("sharpe") < threshold, "weak")
        .otherwise("admitted")
    )
    return (
        candidates_df.join(value_stats_df, "factor_name", "left")
        .join(compute_sharpe_by_factor(spreads_df), "factor_name", "left")
        .join(
            existing_df.selectExpr("factor_name", "true AS is_taken"),
            "factor_name",
            "left",
        )
        .fillna(0, ["n_values", "n_periods"])
        .withColumn("outcome", outcome)
    )


def _store_admitted_factors(
    store: Store, admitted_df: DataFrame, values_df: DataFrame
) -> None:
    row_counts = dict(admitted_df.select("factor_name", "n_values").collect())
    if not (names := list(row_counts)):
        return
    values_table = store.table(FACTOR_VALUES)
    is_admitted = F.col("factor_name").isin(names)
    existing_df = values_table.read().where(is_admitted)
    new_values_df = values_df.where(is_admitted).join(
        existing_df, FACTOR_KEY, "left_anti"
    )
    commit = values_table.append(new_values_df, n_rows=sum(row_counts.values()))
    store.table(FACTOR_MASTER).append(
        admitted_df.withColumn("historical_sharpe", F.col("sharpe"))
    )
    log.info("Admitted %d factors with %d new values", len(names), commit.rows)
