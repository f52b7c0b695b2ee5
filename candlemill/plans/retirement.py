"""Job that deletes weak factors from the catalog and the factor values table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.factors.catalog import judge_retirements
from candlemill.operators.keys import KeySet
from candlemill.plans.catalog import measure_scores
from candlemill.schemas import FACTOR_MASTER, FACTOR_VALUES, RETIREMENTS
from candlemill.store import Store

log = logging.getLogger(__name__)


def retire_weak_factors(store: Store, threshold: float, run_id: str) -> DataFrame:
    """Rescore the catalog, then delete weak factors and their values.

    A weak factor is kept if a retained factor depends on it. Returns each factor's score,
    ``n_dependents``, ``outcome``, ``rows_deleted`` and ``rows_left``. This report is written to
    ``retirements`` before any deletes, so retrying an interrupted run with the same ``run_id``
    applies the same decisions.
    """
    retirements_table = store.table(RETIREMENTS)
    if not (report_commit := retirements_table.find(run_id)):
        measure_scores(store)
        decisions_df = _build_retirement_report(
            store.read(FACTOR_MASTER), store.read(FACTOR_VALUES), threshold
        )
        report_commit = retirements_table.append(
            decisions_df.withColumn("run_id", F.lit(run_id)), run_id
        )
    report_df = retirements_table.written_by(report_commit).drop("run_id")
    retired_names_df = report_df.where("outcome = 'retired'").select("factor_name")
    retired_keys = KeySet.of(retired_names_df, retired_names_df.columns, hashed_by=())
    if retired_keys.count:
        for table in map(store.table, (FACTOR_VALUES, FACTOR_MASTER)):
            table.delete(retired_keys, f"retire:{run_id}")
    log.info("Retired %d factors", retired_keys.count)
    return report_df


def _build_retirement_report(
    catalog_df: DataFrame, values_df: DataFrame, threshold: float
) -> DataFrame:
    row_counts_df = values_df.groupBy("factor_name").agg(F.count("*").alias("stored"))
    decisions_df = judge_retirements(catalog_df, threshold).join(
        row_counts_df, "factor_name", "left"
    )
    return decisions_df.fillna({"stored": 0}).selectExpr(
        "*",
        "IF(outcome = 'retired', stored, 0) AS rows_deleted",
        "IF(outcome = 'retired', 0, stored) AS rows_left",
    )
