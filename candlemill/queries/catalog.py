"""Queries that read and maintain the factor catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.factors.catalog import latest_scores, lineage, screen
from candlemill.plans import catalog as jobs
from candlemill.plans import retirement
from candlemill.schemas import CATALOG_EDITS, FACTOR_MASTER
from candlemill.sources.tables import read_table
from candlemill.store import Store


def register_builtin_factors(
    spark: SparkSession, folder: str, now: datetime = datetime(2026, 1, 31)
) -> DataFrame:
    """Register missing built-in factors and return the catalog with new rows flagged ``added``."""
    store = Store.scratch_copy(spark, folder)
    added_names = jobs.register_builtins(store, now)
    return store.read(FACTOR_MASTER).withColumn(
        "added", F.col("factor_name").isin(added_names)
    )


def register_custom_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Register user-defined factors with unused names and return each request's outcome."""
    store = Store.scratch_copy(spark, folder)
    results_df = jobs.register_factors(store, read_table(spark, folder, CATALOG_EDITS))
    return results_df.select("edit_seq", "factor_name", "outcome")


def update_factor_sharpe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog updated with each factor's most recently submitted Sharpe ratio."""
    scores_df = latest_scores(read_table(spark, folder, CATALOG_EDITS))
    return jobs.set_scores(Store.scratch_copy(spark, folder), scores_df)


def score_factor_sharpe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored factor's long-short Sharpe ratio and return the catalog's scores."""
    rescored_df = jobs.measure_scores(Store.scratch_copy(spark, folder))
    return rescored_df.selectExpr(
        "factor_name", "n_periods", "updated AS scored", "historical_sharpe"
    )


def prune_factors(
    spark: SparkSession, folder: str, threshold: float = 0.5
) -> DataFrame:
    """Remove factors that score below the threshold and return the remaining catalog."""
    store = Store.scratch_copy(spark, folder)
    jobs.prune(store, threshold)
    return store.read(FACTOR_MASTER)


def retire_weak_factors(
    spark: SparkSession, folder: str, threshold: float = 0.5
) -> DataFrame:
    """Delete weak factors that no retained factor depends on and return each factor's outcome."""
    return retirement.retire_weak_factors(
        Store.scratch_copy(spark, folder), threshold, "query"
    )


def replay_catalog_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full log of registrations, score updates and prunes, and return the catalog."""
    store = Store.scratch_copy(spark, folder)
    jobs.replay_edits(store, read_table(spark, folder, CATALOG_EDITS))
    return store.read(FACTOR_MASTER)


def screen_factors(
    spark: SparkSession, folder: str, threshold: float = 0.0
) -> DataFrame:
    """Return the factors whose Sharpe ratio meets the threshold, highest first."""
    return screen(read_table(spark, folder, FACTOR_MASTER), threshold)


def factor_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each factor's direct and transitive dependencies."""
    return lineage(
        *(read_table(spark, folder, spec) for spec in (FACTOR_MASTER, CATALOG_EDITS))
    )
