"""Queries that clean, append, resample and audit bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.bars import audit
from candlemill.bars.cleaning import clean_batches
from candlemill.bars.resample import resample
from candlemill.intervals import DAILY, WEEKLY
from candlemill.plans.prices import adjust_bars, append_bar_batches
from candlemill.schemas import ADJUSTED_BARS, BAR_COLUMNS, PRICE_VOLUME, RAW_BARS
from candlemill.sources.tables import ensure_parallelism, read_table
from candlemill.store import Store


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw text bars and deduplicate them by batch and key."""
    return clean_batches(ensure_parallelism(read_table(spark, folder, RAW_BARS), "seq"))


def append_new_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batches into the bar table and return it. Inserted bars have a ``batch_id``."""
    store = Store.scratch_copy(spark, folder)
    append_bar_batches(
        store, ensure_parallelism(read_table(spark, folder, RAW_BARS), "seq")
    )
    return (
        store.table(PRICE_VOLUME).read(provenance=True).select(*BAR_COLUMNS, "batch_id")
    )


def resample_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every intraday series to daily bars."""
    return resample(read_table(spark, folder, PRICE_VOLUME), DAILY).drop("n_bars")


def resample_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every intraday and daily series to weekly bars."""
    return resample(read_table(spark, folder, PRICE_VOLUME), WEEKLY).drop("n_bars")


def find_interior_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps within stored series, which backfilling leading and trailing ranges misses."""
    return audit.interior_gaps(read_table(spark, folder, PRICE_VOLUME))


def audit_bar_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the anomalous bars in each series that could distort factor values."""
    return audit.build_quality_report(read_table(spark, folder, PRICE_VOLUME))


def reconcile_daily_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored daily bars with intraday rollups to find partial days and mismatches."""
    return audit.compare_daily_rollups(read_table(spark, folder, PRICE_VOLUME))


def adjust_for_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Back-adjust bars for later splits, setting ``split_ratio`` on bars where a split occurs."""
    store = Store.scratch_copy(spark, folder)
    adjust_bars(store)
    return store.read(ADJUSTED_BARS).select(*BAR_COLUMNS, "split_ratio", "adjustment")
