"""Queries that resolve, plan and serve data requests."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.bars import coverage
from candlemill.plans import backfill, prices, watchlist
from candlemill.schemas import (
    BAR_COLUMNS,
    NEWS_CALLS,
    PAYLOADS,
    PRICE_CALLS,
    PRICE_VOLUME,
    REQUESTS,
    WATCHLIST,
)
from candlemill.session import new_scratch_path
from candlemill.sources.tables import read_table, table_path
from candlemill.sources.watchlist import resolve_news, resolve_prices
from candlemill.store import Store

# A constant run ID is safe because each scratch store is used for a single run.
_RUN_ID = "query"


def _read_price_requests(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.price_requests(read_table(spark, folder, REQUESTS))


def _read_requests_and_bars(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return _read_price_requests(spark, folder), read_table(spark, folder, PRICE_VOLUME)


def resolve_price_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve watchlist price entries to requests with default windows, or rejection reasons."""
    return resolve_prices(read_table(spark, folder, WATCHLIST))


def resolve_news_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve watchlist news entries to valid requests with default windows and limits."""
    return resolve_news(read_table(spark, folder, WATCHLIST))


def scan_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars for all requested series and ranges, numbered in time order."""
    return coverage.requested_bars(*_read_requests_and_bars(spark, folder))


def coverage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bar count and first and last timestamps in each price request's range."""
    coverage_df = coverage.with_coverage(*_read_requests_and_bars(spark, folder))
    return coverage_df.select("request_id", "n_bars", "first_ts", "last_ts")


def find_missing_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the leading and trailing parts of each requested range that still need fetching."""
    ranges_df = coverage.missing_ranges(*_read_requests_and_bars(spark, folder))
    return ranges_df.select("request_id", "side", "range_start", "range_end")


def pick_finest_source(spark: SparkSession, folder: str) -> DataFrame:
    """Select the finest stored interval from which each daily or weekly request can be derived."""
    source_intervals_df = coverage.with_finest_source(
        *_read_requests_and_bars(spark, folder)
    )
    return source_intervals_df.select("request_id", "source_interval", "source_bars")


def derive_requested_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample finer stored bars to the requested daily and weekly bars and return those added."""
    store = Store.scratch_copy(spark, folder)
    commit = prices.derive_bars(store, _read_price_requests(spark, folder))
    derived_df = store.table(PRICE_VOLUME).written_by(commit, provenance=True)
    return derived_df.select(*BAR_COLUMNS, "source_interval")


def build_price_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build each vendor's API call parameters for the missing price ranges."""
    store = Store.scratch_copy(spark, folder)
    backfill.plan_price_calls(store, read_table(spark, folder, REQUESTS))
    return store.read(PRICE_CALLS).drop("bar_interval", "range_start", "range_end")


def build_paged_price_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Split calls for missing price ranges into contiguous pages within vendor row limits."""
    store = Store.scratch_copy(spark, folder)
    backfill.plan_price_calls(store, read_table(spark, folder, REQUESTS), paged=True)
    return store.read(PRICE_CALLS)


def consolidate_price_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping missing ranges into shared API calls, with a request count per call."""
    store = Store.scratch_copy(spark, folder)
    backfill.plan_shared_calls(store, read_table(spark, folder, REQUESTS))
    return (
        store.table(PRICE_CALLS)
        .read(provenance=True)
        .select(
            *(
                "provider",
                "ticker",
                "bar_interval",
                "range_start",
                "range_end",
                "n_requests",
            ),
            *("interval_code", "from_text", "to_text", "output_size", "call_options"),
        )
    )


def build_news_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build each vendor's API call parameters for the news requests."""
    store = Store.scratch_copy(spark, folder)
    backfill.plan_news_calls(store, read_table(spark, folder, REQUESTS))
    return store.read(NEWS_CALLS)


def plan_watchlist_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Plan vendor API calls for watchlist bars that are neither stored nor derivable."""
    store = Store.scratch_copy(spark, folder)
    backfill.plan_watchlist_calls(store, read_table(spark, folder, WATCHLIST))
    return store.read(PRICE_CALLS).withColumnRenamed("request_id", "entry_id")


def plan_watchlist_news(spark: SparkSession, folder: str) -> DataFrame:
    """Plan vendor API calls for the watchlist's valid news entries."""
    store = Store.scratch_copy(spark, folder)
    backfill.plan_watchlist_news_calls(store, read_table(spark, folder, WATCHLIST))
    return store.read(NEWS_CALLS).withColumnRenamed("request_id", "entry_id")


def plan_gap_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Plan vendor API calls to backfill gaps within stored series."""
    store = Store.scratch_copy(spark, folder)
    return backfill.plan_gap_calls(store, read_table(spark, folder, REQUESTS)).select(
        *(
            "ticker",
            "bar_interval",
            "range_start",
            "range_end",
            "n_gaps",
            "missing_bars",
        ),
        *(
            "provider",
            "interval_code",
            "from_text",
            "to_text",
            "output_size",
            "call_options",
        ),
    )


def plan_compact_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests rejected for their size, writing compact retries for unfulfilled ones."""
    store = Store.scratch_copy(spark, folder)
    return backfill.plan_compact_retries(store, read_table(spark, folder, PAYLOADS))


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Process all price requests and return the bar table with each bar's ``origin``."""
    store = Store.scratch_copy(spark, folder)
    payloads_df = read_table(spark, folder, PAYLOADS)
    prices.fill_requests(
        store, _read_price_requests(spark, folder), payloads_df, _RUN_ID
    )
    bars_df = store.table(PRICE_VOLUME).read(provenance=True)
    return bars_df.select(*BAR_COLUMNS, "origin").fillna({"origin": "stored"})


def run_price_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full price job, from requests to factor refresh, and return a per-series report."""
    return prices.run_price_flow(
        spark,
        requests_path=table_path(folder, REQUESTS),
        payloads_path=table_path(folder, PAYLOADS),
        store_path=new_scratch_path(spark, "store"),
        run_id=_RUN_ID,
        seed_path=folder,
    )


def run_watchlist_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Process watchlist price entries through factor refresh and return a per-entry report."""
    return watchlist.run_watchlist_flow(
        spark,
        watchlist_path=table_path(folder, WATCHLIST),
        payloads_path=table_path(folder, PAYLOADS),
        store_path=new_scratch_path(spark, "store"),
        run_id=_RUN_ID,
        seed_path=folder,
    )
