"""Queries that stream all available input files in a folder and return the published output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.factors.builtin import IS_BUILTIN
from candlemill.operators.skew import lookup_join
from candlemill.schemas import (
    FACTOR_COLUMNS,
    FACTOR_STATES,
    FACTOR_VALUES,
    LIVE_DAILY_BARS,
    LIVE_MACD,
    NEWS_MASTER,
    PAYLOADS,
    RAW_BARS,
    SERIES_KEY,
    VENDOR_HEALTH,
    TableSpec,
)
from candlemill.sources.tables import read_stream, table_path
from candlemill.store import Store
from candlemill.streaming.daily_bars import follow_daily_bars
from candlemill.streaming.ingest import follow_bar_batches, follow_news
from candlemill.streaming.live_macd import follow_macd
from candlemill.streaming.vendor_health import follow_vendor_health


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    source: TableSpec,
    start_query: Callable[[Store, DataFrame], StreamingQuery],
) -> Store:
    store = Store.scratch_copy(spark, folder)
    start_query(
        store, read_stream(spark, table_path(folder, source), source)
    ).awaitTermination()
    return store


def stream_ingest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest streamed bar batches and return the built-in factors of the affected series."""
    store = _run_stream_to_completion(spark, folder, RAW_BARS, follow_bar_batches)
    values = store.read(FACTOR_VALUES).where(IS_BUILTIN)
    states = store.read(FACTOR_STATES)
    return lookup_join(
        values, states.select(SERIES_KEY), SERIES_KEY, "left_semi"
    ).select(FACTOR_COLUMNS)


def stream_ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest streamed vendor responses and return the new articles with payload provenance."""
    table = _run_stream_to_completion(spark, folder, PAYLOADS, follow_news).table(
        NEWS_MASTER
    )
    return table.written_by(*table.history(), provenance=True).drop("batch_id")


def stream_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bars aggregated incrementally from streamed intraday responses."""
    return _run_stream_to_completion(spark, folder, PAYLOADS, follow_daily_bars).read(
        LIVE_DAILY_BARS
    )


def stream_live_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' live MACD and the number of late-arriving bars excluded from it."""
    return _run_stream_to_completion(spark, folder, RAW_BARS, follow_macd).read(
        LIVE_MACD
    )


def stream_vendor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly payload and failure counts for each vendor."""
    return _run_stream_to_completion(
        spark, folder, PAYLOADS, follow_vendor_health
    ).read(VENDOR_HEALTH)
