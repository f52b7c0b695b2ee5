"""Streaming ingestion for the store's bars, factors and articles.

Neither stream uses a watermark: late data is always accepted and is deduplicated against the
target tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.plans.news import ingest_payloads
from candlemill.plans.prices import batch_bars, insert_bars
from candlemill.sources.tables import ensure_parallelism
from candlemill.store import Store
from candlemill.streaming.factors import update_factors_incrementally
from candlemill.streaming.runner import start_stream


def follow_bar_batches(
    store: Store, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends new bars and refreshes the factors of the affected series."""
    return start_stream(raw_bars, store, "bar-batches", _append_and_refresh, every)


def follow_news(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts new articles and quarantines failed responses."""
    return start_stream(payloads, store, "news", _ingest_articles, every)


def _append_and_refresh(store: Store, raw_bars: DataFrame, tag: str) -> None:
    bars = batch_bars(store, ensure_parallelism(raw_bars, "seq"))
    update_factors_incrementally(store, bars.rows, insert_bars(store, bars, tag))


def _ingest_articles(store: Store, payloads: DataFrame, _tag: str) -> None:
    ingest_payloads(store, ensure_parallelism(payloads, "payload_seq"))
