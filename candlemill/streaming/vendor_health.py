"""Streaming hourly failure counts for each vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import hour_start
from candlemill.schemas import VENDOR_HEALTH
from candlemill.sources.verdicts import with_verdict
from candlemill.store import Store
from candlemill.streaming.runner import start_stream


def aggregate_hourly_health(payloads: DataFrame) -> DataFrame:
    """Count payloads and failures by vendor, kind and fetch hour, for batch or streaming input."""
    return (
        with_verdict(payloads)
        .groupBy("provider", "kind", hour_start("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_payloads"),
            F.expr("count_if(verdict != 'ok') AS n_failed"),
            F.expr("count_if(verdict = 'http') AS n_http"),
            F.expr("count_if(verdict = 'vendor') AS n_vendor"),
        )
    )


def follow_vendor_health(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts changed hourly aggregates into ``vendor_health``.

    There is no watermark, because payloads that arrive days late must still be counted. The state
    grows by one row per vendor, kind and hour, regardless of payload volume.
    """
    hourly_health = aggregate_hourly_health(payloads)
    return start_stream(
        hourly_health,
        store,
        "vendor-health",
        _upsert_vendor_health,
        every,
        output_mode="update",
    )


def _upsert_vendor_health(store: Store, hours: DataFrame, tag: str) -> None:
    store.table(VENDOR_HEALTH).upsert(hours, tag)
