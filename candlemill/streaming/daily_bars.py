"""Incrementally aggregate intraday vendor responses into daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.bars.resample import resample
from candlemill.functions.times import day_start
from candlemill.intervals import DAILY, INTRADAY
from candlemill.operators.timeline import RangeSet
from candlemill.plans.prices import first_vendor_bars
from candlemill.schemas import LIVE_BARS, LIVE_DAILY_BARS, SERIES_KEY
from candlemill.sources.price_payloads import delivered_bars
from candlemill.sources.tables import ensure_parallelism
from candlemill.store import Store
from candlemill.streaming.runner import start_stream


def follow_daily_bars(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates each intraday bar's first delivery into ``live_daily_bars``.

    Intraday bars are stored in and deduplicated against ``live_bars``, so each counts exactly once
    however late it arrives. Only the days with new bars are re-aggregated.
    """
    intraday = payloads.where(F.col("bar_interval").isin(INTRADAY))
    return start_stream(intraday, store, "daily-bars", _update_daily_bars, every)


def _update_daily_bars(store: Store, payloads: DataFrame, tag: str) -> None:
    bars_table = store.table(LIVE_BARS)
    incoming_bars = first_vendor_bars(
        delivered_bars(ensure_parallelism(payloads, "payload_seq"))
    )
    insert_commit = bars_table.insert_new(incoming_bars, tag)
    if not insert_commit.rows:
        return
    days = (
        bars_table.written_by(insert_commit)
        .select(*SERIES_KEY, day_start("ts").alias("start_ts"))
        .distinct()
    )
    day_bounds = days.selectExpr(
        "*", "start_ts + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS end_ts"
    )
    changed_keys = days.toDF(*LIVE_DAILY_BARS.key)
    ranges = RangeSet.of(day_bounds, SERIES_KEY)
    daily_bars = resample(ranges.narrow(bars_table.read(near=ranges.spans)), DAILY)
    updates = daily_bars.join(changed_keys, changed_keys.columns, "left_semi")
    store.table(LIVE_DAILY_BARS).replace(
        updates, changed_keys, tag=tag, n_rows=ranges.n_ranges
    )
