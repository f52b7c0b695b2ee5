"""Streaming MACD for each series, updated incrementally as bars arrive.

The output table also serves as the state store. Spark's keyed state would send all of a series' bars
in a micro-batch to one task; here a skewed series is split into blocks like any long series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.bars.cleaning import clean_batches
from candlemill.factors.macd import MacdMeans, with_macd
from candlemill.operators.blocks import Blocks, running_max
from candlemill.operators.skew import lookup_join
from candlemill.schemas import BAR_KEY, LIVE_MACD, SERIES_KEY
from candlemill.session import materialize
from candlemill.sources.tables import ensure_parallelism
from candlemill.store import Store
from candlemill.streaming.runner import start_stream

_MACD_COLUMNS = ["ema_12", "ema_26", "macd", "macd_signal"]


def follow_macd(
    store: Store, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``live_macd`` from complete batches in ``batch_id`` order."""
    return start_stream(raw_bars, store, "live-macd", _upsert_live_macd, every)


def compute_macd_updates(current_macd: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the updated ``live_macd`` row for each series in the cleaned bars.

    A bar whose timestamp is at or before that of a previously accepted bar is counted as late and
    does not affect the moving averages.
    """
    previous_state = current_macd.select(*SERIES_KEY, F.struct("*").alias("before"))
    blocks = Blocks.plan(bars, SERIES_KEY, ["batch_id", "ts"])
    bars_with_state = blocks.assign(
        lookup_join(bars, previous_state, SERIES_KEY, "left")
    )
    accepted = blocks.accumulate(
        bars_with_state, seen=running_max(F.col("ts"), inclusive=False)
    ).where("(ts <= greatest(seen, before.last_ts)) IS NOT TRUE")
    previous_emas_sql = "array(before.ema_12, before.ema_26, before.macd_signal, 0)"
    initial_emas = F.expr(f"nvl2(before, {previous_emas_sql}, NULL)")
    latest_macd = (
        with_macd(accepted, blocks, MacdMeans(), initial_emas)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_new"),
            F.max("ts").alias("last_ts"),
            *(F.max_by(name, "ts").alias(name) for name in _MACD_COLUMNS),
        )
    )
    bar_counts = bars.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_arrived"))
    return (
        bar_counts.join(latest_macd, SERIES_KEY, "left")
        .join(previous_state, SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            "nvl(before.n_accepted, 0) + nvl(n_new, 0) AS n_accepted",
            "nvl(before.n_late, 0) + n_arrived - nvl(n_new, 0) AS n_late",
            *(
                f"nvl({name}, before.{name}) AS {name}"
                for name in ["last_ts", *_MACD_COLUMNS]
            ),
        )
    )


def _upsert_live_macd(store: Store, raw_bars: DataFrame, tag: str) -> None:
    table = store.table(LIVE_MACD)
    if not table.find(tag):
        bars = clean_batches(ensure_parallelism(raw_bars, "seq")).select(
            "batch_id", *BAR_KEY, "close"
        )
        table.upsert(compute_macd_updates(table.read(), materialize(bars)), tag)
