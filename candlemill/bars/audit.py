"""Data quality and reconciliation checks for stored and vendor bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.bars.resample import fineness, resample
from candlemill.functions.columns import all_of, switch
from candlemill.functions.numbers import finite_or_null
from candlemill.functions.times import day_start, seconds_between
from candlemill.intervals import DAILY, INTERVAL_SECONDS, INTRADAY, WEEKLY
from candlemill.operators.blocks import Blocks, running_max, with_neighbours
from candlemill.operators.dedupe import keep_first
from candlemill.schemas import BAR_KEY, OHLCV, PRICE_COLUMNS, SERIES_KEY


def build_quality_report(bars: DataFrame, jump_ratio: float = 1.5) -> DataFrame:
    """Count the anomalous bars in each series that cleaning does not remove.

    A jump is a pair of consecutive positive closes that differ by a factor above ``jump_ratio``.
    ``longest_flat`` is the longest run of equal, non-null closes.
    """
    blocks = Blocks.plan(bars, SERIES_KEY, ["ts"], before=1)
    assigned = blocks.assign(
        bars.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})
    )
    with_previous = blocks.trim(
        assigned.withColumn("previous", F.lag("close").over(blocks.window))
    )
    run_start = running_max(F.expr("IF(close = previous, NULL, ts)"))
    runs = blocks.accumulate(with_previous, run_start=run_start)
    checks = {
        "n_bars": "true",
        "n_missing": " OR ".join(f"{name} IS NULL" for name in PRICE_COLUMNS),
        "n_nonpositive": "least(open, high, low, close) <= 0",
        "n_inverted": "high < low",
        "n_bad_volume": "volume IS NULL OR volume < 0",
        "n_jumps": "close > 0 AND previous > 0"
        f" AND greatest(close, previous) > {jump_ratio} * least(close, previous)",
    }
    run_counts = runs.groupBy(*SERIES_KEY, "run_start").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        ),
        F.count("close").alias("flat"),
    )
    return run_counts.groupBy(*SERIES_KEY).agg(
        *(F.sum(name).alias(name) for name in checks),
        F.max("flat").alias("longest_flat"),
    )


def interior_gaps(bars: DataFrame) -> DataFrame:
    """Return the gaps between consecutive bars of each series, with the number of missing bars.

    Intraday gaps are counted only within a date, daily gaps in weekdays and weekly gaps in
    whole weeks. No holiday calendar is applied.
    """
    bar_keys = bars.where(F.col("bar_interval").isin(*INTERVAL_SECONDS)).select(BAR_KEY)
    pairs = with_neighbours(bar_keys, SERIES_KEY, ["ts"], before_ts=("ts", 1))
    gap_start = F.col("ts")
    gap_end = F.col("before_ts")
    start_day = _days_since_monday(gap_start)
    end_day = _days_since_monday(gap_end)
    num_intervals = F.floor(
        seconds_between(gap_start, gap_end) / switch("bar_interval", INTERVAL_SECONDS)
    )
    missing_bars = (
        F.when(
            F.col("bar_interval").isin(INTRADAY),
            F.when(start_day == end_day, num_intervals - 1),
        )
        .when(
            F.col("bar_interval") == DAILY,
            _count_weekdays(end_day) - _count_weekdays(start_day + 1),
        )
        .when(
            F.col("bar_interval") == WEEKLY,
            F.floor(end_day / 7) - F.floor(start_day / 7) - 1,
        )
    )
    return pairs.select(
        *SERIES_KEY,
        gap_start.alias("after_ts"),
        gap_end,
        missing_bars.alias("missing_bars"),
    ).where("missing_bars >= 1")


def _days_since_monday(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.expr("DATE '1970-01-05'"))


def _count_weekdays(days: Column) -> Column:
    """Count the weekdays in a period of ``days`` days that starts on a Monday."""
    return 5 * F.floor(days / 7) + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def compare_daily_rollups(bars: DataFrame) -> DataFrame:
    """Reconcile each stored daily bar with the rollup of that date's most granular intraday bars."""
    finest_rollups = keep_first(
        resample(bars, DAILY), ["ticker", "ts"], [fineness("source_interval")]
    )
    rollups = finest_rollups.select(
        "ticker",
        F.col("ts").alias("day"),
        "source_interval",
        F.struct(*OHLCV).alias("rolled"),
    )
    daily_bars = bars.where(F.col("bar_interval") == DAILY).withColumn(
        "day", day_start("ts")
    )
    stored_volume = F.coalesce("volume", F.lit(0))
    rolled_volume = F.col("rolled.volume")
    prices_match = all_of(
        finite_or_null(name).eqNullSafe(F.col(f"rolled.{name}"))
        for name in PRICE_COLUMNS
    )
    return daily_bars.join(rollups, ["ticker", "day"]).select(
        "ticker",
        "ts",
        "source_interval",
        finite_or_null("close").alias("stored_close"),
        F.col("rolled.close").alias("rolled_close"),
        stored_volume.alias("stored_volume"),
        rolled_volume.alias("rolled_volume"),
        prices_match.alias("prices_match"),
        F.try_subtract(stored_volume, rolled_volume).alias("volume_gap"),
    )


def compare_vendors(vendor_bars: DataFrame) -> DataFrame:
    """Return the range of the vendors' latest closes for each bar with at least two vendors."""
    latest_closes = vendor_bars.groupBy(*BAR_KEY, "provider").agg(
        F.max_by("close", F.struct("payload_seq", "position")).alias("close")
    )
    return (
        latest_closes.groupBy(*BAR_KEY)
        .agg(
            F.count("*").cast("int").alias("n_providers"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min_by("provider", F.struct("close", "provider")).alias("low_provider"),
            F.min_by("provider", F.struct(F.negative("close"), "provider")).alias(
                "high_provider"
            ),
        )
        .where("n_providers >= 2")
        .withColumn("agree", F.expr("min_close = max_close"))
    )
