"""Queries that compute and store technical factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.bars.coverage import price_requests
from candlemill.factors import indicators, signals
from candlemill.factors.compute import compute_long_factors, compute_wide_factors
from candlemill.plans.factors import evaluate_catalog, publish_factor, refresh_series
from candlemill.schemas import FACTOR_COLUMNS, FACTOR_VALUES, PRICE_VOLUME, REQUESTS
from candlemill.sources.tables import read_table
from candlemill.store import Store
from candlemill.store.constraints import Refused

OPENING_GAP = indicators.CustomFactor(
    name="opening_gap",
    description="Open / Close[-1] - 1",
    calculation=lambda history: F.try_divide("open", history.lag("close")) - 1,
)


def _read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRICE_VOLUME)


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple, log and multi-bar returns, momentum and rate of change for each bar."""
    return compute_wide_factors(_read_bars(spark, folder), [indicators.Returns()])


def volatility_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling volatility of one-bar returns over 5, 10 and 20 bars."""
    return compute_wide_factors(_read_bars(spark, folder), [indicators.Volatility()])


def moving_average_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple moving averages of the close over 5, 10, 20 and 50 bars."""
    return compute_wide_factors(
        _read_bars(spark, folder), [indicators.MovingAverages()]
    )


def macd_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the EMAs, MACD, signal line and histogram for each bar."""
    return compute_wide_factors(_read_bars(spark, folder), [indicators.Macd()])


def rsi_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar relative strength index for each bar."""
    return compute_wide_factors(
        _read_bars(spark, folder), [indicators.RelativeStrength()]
    )


def stochastic_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KDJ lines and Williams %R for each bar."""
    return compute_wide_factors(_read_bars(spark, folder), [indicators.Stochastic()])


def range_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's average true range, high-low spread and close position in its range."""
    return compute_wide_factors(_read_bars(spark, folder), [indicators.Ranges()])


def bollinger_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-bar Bollinger bands, band width and close z-score for each bar."""
    return compute_wide_factors(_read_bars(spark, folder), [indicators.Bollinger()])


def volume_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-bar average volume and each bar's volume relative to it."""
    return compute_wide_factors(
        _read_bars(spark, folder), [indicators.RelativeVolume()]
    )


def obv_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute on-balance volume for each bar, accumulated over the series' full history."""
    return compute_wide_factors(
        _read_bars(spark, folder), [indicators.OnBalanceVolume()]
    )


def cci_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-bar commodity channel index for each bar."""
    return compute_wide_factors(
        _read_bars(spark, folder), [indicators.CommodityChannel()]
    )


def factors_long(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all 36 built-in factors per series in long format, omitting undefined values."""
    return compute_long_factors(_read_bars(spark, folder))


def refresh_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the built-in factors for all requested series and return the factor table."""
    store = Store.scratch_copy(spark, folder)
    refresh_series(store, price_requests(read_table(spark, folder, REQUESTS)))
    return store.read(FACTOR_VALUES).select(FACTOR_COLUMNS)


def publish_custom_factor(
    spark: SparkSession, folder: str, factor: indicators.CustomFactor = OPENING_GAP
) -> DataFrame:
    """Publish a custom factor and return the appended rows (empty if its name already exists)."""
    store = Store.scratch_copy(spark, folder)
    table = store.table(FACTOR_VALUES)
    try:
        appended_df = table.written_by(publish_factor(store, factor))
    except Refused:
        appended_df = table.read().limit(0)
    return appended_df.select(FACTOR_COLUMNS)


def latest_factor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value of each built-in and custom factor per series, for screening."""
    return signals.get_latest_factor_values(
        _read_bars(spark, folder), read_table(spark, folder, FACTOR_VALUES)
    )


def macd_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find every MACD signal line crossover, with the RSI and relative volume at that bar."""
    return signals.find_macd_crossovers(_read_bars(spark, folder))


def align_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each intraday bar to the latest daily trend from an earlier day."""
    return signals.with_daily_trend(_read_bars(spark, folder))


def evaluate_factor_formulas(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every catalog formula and return the defined factor values in long format."""
    return evaluate_catalog(Store.scratch_copy(spark, folder))
