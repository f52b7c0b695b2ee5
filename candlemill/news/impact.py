"""Sentiment and event returns derived from judgements of an article's impact on a ticker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import is_tradable
from candlemill.functions.times import day_start
from candlemill.intervals import DAILY
from candlemill.operators.blocks import with_neighbours
from candlemill.operators.skew import salted_join
from candlemill.operators.timeline import asof_join
from candlemill.session import materialize


def deduplicate_judgements(impacts: DataFrame) -> DataFrame:
    """Return distinct valid (article, uppercased ticker, impact) rows, keeping any conflicts."""
    valid = impacts.where(
        "news_id IS NOT NULL AND ticker IS NOT NULL AND impact IN (1, 0, -1)"
    )
    return valid.select(
        "news_id", F.upper("ticker").alias("ticker"), "impact"
    ).distinct()


def dated_judgements(impacts: DataFrame, articles: DataFrame) -> DataFrame:
    """Join deduplicated judgements to their article's ``ts``, dropping those without one."""
    timestamps = articles.where("ts IS NOT NULL").select("news_id", "ts")
    return salted_join(deduplicate_judgements(impacts), timestamps, ["news_id"])


def daily_sentiment(
    impacts: DataFrame, articles: DataFrame, days: int = 7
) -> DataFrame:
    """Aggregate judgements by ticker and date into counts, mean impact and its rolling mean.

    The window runs over one row per date, so partition size is bounded by the number of dates
    regardless of a ticker's news volume.
    """
    counts = (
        dated_judgements(impacts, articles)
        .groupBy("ticker", F.to_date("ts").alias("news_date"))
        .agg(
            F.expr("count_if(impact = 1) AS n_bullish"),
            F.expr("count_if(impact = 0) AS n_neutral"),
            F.expr("count_if(impact = -1) AS n_bearish"),
        )
    )
    net_impact = F.expr("n_bullish - n_bearish")
    total = F.expr("n_bullish + n_neutral + n_bearish")
    ticker_window = Window.partitionBy("ticker").orderBy(F.unix_date("news_date"))
    rolling_window = ticker_window.rangeBetween(1 - days, 0)
    return counts.withColumns(
        {
            "sentiment": net_impact / total,
            f"sentiment_{days}d": F.sum(net_impact).over(rolling_window)
            / F.sum(total).over(rolling_window),
        }
    )


def event_returns(
    impacts: DataFrame,
    articles: DataFrame,
    bars: DataFrame,
    horizons: Sequence[int] = (1, 5),
) -> DataFrame:
    """Compute each judgement's forward returns from the last close before its date.

    ``horizons`` are measured in daily bars.
    """
    closes = bars.where((F.col("bar_interval") == DAILY) & is_tradable(F.col("close")))
    forward_closes = with_neighbours(
        closes.select("ticker", "ts", "close"),
        ["ticker"],
        ["ts"],
        **{f"close_{n}": ("close", n) for n in horizons},
    )
    judgements = materialize(dated_judgements(impacts, articles))
    return asof_join(
        judgements, forward_closes, ["ticker"], day_start("ts"), "base"
    ).selectExpr(
        "news_id",
        "ticker",
        "impact",
        "base.ts AS base_ts",
        *(f"base.close_{n} / base.close - 1 AS return_after_{n}" for n in horizons),
    )
