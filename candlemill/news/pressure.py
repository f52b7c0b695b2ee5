"""News pressure: the exponentially decayed sum of a ticker's past story impacts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import epoch_micros
from candlemill.news.impact import deduplicate_judgements
from candlemill.news.stories import group_stories
from candlemill.operators.blocks import Blocks
from candlemill.operators.recurrence import (
    DecayingTotal,
    Jointly,
    RunningTotal,
    with_states,
)
from candlemill.operators.skew import salted_join
from candlemill.operators.timeline import asof_join
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize

_TOTALS = Jointly.of(
    [
        DecayingTotal(("kept", "worth"), ("level",)),
        RunningTotal(("n_events",), ("n_stories",)),
    ]
)


def story_events(impacts: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the earliest ``ts`` and its mean impact (``worth``) per story and ``ticker``."""
    timestamps = articles.where("ts IS NOT NULL").select("news_id", "ts")
    story_articles = (
        group_stories(articles)
        .select("news_id", "story_id")
        .join(timestamps, "news_id")
    )
    return (
        salted_join(deduplicate_judgements(impacts), story_articles, ["news_id"])
        .groupBy("story_id", "ticker", "ts")
        .agg(F.avg("impact").alias("worth"))
        .groupBy("story_id", "ticker")
        .agg(F.min("ts").alias("ts"), F.min_by("worth", "ts").alias("worth"))
    )


def news_pressure(
    events: DataFrame, bars: DataFrame, half_life: timedelta
) -> DataFrame:
    """Compute the decayed sum and count of the ticker's prior events for each bar that has any.

    The sum is accumulated across events, then the latest value is decayed to the bar's timestamp.
    This needs neither a lookback cutoff nor a range join between events and bars.
    """
    if half_life <= timedelta(0):
        raise ValueError("The half-life must be positive.")

    def compute_decay(start_ts: Column) -> Column:
        age_micros = epoch_micros(F.col("ts")) - epoch_micros(start_ts)
        return F.pow(0.5, age_micros / (half_life / timedelta(microseconds=1)))

    event_totals = materialize(
        events.groupBy("ticker", "ts").agg(
            F.sum("worth").alias("worth"), F.count("*").cast("double").alias("n_events")
        )
    )
    blocks = Blocks.plan(event_totals, ["ticker"], ["ts"], before=1)
    decay = F.coalesce(compute_decay(F.lag("ts").over(blocks.window)), F.lit(0.0))
    inputs = blocks.trim(blocks.assign(event_totals).withColumn("kept", decay))
    states = materialize(
        with_states(inputs, blocks, _TOTALS).select("ticker", "ts", *_TOTALS.state)
    )
    joined = asof_join(bars.select(BAR_KEY), states, ["ticker"], F.col("ts"), "news")
    return joined.where("news IS NOT NULL").select(
        *BAR_KEY,
        (F.col("news.level") * compute_decay(F.col("news.ts"))).alias("factor_value"),
        F.col("news.n_stories").cast("long").alias("n_stories"),
    )
