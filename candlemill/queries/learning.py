"""Queries that train a model on historical data and return its out-of-sample predictions.

Queries that accept ``store_path`` save their model in that store, or in a scratch store if it is
omitted. Pass ``news_impact`` or ``next_return`` to :meth:`candlemill.store.Store.model_path` to
locate the saved model.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import before_date
from candlemill.learning import next_return, volatility
from candlemill.learning.news_impact import build_labelled_examples
from candlemill.learning.regimes import market_regimes
from candlemill.plans import judging
from candlemill.queries.research import CHOSEN_FACTORS
from candlemill.schemas import (
    FACTOR_VALUES,
    NEWS_IMPACT,
    NEWS_MASTER,
    PAYLOADS,
    PRICE_VOLUME,
)
from candlemill.session import materialize, new_scratch_path
from candlemill.sources.tables import read_table, table_path
from candlemill.store import Store

NEWS_CUTOFF = date(2026, 1, 1)


def _open_store(spark: SparkSession, folder: str, path: str | None) -> Store:
    return Store(spark, path or new_scratch_path(spark, "store"), folder)


def learn_news_impact(
    spark: SparkSession,
    folder: str,
    cutoff: date = NEWS_CUTOFF,
    store_path: str | None = None,
) -> DataFrame:
    """Train on labelled articles before the cutoff and predict impact for those on or after it."""
    store = _open_store(spark, folder, store_path)
    articles_df = store.read(NEWS_MASTER).where(~before_date("ts", cutoff))
    test_df = build_labelled_examples(store.read(NEWS_IMPACT), articles_df)
    model = judging.train_impact_model(store, cutoff)
    predictions_df = (
        model.score(test_df)
        if model
        else test_df.withColumn("predicted_impact", F.lit(0))
    )
    return predictions_df.select("news_id", "ticker", "label", "predicted_impact")


def judge_new_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Score unlabelled ticker mentions with the news model and return the added impact labels."""
    paths = table_path(folder, PAYLOADS), new_scratch_path(spark, "store")
    return judging.judge_new_articles(
        spark, *paths, seed_path=folder, cutoff=NEWS_CUTOFF
    )


def learn_next_return(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2026, 1, 12),
    names: Sequence[str] = CHOSEN_FACTORS,
    store_path: str | None = None,
) -> DataFrame:
    """Return the actual and predicted next return for daily bars on or after the cutoff."""
    store = _open_store(spark, folder, store_path)
    factor_values_df = store.read(FACTOR_VALUES)
    bars_df = store.read(PRICE_VOLUME)
    examples_df = materialize(
        next_return.build_return_examples(factor_values_df, bars_df, names)
    )
    model = next_return.train(examples_df, names, cutoff)
    store.keep_model("next_return", lambda path: model.save(spark, path))
    test_df = examples_df.where(F.isnotnull("next_return") & ~before_date("ts", cutoff))
    return test_df.select(
        "ticker", "ts", "next_return", model.prediction().alias("predicted_return")
    )


def forecast_volatility(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 11, 1)
) -> DataFrame:
    """Return realized and forecast forward volatility for daily bars on or after the cutoff."""
    examples_df = materialize(
        volatility.build_volatility_examples(read_table(spark, folder, PRICE_VOLUME))
    )
    model = volatility.train(examples_df, cutoff)
    test_df = examples_df.where(F.isnotnull("realized") & ~before_date("ts", cutoff))
    return test_df.select(
        "ticker", "ts", "realized", volatility.forecast(model).alias("forecast")
    )


def cluster_market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster daily bars into four regimes by trend, volatility and relative volume."""
    return market_regimes(read_table(spark, folder, PRICE_VOLUME))
