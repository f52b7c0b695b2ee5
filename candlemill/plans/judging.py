"""Jobs that train and persist the news impact model and write predictions to the impact table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import before_date
from candlemill.learning.news_impact import ImpactModel, build_labelled_examples
from candlemill.news.impact import deduplicate_judgements
from candlemill.news.stories import count_ticker_mentions
from candlemill.plans.news import run_news_flow
from candlemill.schemas import NEWS_IMPACT, NEWS_MASTER, PRICE_VOLUME
from candlemill.store import Store

log = logging.getLogger(__name__)

IMPACT_MODEL = "news_impact"


def train_impact_model(store: Store, cutoff: date | None = None) -> ImpactModel | None:
    """Train the impact model on stored judgements and save it.

    If ``cutoff`` is set, only articles before that date are used.
    """
    training_df = build_labelled_examples(
        store.read(NEWS_IMPACT), store.read(NEWS_MASTER)
    )
    if cutoff:
        training_df = training_df.where(before_date("ts", cutoff))
    if model := ImpactModel.train(training_df):
        store.keep_model(IMPACT_MODEL, model.save)
    return model


def judge_new_articles(
    spark: SparkSession,
    payloads_path: str,
    store_path: str,
    *,
    seed_path: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Ingest raw news payloads, then score each ticker mention that has no judgement yet.

    Uses the saved model, training one only if none exists. With no model or training data, every
    mention is labelled neutral. Returns the appended rows. They are written in a single commit,
    so a rerun is a no-op.
    """
    run_news_flow(spark, payloads_path, store_path, seed_path=seed_path)
    store = Store(spark, store_path, seed_path)
    model_path = store.model_path(IMPACT_MODEL)
    model = (
        ImpactModel.load(model_path)
        if model_path
        else train_impact_model(store, cutoff)
    )

    impact_table = store.table(NEWS_IMPACT)
    articles_df = store.read(NEWS_MASTER)
    existing_keys_df = deduplicate_judgements(impact_table.read()).selectExpr(
        "news_id", "ticker AS upper_ticker"
    )
    unscored_df = (
        count_ticker_mentions(articles_df, store.read(PRICE_VOLUME))
        .selectExpr("news_id", "ticker", "upper(ticker) AS upper_ticker")
        .join(existing_keys_df, existing_keys_df.columns, "left_anti")
        .join(articles_df.select("news_id", "full_text"), "news_id")
    )
    scored_df = (
        model.score(unscored_df)
        if model
        else unscored_df.selectExpr("*", "0 AS predicted_impact")
    )
    commit = impact_table.append(
        scored_df.withColumnRenamed("predicted_impact", "impact")
    )
    log.info("Appended %d judgements", commit.rows)
    return impact_table.written_by(commit)
