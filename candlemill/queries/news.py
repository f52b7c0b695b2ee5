"""Queries that ingest and analyse articles and impact labels."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.news import articles, impact, stories
from candlemill.plans import news as jobs
from candlemill.plans.factors import publish_news_pressure
from candlemill.schemas import (
    IMPACT_BATCHES,
    NEWS_IMPACT,
    NEWS_MASTER,
    PAYLOADS,
    PRICE_VOLUME,
    RAW_ARTICLES,
)
from candlemill.session import new_scratch_path
from candlemill.sources.tables import read_table, table_path
from candlemill.store import Store


def normalize_news_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each incoming article's publication timestamp from its vendor-specific format."""
    return articles.parse_feed(read_table(spark, folder, RAW_ARTICLES)).select(
        "seq", "ts"
    )


def assign_news_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each incoming article the content-based ID the store uses for deduplication."""
    feed_df = articles.parse_feed(read_table(spark, folder, RAW_ARTICLES))
    return feed_df.select("seq", articles.news_id().alias("news_id"))


def compose_news_text(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each incoming article's fields into the ``full_text`` column."""
    feed_df = read_table(spark, folder, RAW_ARTICLES)
    return feed_df.select("seq", articles.full_text().alias("full_text"))


def clean_news(spark: SparkSession, folder: str) -> DataFrame:
    """Convert incoming article batches to table rows, deduplicated by batch and news ID."""
    return articles.clean_batches(read_table(spark, folder, RAW_ARTICLES))


def append_new_news(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batches and return the article table; ``batch_id`` marks inserted rows."""
    store = Store.scratch_copy(spark, folder)
    jobs.append_article_batches(store, read_table(spark, folder, RAW_ARTICLES))
    return store.table(NEWS_MASTER).read(provenance=True).drop("payload_seq")


def ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full news job and return the article table; ``payload_seq`` marks inserted rows."""
    store_path = new_scratch_path(spark, "store")
    jobs.run_news_flow(
        spark, table_path(folder, PAYLOADS), store_path, seed_path=folder
    )
    return (
        Store(spark, store_path)
        .table(NEWS_MASTER)
        .read(provenance=True)
        .drop("batch_id")
    )


def append_news_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch that satisfies the impact constraint and return the impact table."""
    store = Store.scratch_copy(spark, folder)
    jobs.append_impact_batches(store, read_table(spark, folder, IMPACT_BATCHES))
    return store.table(NEWS_IMPACT).read(provenance=True)


def link_news_to_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions of stored tickers per article, since ingestion does not retain tickers."""
    return stories.count_ticker_mentions(
        read_table(spark, folder, NEWS_MASTER), read_table(spark, folder, PRICE_VOLUME)
    )


def group_news_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each article to a story, grouping duplicate articles that have different IDs."""
    return stories.group_stories(read_table(spark, folder, NEWS_MASTER))


def daily_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impact labels into a daily sentiment series per ticker."""
    return impact.daily_sentiment(
        read_table(spark, folder, NEWS_IMPACT), read_table(spark, folder, NEWS_MASTER)
    )


def news_event_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ticker's returns around each labelled article."""
    return impact.event_returns(
        *(
            read_table(spark, folder, spec)
            for spec in (NEWS_IMPACT, NEWS_MASTER, PRICE_VOLUME)
        )
    )


def publish_news_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the news factor: each bar's time-decayed sum of its ticker's prior story impacts."""
    return publish_news_pressure(Store.scratch_copy(spark, folder))


def summarize_news(spark: SparkSession, folder: str) -> DataFrame:
    """Fill blank summaries with each article's key sentences and return the article table."""
    store = Store.scratch_copy(spark, folder)
    jobs.fill_summaries(store)
    return store.read(NEWS_MASTER)
