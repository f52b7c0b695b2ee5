"""Jobs that add articles and impact judgements to the store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from candlemill.news.articles import keep_first_deliveries
from candlemill.news.summaries import generate_missing_summaries
from candlemill.operators.dedupe import descending, keep_first
from candlemill.operators.skew import lookup_join
from candlemill.plans.quarantine import quarantine
from candlemill.schemas import IMPACT_BATCHES, NEWS_IMPACT, NEWS_MASTER, PAYLOADS
from candlemill.sources.news_payloads import extract_articles, validate_news_payloads
from candlemill.sources.tables import ensure_parallelism, read_path
from candlemill.store import Commit, Store
from candlemill.store.constraints import failed_check, set_aside

log = logging.getLogger(__name__)


def append_article_batches(store: Store, raw_articles: DataFrame) -> Commit:
    """Clean raw article batches and insert the articles with new IDs. Idempotent."""
    return _insert_new_articles(store, keep_first_deliveries(raw_articles))


def ingest_payloads(store: Store, payloads_df: DataFrame) -> Commit:
    """Insert new articles from raw news payloads and quarantine invalid payloads.

    Deduplication prefers the stored article, then the earliest payload, then the last item in
    that payload. Idempotent.
    """
    articles_df = extract_articles(
        quarantine(store, validate_news_payloads(payloads_df))
    )
    order_by = ["payload_seq", descending("position")]
    return _insert_new_articles(store, keep_first(articles_df, ["news_id"], order_by))


def run_news_flow(
    spark: SparkSession,
    payloads_path: str,
    store_path: str,
    *,
    seed_path: str | None = None
) -> Commit:
    """Run news ingestion end to end. The commit's ``rows`` is the number of articles inserted."""
    payloads_df = ensure_parallelism(
        read_path(spark, payloads_path, PAYLOADS), "payload_seq"
    )
    return ingest_payloads(Store(spark, store_path, seed_path), payloads_df)


def append_impact_batches(
    store: Store, batches_df: DataFrame, tag: str | None = None
) -> Commit:
    """Append batches whose impacts are all 1, 0, -1 or null, and reject other batches entirely.

    Invalid rows are written to the reject table. Judgements have no primary key, so pass a
    ``tag`` to make reruns idempotent.
    """
    violation = failed_check(NEWS_IMPACT)
    rejected_df = set_aside(store, IMPACT_BATCHES, batches_df, violation)
    invalid_batch_ids_df = (
        batches_df.where(violation.isNotNull()).select("batch_id").distinct()
    )
    valid_df = lookup_join(batches_df, invalid_batch_ids_df, ["batch_id"], "left_anti")
    commit = store.table(NEWS_IMPACT).append(valid_df, tag)
    log.info(
        "Appended %d judgements; %d broke the constraint",
        commit.rows,
        rejected_df.count(),
    )
    return commit


def fill_summaries(store: Store) -> Commit:
    """Backfill blank summaries from the article text, leaving existing summaries unchanged."""
    table = store.table(NEWS_MASTER)
    commit = table.upsert(generate_missing_summaries(table.read(provenance=True)))
    log.info("Summarized %d articles", commit.rows)
    return commit


def _insert_new_articles(store: Store, articles_df: DataFrame) -> Commit:
    commit = store.table(NEWS_MASTER).insert_new(articles_df)
    log.info("Inserted %d articles", commit.rows)
    return commit
