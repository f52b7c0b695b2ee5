"""Parse articles from news vendor responses."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import json
from candlemill.functions.columns import switch, with_columns_no_pushdown
from candlemill.functions.text import empty_to_null
from candlemill.functions.times import parse_epoch, parse_news_time
from candlemill.news.articles import as_articles
from candlemill.operators.dedupe import descending, keep_first
from candlemill.sources import vendors
from candlemill.sources.verdicts import validate_payloads


class _FieldMapping(NamedTuple):
    """A vendor's JSON keys for its item array and item fields."""

    array: str | None
    published: str
    title: str
    bodies: tuple[str, ...]


# JSON keys per news vendor: item array, publication time, title and body fields.
_FIELD_MAPPINGS = {
    vendors.ALPHA_VANTAGE: _FieldMapping(
        "feed", "time_published", "title", ("summary", "overall_sentiment_label")
    ),
    vendors.FINNHUB: _FieldMapping(None, "datetime", "headline", ("summary",)),
    vendors.MARKETAUX: _FieldMapping(
        "data", "published_at", "title", ("description", "snippet")
    ),
    vendors.NEWSAPI: _FieldMapping(
        "articles", "publishedAt", "title", ("description", "content")
    ),
}

_ITEM_FIELDS = {"id", "source", "url", "uuid"}.union(
    *(
        {mapping.published, mapping.title, *mapping.bodies}
        for mapping in _FIELD_MAPPINGS.values()
    )
)
# All vendors share one item schema.
_ITEM_SCHEMA = ", ".join(f"{name} string" for name in sorted(_ITEM_FIELDS))


def _parse_items(vendor: str) -> Column:
    marked_body = json.mark_strings(F.col("body"), '"(?:id|source)')
    items = json.object_array(marked_body, _FIELD_MAPPINGS[vendor].array, _ITEM_SCHEMA)
    if vendor != vendors.FINNHUB:
        return items
    # The Finnhub API has no limit parameter, so apply the request's limit here.
    limit = F.expr(f"greatest(coalesce(max_items, {vendors.DEFAULT_NEWS_ITEMS}), 0)")
    return F.slice(items, 1, limit)


def validate_news_payloads(
    payloads: DataFrame, providers: tuple[str, ...] = vendors.NEWS_VENDORS
) -> DataFrame:
    """Add each news payload's ``verdict`` and replace its body with ``items`` (null if invalid)."""
    items = switch("provider", {vendor: _parse_items(vendor) for vendor in providers})
    validated = validate_payloads(payloads.where("kind = 'news'"), providers).drop(
        "series"
    )
    return validated.withColumn("items", F.when(F.col("verdict") == "ok", items)).drop(
        "body"
    )


def delivered_articles(
    payloads: DataFrame, providers: tuple[str, ...] = vendors.NEWS_VENDORS
) -> DataFrame:
    """Validate the given vendors' payloads and run :func:`extract_articles` on them."""
    provider_payloads = payloads.where(F.col("provider").isin(*providers))
    return extract_articles(
        validate_news_payloads(provider_payloads, providers), providers
    )


def extract_articles(
    validated: DataFrame, providers: tuple[str, ...] = vendors.NEWS_VENDORS
) -> DataFrame:
    """Extract every article with a parseable timestamp, without shuffling or deduplicating.

    Each article includes its ``payload_seq`` and its ``position`` in the response body. Articles
    are not filtered by the request's time range.
    """
    items = validated.select(
        "payload_seq", "provider", F.posexplode_outer("items").alias("position", "item")
    )
    item = F.col("item")
    mappings = {vendor: _FIELD_MAPPINGS[vendor] for vendor in providers}
    is_finnhub = F.col("provider") == vendors.FINNHUB
    finnhub_id = F.when(json.is_truthy(item["id"]), json.strip_marker(item["id"]))
    source_name = F.when(
        json.starts_with_object(item["source"]),
        F.from_json(item["source"], "name string")["name"],
    ).otherwise(json.strip_marker(item["source"]))
    articles = items.withColumns(
        {
            "vendor_id": F.when(is_finnhub, finnhub_id).otherwise(item["uuid"]),
            "url": item["url"],
            "published": switch(
                "provider", {v: item[m.published] for v, m in mappings.items()}
            ),
            "title": switch(
                "provider", {v: item[m.title] for v, m in mappings.items()}
            ),
            "source": source_name,
            "body": switch(
                "provider", {v: _extract_body(item, m) for v, m in mappings.items()}
            ),
        }
    ).drop("item")
    published = F.col("published")
    ts = F.when(is_finnhub, parse_epoch(published, 1)).otherwise(
        parse_news_time(published)
    )
    return as_articles(
        with_columns_no_pushdown(articles, ts=ts), "payload_seq", "position"
    )


def _extract_body(item: Column, mapping: _FieldMapping) -> Column:
    return F.coalesce(*(empty_to_null(item[name]) for name in mapping.bodies))


def decode_articles(
    payloads: DataFrame, providers: tuple[str, ...] = vendors.NEWS_VENDORS
) -> DataFrame:
    """Parse articles and deduplicate by payload and news ID, keeping the last occurrence."""
    articles = delivered_articles(payloads, providers)
    deduplicated = keep_first(
        articles, ["payload_seq", "news_id"], [descending("position")]
    )
    return deduplicated.drop("position")
