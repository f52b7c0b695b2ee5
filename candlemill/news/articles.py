"""Transform vendor article fields into article table rows.

The input fields are ``provider``, ``vendor_id``, ``url``, ``published``, ``title``, ``source`` and
``body``, all strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import switch, with_columns_no_pushdown
from candlemill.functions.text import null_to_empty, strip
from candlemill.functions.times import parse_news_time, format_timestamp
from candlemill.operators.dedupe import descending, keep_first
from candlemill.sources import vendors

ID_DIGITS = 24

# Each vendor's id prefix and the fields that identify an article. "time" is the parsed
# publication timestamp and "published" is the raw string.
_ID_RULES = {
    vendors.ALPHA_VANTAGE: ("alpha_", ["url", "time", "title"]),
    vendors.FINNHUB: ("finnhub_", ["vendor_id", "url", "time", "title"]),
    vendors.MARKETAUX: ("marketaux_", ["vendor_id", "url", "published", "title"]),
    vendors.NEWSAPI: ("newsapi_", ["url", "published", "title"]),
}

# Vendor display names used in the stored text.
_PROVIDER_LABELS = {
    vendors.ALPHA_VANTAGE: "Alpha Vantage",
    vendors.FINNHUB: "Finnhub",
    vendors.MARKETAUX: "Marketaux",
    vendors.NEWSAPI: "NewsAPI",
}

# Header line prefixes of the stored text, in order. A blank line and the body follow the header.
_HEADER_PREFIXES = ["Provider: ", "Title: ", "Source: ", "URL: "]


def news_id() -> Column:
    """Return an article's hash-based id, or null if ``ts`` is null or the vendor is unknown.

    The body is excluded from the hash, so a corrected article keeps the same id.
    """
    ts = F.col("ts")

    def build_content_id(prefix: str, fields: list[str]) -> Column:
        parts = [
            format_timestamp(ts) if name == "time" else null_to_empty(name)
            for name in fields
        ]
        digest = F.sha2(F.concat_ws("|", *parts), 256)
        return F.concat(F.lit(prefix), F.substring(digest, 1, ID_DIGITS))

    id_by_vendor = {
        vendor: build_content_id(*rule) for vendor, rule in _ID_RULES.items()
    }
    return F.when(F.isnotnull(ts), switch("provider", id_by_vendor))


def full_text() -> Column:
    """Concatenate an article's vendor, title, source, URL and body into the stored text."""
    label = F.coalesce(switch("provider", _PROVIDER_LABELS), "provider")
    header = [
        F.concat(F.lit(prefix), null_to_empty(value))
        for prefix, value in zip(
            _HEADER_PREFIXES, [label, "title", "source", "url"], strict=True
        )
    ]
    return strip(F.concat_ws("\n", *header, F.lit(""), null_to_empty("body")))


def extract_header_field(text: Column | str, prefix: str) -> Column:
    """Extract a header value from stored text, or an empty string if its line lacks ``prefix``."""
    line_index = _HEADER_PREFIXES.index(prefix)
    pattern = rf"\A(?:[^\n]*+\n){{{line_index}}}{prefix}([^\n]*)"
    return null_to_empty(F.regexp_extract(text, pattern, 1))


def extract_body_text(text: Column | str) -> Column:
    """Return the body of a stored text, removing the header lines if present."""
    prefixes = "|".join(prefix.strip() for prefix in _HEADER_PREFIXES)
    return strip(F.regexp_replace(text, rf"\A(?:(?:{prefixes})[^\n]*+\n?){{1,4}}", ""))


def as_articles(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the article table columns plus ``extra_cols``, dropping rows with no derivable id."""
    return feed.where(F.isnotnull("ts") & F.col("provider").isin(*_ID_RULES)).select(
        *extra_cols,
        news_id().alias("news_id"),
        "ts",
        F.lit("").alias("summary"),
        full_text().alias("full_text"),
    )


def parse_feed(raw_articles: DataFrame) -> DataFrame:
    """Parse ``published`` into ``ts`` and replace Finnhub's placeholder id of 0 with null."""
    is_missing_id = f"provider = '{vendors.FINNHUB}' AND vendor_id = '0'"
    return with_columns_no_pushdown(
        raw_articles,
        ts=parse_news_time(F.col("published")),
        vendor_id=F.expr(f"IF({is_missing_id}, NULL, vendor_id)"),
    )


def clean_batches(raw_articles: DataFrame) -> DataFrame:
    """Deduplicate articles by batch and id, keeping the last to arrive."""
    articles = as_articles(parse_feed(raw_articles), "batch_id", "seq")
    return keep_first(articles, ["batch_id", "news_id"], [descending("seq")]).drop(
        "seq"
    )


def keep_first_deliveries(raw_articles: DataFrame) -> DataFrame:
    """Deduplicate articles by id, keeping the last to arrive in each id's earliest batch."""
    articles = as_articles(parse_feed(raw_articles), "batch_id", "seq")
    return keep_first(articles, ["news_id"], ["batch_id", descending("seq")]).drop(
        "seq"
    )
