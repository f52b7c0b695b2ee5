"""Ticker mention counts and story clustering for stored articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import empty_to_null
from candlemill.news.articles import extract_header_field
from candlemill.operators.blocks import with_group_totals
from candlemill.operators.graphs import group_by_shared_labels
from candlemill.operators.skew import lookup_join
from candlemill.session import materialize


def count_ticker_mentions(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """Count the mentions of each stored ticker in each article's full text.

    A mention must match a whole token of letters, digits and ``.-/``, ignoring trailing punctuation.
    """
    tokens = F.regexp_extract_all("full_text", F.lit("[A-Za-z0-9./-]+"), 0)
    candidates = articles.select(
        "news_id", F.explode_outer(tokens).alias("run")
    ).select("news_id", F.rtrim("run", F.lit("./-")).alias("ticker"))
    tickers = materialize(bars.select("ticker").distinct())
    mentions = lookup_join(candidates, tickers, ["ticker"], "left_semi")
    return mentions.groupBy("news_id", "ticker").agg(F.count("*").alias("mentions"))


def group_stories(articles: DataFrame) -> DataFrame:
    """Assign each article a ``story_id`` (the story's minimum ``news_id``) and ``story_size``.

    Articles belong to the same story if they share a URL, ignoring its query and fragment, or
    have the same title and date. Matching is transitive.
    """
    title = empty_to_null(F.trim(F.lower(extract_header_field("full_text", "Title: "))))
    url = empty_to_null(
        F.regexp_extract(extract_header_field("full_text", "URL: "), "^[^?#]*", 0)
    )
    labels = F.array(
        F.concat(F.lit("link "), url),
        F.concat(F.lit("title "), F.to_date("ts").cast("string"), F.lit(" "), title),
    )
    node_labels = articles.select(
        F.col("news_id").alias("node"), F.explode(labels).alias("label")
    )
    edges = group_by_shared_labels(materialize(node_labels.where("label IS NOT NULL")))
    endpoints = edges.selectExpr(
        "explode(array(node, root)) AS news_id", "root AS story_id"
    )
    members = endpoints.distinct()
    members_with_size = with_group_totals(
        members, ["story_id"], ["news_id"], story_size=F.count("*")
    )
    return (
        articles.select("news_id")
        .join(members_with_size, "news_id", "left")
        .withColumn("story_id", F.coalesce("story_id", "news_id"))
        .fillna({"story_size": 1})
    )
