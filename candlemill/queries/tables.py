"""Previews and ad hoc SQL queries for the five tables. Nulls sort last in every preview."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.ranking import top_rows
from candlemill.schemas import (
    BAR_COLUMNS,
    FACTOR_COLUMNS,
    FACTOR_MASTER,
    FACTOR_VALUES,
    NEWS_IMPACT,
    NEWS_MASTER,
    PRICE_VOLUME,
)
from candlemill.sources.tables import read_table
from candlemill.store import Store

PREVIEW_ROWS = 20

# Per ticker, count the bars at a given interval, the factors at that interval that meet a minimum
# Sharpe ratio, and the articles with a given impact. Keys are deduplicated before each join.
TICKER_OVERVIEW = """
WITH series AS (
    SELECT ticker, bar_interval, count(*) AS n_bars
    FROM price_volume WHERE bar_interval = ? GROUP BY ALL
), factors AS (
    SELECT ticker, bar_interval, count(*) AS n_good_factors
    FROM (SELECT DISTINCT ticker, bar_interval, factor_name FROM factor_values)
    JOIN factor_master USING (factor_name)
    WHERE historical_sharpe >= ? AND NOT isnan(historical_sharpe) GROUP BY ALL
), articles AS (
    SELECT ticker, count(*) AS n_articles, max(ts) AS last_article_ts
    FROM (SELECT DISTINCT ticker, news_id FROM news_impact WHERE impact = ?)
    JOIN news_master USING (news_id) GROUP BY ALL
)
SELECT ticker, n_bars, coalesce(n_good_factors, 0) AS n_good_factors,
       coalesce(n_articles, 0) AS n_articles, last_article_ts
FROM series LEFT JOIN factors USING (ticker, bar_interval) LEFT JOIN articles USING (ticker)
"""


def _preview(df: DataFrame, order_by: list[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows, sorting ``ts`` descending and other columns ascending."""
    sort_keys = [
        F.desc_nulls_last(name) if name == "ts" else F.asc_nulls_last(name)
        for name in order_by
    ]
    return top_rows(df, sort_keys, limit)


def top_bars(spark: SparkSession, folder: str, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Preview bars ordered by ticker and interval, then newest first."""
    bars = read_table(spark, folder, PRICE_VOLUME).select(BAR_COLUMNS)
    return _preview(bars, ["ticker", "bar_interval", "ts"], limit)


def top_factor_values(
    spark: SparkSession, folder: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview factor values ordered by ticker and interval, then newest first."""
    values = read_table(spark, folder, FACTOR_VALUES).select(FACTOR_COLUMNS)
    return _preview(values, FACTOR_COLUMNS, limit)


def top_factor_catalog(
    spark: SparkSession, folder: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the factor catalog ordered by factor name."""
    return _preview(read_table(spark, folder, FACTOR_MASTER), ["factor_name"], limit)


def latest_news(
    spark: SparkSession, folder: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the latest stored articles."""
    return _preview(read_table(spark, folder, NEWS_MASTER), ["ts", "news_id"], limit)


def top_news_impact(
    spark: SparkSession, folder: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview news impact labels ordered by article and ticker."""
    return _preview(
        read_table(spark, folder, NEWS_IMPACT), list(NEWS_IMPACT.columns), limit
    )


def query_tables(
    spark: SparkSession,
    folder: str,
    statement: str = TICKER_OVERVIEW,
    parameters: Sequence[Any] = ("1day", 0.5, 1),
) -> DataFrame:
    """Run SQL with positional parameters on the five tables; defaults to the ticker overview."""
    return Store.scratch_copy(spark, folder).sql(statement, parameters)
