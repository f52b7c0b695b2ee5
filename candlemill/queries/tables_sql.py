"""The table previews and ticker overview as DuckDB SQL, where nulls sort last by default."""

from candlemill.queries.fragments_sql import BAR_COLUMNS


def _preview_sql(table: str, order_by: str, columns: str = "*") -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {order_by}) AS row_no, {columns}
    FROM {table} QUALIFY row_no <= 20
    """


TOP_BARS = _preview_sql("price_volume", "ticker, bar_interval, ts DESC", BAR_COLUMNS)
TOP_FACTOR_VALUES = _preview_sql(
    "factor_values",
    "ticker, bar_interval, ts DESC, factor_name, factor_value",
    "ticker, bar_interval, ts, factor_name, factor_value",
)
TOP_FACTOR_CATALOG = _preview_sql("factor_master", "factor_name")
LATEST_NEWS = _preview_sql("news_master", "ts DESC, news_id")
TOP_NEWS_IMPACT = _preview_sql("news_impact", "news_id, ticker, impact")

QUERY_TABLES = """
SELECT ticker, n_bars,
       (SELECT count(DISTINCT factor_name)
        FROM factor_values v JOIN factor_master USING (factor_name)
        WHERE v.ticker = t.ticker AND bar_interval = '1day'
          AND historical_sharpe >= 0.5 AND NOT isnan(historical_sharpe)) AS n_good_factors,
       (SELECT count(DISTINCT news_id) FROM news_impact i JOIN news_master USING (news_id)
        WHERE i.ticker = t.ticker AND impact = 1) AS n_articles,
       (SELECT max(ts) FROM news_impact i JOIN news_master USING (news_id)
        WHERE i.ticker = t.ticker AND impact = 1) AS last_article_ts
FROM (SELECT ticker, count(*) AS n_bars
      FROM price_volume WHERE bar_interval = '1day' GROUP BY ALL) t
"""
