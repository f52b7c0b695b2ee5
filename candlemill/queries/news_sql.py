"""DuckDB SQL versions of the news queries."""

from candlemill.queries import fragments_sql as sql
from candlemill.queries.payloads_sql import VENDOR_ARTICLES

_FEED = f"""
SELECT seq, batch_id, {sql.NEWS_ID} AS news_id, ts, '' AS summary, {sql.FULL_TEXT} AS full_text
FROM (
    SELECT * REPLACE (if(provider = 'finnhub', nullif(vendor_id, '0'), vendor_id) AS vendor_id),
           {sql.news_time("published")} AS ts
    FROM raw_articles
)
"""

NORMALIZE_NEWS_TIMES = f"SELECT seq, ts FROM ({_FEED})"
ASSIGN_NEWS_IDS = f"SELECT seq, news_id FROM ({_FEED})"
COMPOSE_NEWS_TEXT = f"SELECT seq, full_text FROM ({_FEED})"

CLEAN_NEWS = f"""
SELECT * EXCLUDE (seq) FROM ({_FEED}) WHERE news_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY batch_id, news_id)
"""

APPEND_NEW_NEWS = f"""
FROM (FROM news_master UNION ALL BY NAME ({CLEAN_NEWS}))
QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY batch_id NULLS FIRST) = 1
"""

INGEST_NEWS = f"""
FROM (FROM news_master UNION ALL BY NAME ({VENDOR_ARTICLES}))
QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY payload_seq NULLS FIRST) = 1
"""

APPEND_NEWS_IMPACT = """
FROM news_impact UNION ALL BY NAME
FROM impact_batches
WHERE batch_id NOT IN (SELECT batch_id FROM impact_batches WHERE impact NOT IN (1, 0, -1))
"""

LINK_NEWS_TO_TICKERS = """
SELECT news_id, ticker, count(*) AS mentions
FROM (
    SELECT news_id, rtrim(unnest(regexp_extract_all(full_text, '[A-Za-z0-9./-]+')), '.-/') AS ticker
    FROM news_master
) WHERE ticker IN (SELECT ticker FROM price_volume) GROUP BY ALL
"""

GROUP_NEWS_STORIES = """
WITH RECURSIVE articles AS (
    SELECT news_id, ts::date AS day, string_split(full_text, chr(10)) AS lines,
           if(lines[2] LIKE 'Title: %', trim(lower(lines[2][8:]), ' '), '') AS title,
           if(lines[4] LIKE 'URL: %', regexp_split_to_array(lines[4][6:], '[?#]')[1], '') AS link
    FROM news_master
), joined(one, other) AS MATERIALIZED (
    SELECT a.news_id, b.news_id FROM articles a JOIN articles b USING (link) WHERE link != ''
    UNION
    SELECT a.news_id, b.news_id FROM articles a JOIN articles b USING (title, day) WHERE title != ''
), reached(news_id, member) AS (
    SELECT news_id, news_id FROM articles
    UNION
    SELECT news_id, other FROM reached JOIN joined ON one = member
)
SELECT news_id, min(member) AS story_id, count(*) AS story_size FROM reached GROUP BY news_id
"""

_JUDGEMENTS = """
SELECT DISTINCT news_id, upper(ticker) AS ticker, impact, ts::date AS news_date
FROM news_impact JOIN news_master USING (news_id)
WHERE ticker IS NOT NULL AND impact IN (1, 0, -1) AND ts IS NOT NULL
"""

DAILY_NEWS_SENTIMENT = f"""
WITH judgements AS ({_JUDGEMENTS})
SELECT *, (SELECT avg(impact) FROM judgements j
           WHERE j.ticker = d.ticker AND d.news_date - j.news_date BETWEEN 0 AND 6) AS sentiment_7d
FROM (
    SELECT ticker, news_date, count(*) FILTER (impact = 1) AS n_bullish,
           count(*) FILTER (impact = 0) AS n_neutral, count(*) FILTER (impact = -1) AS n_bearish,
           avg(impact) AS sentiment
    FROM judgements GROUP BY ALL
) d
"""

NEWS_EVENT_RETURNS = f"""
SELECT news_id, j.ticker, impact, b.ts AS base_ts, return_after_1, return_after_5
FROM ({_JUDGEMENTS}) j ASOF LEFT JOIN (
    SELECT ticker, ts, lead(close, 1) OVER w / close - 1 AS return_after_1,
           lead(close, 5) OVER w / close - 1 AS return_after_5
    FROM price_volume WHERE bar_interval = '1day' AND close > 0 AND isfinite(close)
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
) b ON b.ticker = j.ticker AND b.ts < j.news_date::timestamp
"""

PUBLISH_NEWS_FACTOR = f"""
WITH earliest AS (
    FROM ({_JUDGEMENTS}) JOIN ({GROUP_NEWS_STORIES}) USING (news_id)
    JOIN news_master USING (news_id)
    QUALIFY ts = min(ts) OVER (PARTITION BY story_id, ticker)
), events AS (
    SELECT story_id, ticker, ts, avg(impact) AS worth FROM earliest GROUP BY ALL
)
SELECT b.ticker, bar_interval, b.ts, 'news_pressure' AS factor_name,
       sum(worth * pow(0.5, (epoch_us(b.ts) - epoch_us(e.ts)) / (72 * 3600e6))) AS factor_value,
       count(*) AS n_stories
FROM price_volume b JOIN events e ON e.ticker = b.ticker AND e.ts < b.ts GROUP BY ALL
"""
