"""DuckDB SQL for each streaming query's output after all input has been processed."""

from candlemill.queries import fragments_sql as sql
from candlemill.queries.bars_sql import APPEND_NEW_BARS, CLEAN_BARS, rollup_sql
from candlemill.queries.factors_sql import long_form_sql, macd_sql
from candlemill.queries.news_sql import INGEST_NEWS
from candlemill.queries.payloads_sql import NEWS_VERDICTS, PRICE_VERDICTS, VENDOR_BARS

STREAM_INGEST_REFRESH = long_form_sql(
    f"FROM ({APPEND_NEW_BARS}) SEMI JOIN ({CLEAN_BARS}) USING (ticker, bar_interval)"
)

STREAM_INGEST_NEWS = f"FROM ({INGEST_NEWS}) WHERE payload_seq IS NOT NULL"

STREAM_DAILY_BARS = rollup_sql(
    f"""FROM ({VENDOR_BARS})
        QUALIFY payload_seq = min(payload_seq) OVER (PARTITION BY ticker, bar_interval, ts)""",
    "day",
    sql.INTRADAY,
)

STREAM_LIVE_MACD = f"""
WITH arrivals AS MATERIALIZED (
    SELECT *, ts = max(ts) OVER arrival
              AND batch_id = min(batch_id) OVER (PARTITION BY ticker, bar_interval, ts) AS accepted
    FROM ({CLEAN_BARS}) WINDOW arrival AS (PARTITION BY ticker, bar_interval ORDER BY batch_id, ts)
), counts AS (
    SELECT ticker, bar_interval, count(*) FILTER (accepted) AS n_accepted,
           count(*) FILTER (NOT accepted) AS n_late, max(ts) AS last_ts
    FROM arrivals GROUP BY ALL
)
SELECT counts.*, ema_12, ema_26, macd, macd_signal
FROM counts JOIN ({macd_sql("FROM arrivals WHERE accepted")}) USING (ticker, bar_interval)
WHERE ts = last_ts
"""

STREAM_VENDOR_HEALTH = f"""
SELECT provider, kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_payloads,
       count(*) FILTER (verdict != 'ok') AS n_failed, count(*) FILTER (verdict = 'http') AS n_http,
       count(*) FILTER (verdict = 'vendor') AS n_vendor
FROM (({PRICE_VERDICTS}) UNION ALL ({NEWS_VERDICTS})) GROUP BY ALL
"""
