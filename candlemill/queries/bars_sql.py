"""DuckDB SQL equivalents of the bar queries."""

from candlemill.queries import fragments_sql as sql

CLEAN_BARS = f"""
SELECT batch_id, {sql.BAR_COLUMNS} FROM ({sql.typed_bars("FROM raw_bars", sql.iso_time("ts"))})
QUALIFY row_number() OVER (PARTITION BY batch_id, ticker, bar_interval, ts ORDER BY seq DESC) = 1
"""

APPEND_NEW_BARS = f"""
SELECT {sql.BAR_COLUMNS}, batch_id FROM (FROM price_volume UNION ALL BY NAME ({CLEAN_BARS}))
QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, ts ORDER BY batch_id NULLS FIRST) = 1
"""


def rollup_sql(bars_sql: str, unit: str, intervals: str) -> str:
    """Build SQL that rolls up the given intervals to ``day`` or ``week`` bars, with a bar count."""
    return f"""
    SELECT ticker, bar_interval AS source_interval, date_trunc('{unit}', b.ts)::timestamp AS ts,
           first(open ORDER BY b.ts) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY b.ts) FILTER (close IS NOT NULL) AS close,
           sum(coalesce(volume, 0))::bigint AS volume, count(*) AS n_bars
    FROM ({sql.finite_bars(bars_sql)}) b WHERE list_contains({intervals}, bar_interval) GROUP BY 1, 2, 3
    """


RESAMPLE_DAILY = f"""
SELECT * EXCLUDE (n_bars) FROM ({rollup_sql("FROM price_volume", "day", sql.INTRADAY)})
"""

RESAMPLE_WEEKLY = f"""
SELECT * EXCLUDE (n_bars) FROM ({rollup_sql("FROM price_volume", "week", f"{sql.INTERVALS}[1:6]")})
"""

FIND_INTERIOR_GAPS = f"""
SELECT *, CASE
    WHEN list_contains({sql.INTRADAY}, bar_interval) AND after_ts::date = before_ts::date
        THEN (epoch_us(before_ts) - epoch_us(after_ts)) // 60000000 // {sql.INTERVAL_MINUTES} - 1
    WHEN bar_interval = '1day' THEN len(list_filter(
        range(after_ts::date + 1, before_ts::date, INTERVAL 1 DAY), lambda day: isodow(day) <= 5))
    WHEN bar_interval = '1week'
        THEN date_diff('day', date_trunc('week', after_ts), date_trunc('week', before_ts)) // 7 - 1
    END::bigint AS missing_bars
FROM (
    SELECT ticker, bar_interval, ts AS after_ts,
           lead(ts) OVER (PARTITION BY ticker, bar_interval ORDER BY ts) AS before_ts
    FROM price_volume
) WHERE missing_bars >= 1
"""

AUDIT_BAR_QUALITY = f"""
WITH bars AS (
    SELECT *, lag(close) OVER w AS previous,
           row_number() OVER w
           - row_number() OVER (PARTITION BY ticker, bar_interval, close ORDER BY ts) AS island
    FROM ({sql.finite_bars()}) WINDOW w AS (PARTITION BY ticker, bar_interval ORDER BY ts)
)
SELECT ticker, bar_interval, count(*) AS n_bars,
       count(*) FILTER (open + high + low + close IS NULL) AS n_missing,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS n_nonpositive,
       count(*) FILTER (high < low) AS n_inverted,
       count(*) FILTER (volume IS NULL OR volume < 0) AS n_bad_volume,
       count(*) FILTER (close > 0 AND previous > 0
                        AND (close > 1.5 * previous OR previous > 1.5 * close)) AS n_jumps,
       max(flat) AS longest_flat
FROM (SELECT *, count(close) OVER (PARTITION BY ticker, bar_interval, close, island) AS flat
      FROM bars)
GROUP BY ticker, bar_interval
"""

RECONCILE_DAILY_ROLLUPS = f"""
SELECT d.ticker, d.ts, source_interval, d.close AS stored_close, r.close AS rolled_close,
       coalesce(d.volume, 0) AS stored_volume, r.volume AS rolled_volume,
       [d.open, d.high, d.low, d.close]
           IS NOT DISTINCT FROM [r.open, r.high, r.low, r.close] AS prices_match,
       coalesce(d.volume, 0) - r.volume AS volume_gap
FROM ({sql.finite_bars()}) d JOIN ({RESAMPLE_DAILY}) r ON r.ticker = d.ticker AND r.ts = d.ts::date
WHERE d.bar_interval = '1day'
QUALIFY row_number() OVER (
    PARTITION BY d.ticker, d.ts ORDER BY list_position({sql.INTRADAY}, source_interval)) = 1
"""

_ADJUSTED_PRICES = ", ".join(
    f"if(isfinite({name} / adjustment), {name} / adjustment, NULL) AS {name}"
    for name in ("open", "high", "low", "close")
)

ADJUST_FOR_SPLITS = f"""
WITH steps AS (
    SELECT ticker, bar_interval, ts, ts <= lag(ts) OVER w + INTERVAL 14 DAY AS is_soon,
           lag(open) OVER w / open AS by_open, lag(close) OVER w / close AS by_close
    FROM price_volume WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0
    WINDOW w AS (PARTITION BY ticker, bar_interval ORDER BY ts)
), splits AS (
    SELECT *, if(by_close >= 1, floor(by_close + 0.5), 1 / floor(1 / by_close + 0.5)) AS split_ratio
    FROM steps WHERE is_soon AND split_ratio != 1 AND isfinite(split_ratio) AND split_ratio > 0
        AND least(by_open, by_close) >= 0.9 * split_ratio
        AND greatest(by_open, by_close) <= 1.1 * split_ratio
)
SELECT ticker, bar_interval, ts, {_ADJUSTED_PRICES}, volume * adjustment AS volume,
       split_ratio, adjustment
FROM (
    SELECT *, coalesce(product(split_ratio) OVER (
        PARTITION BY ticker, bar_interval ORDER BY ts
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment
    FROM price_volume LEFT JOIN splits USING (ticker, bar_interval, ts)
)
"""
