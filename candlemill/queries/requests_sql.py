"""The request queries as DuckDB SQL, with plain range joins."""

from candlemill.queries import fragments_sql as sql
from candlemill.queries.bars_sql import (
    FIND_INTERIOR_GAPS,
    RESAMPLE_DAILY,
    RESAMPLE_WEEKLY,
)
from candlemill.queries.factors_sql import long_form_sql
from candlemill.queries.payloads_sql import (
    PRICE_VERDICTS,
    QUARANTINE_PRICE_PAYLOADS,
    VENDOR_BARS,
)

_PRICE_VENDORS = "('alpha_vantage', 'twelve_data', 'finnhub', 'polygon')"
_NEWS_VENDORS = "('alpha_vantage', 'finnhub', 'marketaux', 'newsapi')"
_PRICE_REQUESTS = (
    "SELECT * REPLACE (upper(ticker) AS ticker) FROM requests WHERE kind = 'price'"
)
_STORED_BARS = "FROM price_volume"


def _typed(column: str, default: str = "NULL") -> str:
    return f"coalesce(nullif({sql.stripped(column)}, ''), {default})"


def _parse_bound(text: str, default_time: str) -> str:
    normalized = f"replace(replace({text}, '/', '-'), 'T', ' ')"
    return rf"""CASE WHEN regexp_full_match({normalized}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d(:\d\d)?)?')
        THEN {sql.iso_time(normalized)} + if(length({text}) = 10, '{default_time}', '0:00')::interval
        END"""


def _parse_entries(kind: str) -> str:
    return f"""
    SELECT *, {_parse_bound("start_text", "0:00")} AS typed_start,
           {_parse_bound("end_text", "23:59:59")} AS typed_end,
           start_text IS NOT NULL AND typed_start IS NULL
               OR end_text IS NOT NULL AND typed_end IS NULL AS unreadable
    FROM (
        SELECT entry_id, {_typed("provider", "'alpha_vantage'")} AS provider,
               upper({_typed("ticker", "'AAPL'")}) AS ticker,
               {_typed("bar_interval", "'1day'")} AS bar_interval,
               {_typed("start_text")} AS start_text, {_typed("end_text")} AS end_text,
               {_typed("limit_text", "'20'")} AS limit_text, date_trunc('second', entered_at) AS now
        FROM watchlist WHERE kind = '{kind}'
    )
    """


_BOUNDS = """
CASE WHEN status != 'ok' THEN NULL WHEN opens < closes THEN opens ELSE now - span END AS start_ts,
CASE WHEN status != 'ok' THEN NULL WHEN opens < closes THEN closes ELSE now END AS end_ts
"""

RESOLVE_PRICE_REQUESTS = f"""
SELECT entry_id, provider, ticker, bar_interval, {_BOUNDS}, status FROM (
    SELECT *, to_minutes({sql.INTERVAL_MINUTES}
                  * if(provider = 'alpha_vantage' AND bar_interval = '1day', 100, 400)) AS span,
           coalesce(typed_end, now) AS closes, coalesce(typed_start, closes - span) AS opens,
           CASE WHEN provider NOT IN {_PRICE_VENDORS} THEN 'bad_provider'
                WHEN NOT list_contains({sql.INTERVALS}, bar_interval) THEN 'bad_interval'
                WHEN unreadable THEN 'bad_time' ELSE 'ok' END AS status
    FROM ({_parse_entries("price")})
)
"""

RESOLVE_NEWS_REQUESTS = f"""
SELECT entry_id, provider, ticker, {_BOUNDS},
       CASE WHEN status = 'ok' THEN limit_text::int END AS max_items, status
FROM (
    SELECT *, INTERVAL 7 DAY AS span,
           coalesce(typed_end, now) AS closes, coalesce(typed_start, now - span) AS opens,
           CASE WHEN provider NOT IN {_NEWS_VENDORS} THEN 'bad_provider'
                WHEN unreadable THEN 'bad_time'
                WHEN regexp_full_match(limit_text, '[+-]?[0-9]+')
                     AND try_cast(limit_text AS double) BETWEEN 1 AND 1000 THEN 'ok'
                ELSE 'bad_limit' END AS status
    FROM ({_parse_entries("news")})
)
"""

_COVERAGE_JOIN_CONDITION = """
b.ticker = r.ticker AND b.bar_interval = r.bar_interval AND b.ts BETWEEN r.start_ts AND r.end_ts
"""

SCAN_SERIES = f"""
SELECT {sql.BAR_COLUMNS},
       row_number() OVER (PARTITION BY ticker, bar_interval ORDER BY ts) AS bar_no
FROM price_volume b WHERE EXISTS (FROM ({_PRICE_REQUESTS}) r WHERE {_COVERAGE_JOIN_CONDITION})
"""


def _coverage_sql(requests: str, bars: str) -> str:
    return f"""
    SELECT r.*, count(b.ts) AS n_bars, min(b.ts) AS first_ts, max(b.ts) AS last_ts
    FROM ({requests}) r LEFT JOIN ({bars}) b ON {_COVERAGE_JOIN_CONDITION} GROUP BY ALL
    """


def _missing_ranges_sql(requests: str, bars: str) -> str:
    return f"""
    SELECT c.*, side,
           if(side = 'tail', last_ts + INTERVAL 1 MICROSECOND, start_ts) AS range_start,
           if(side = 'head', first_ts - INTERVAL 1 MICROSECOND, end_ts) AS range_end
    FROM ({_coverage_sql(requests, bars)}) c,
         unnest(if(n_bars = 0, ['whole'], ['head', 'tail'])) AS sides(side)
    WHERE range_start < range_end
    """


def _finest_source_sql(requests: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT r.*, b.bar_interval AS source_interval, count(b.ts) AS source_bars
        FROM (FROM ({requests}) WHERE bar_interval IN ('1day', '1week')) r
        LEFT JOIN price_volume b ON b.ticker = r.ticker
            AND b.ts BETWEEN r.start_ts - INTERVAL 7 DAY AND r.end_ts + INTERVAL 7 DAY
            AND list_position({sql.INTERVALS}, b.bar_interval)
                < list_position({sql.INTERVALS}, r.bar_interval)
        GROUP BY ALL
    ) QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY list_position({sql.INTERVALS}, source_interval)) = 1
    """


def _derived_bars_sql(requests: str) -> str:
    return f"""
    SELECT DISTINCT {sql.BAR_COLUMNS}, source_interval
    FROM (SELECT *, '1day' AS bar_interval FROM ({RESAMPLE_DAILY})
          UNION ALL SELECT *, '1week' FROM ({RESAMPLE_WEEKLY}))
    JOIN ({_finest_source_sql(requests)}) USING (ticker, bar_interval, source_interval)
    ANTI JOIN price_volume USING (ticker, bar_interval, ts)
    WHERE ts BETWEEN date_trunc(if(bar_interval = '1day', 'day', 'week'), start_ts) AND end_ts
    """


def _format_price_bound(ts: str) -> str:
    return f"""CASE provider WHEN 'twelve_data' THEN strftime({ts}, '%Y-%m-%d %H:%M:%S')
        WHEN 'finnhub' THEN epoch(date_trunc('second', {ts}))::bigint::varchar
        WHEN 'polygon' THEN strftime({ts}, '%Y-%m-%d') END"""


_INTERVAL_POSITION = f"list_position({sql.INTERVALS}, bar_interval)"
_CALL_PARAMETERS = f"""
CASE provider WHEN 'alpha_vantage' THEN if({_INTERVAL_POSITION} <= 5, bar_interval, NULL)
    WHEN 'twelve_data' THEN if(bar_interval = '60min', '1h', bar_interval)
    WHEN 'finnhub' THEN ['1', '5', '15', '30', '60', 'D', 'W'][{_INTERVAL_POSITION}]
    ELSE ['1/minute', '5/minute', '15/minute', '30/minute', '1/hour', '1/day', '1/week'][{_INTERVAL_POSITION}]
END AS interval_code,
{_format_price_bound("range_start")} AS from_text, {_format_price_bound("range_end")} AS to_text,
CASE provider WHEN 'twelve_data' THEN '5000' WHEN 'polygon' THEN '50000' WHEN 'alpha_vantage'
    THEN CASE bar_interval WHEN '1week' THEN NULL WHEN '1day' THEN 'compact' ELSE 'full' END
END AS output_size,
CASE provider WHEN 'polygon' THEN 'adjusted=true&sort=asc'
    WHEN 'alpha_vantage' THEN 'function=TIME_SERIES_'
        || CASE bar_interval WHEN '1week' THEN 'WEEKLY' WHEN '1day' THEN 'DAILY' ELSE 'INTRADAY' END
END AS call_options
"""

COVERAGE_STATS = f"""
SELECT request_id, n_bars, first_ts, last_ts FROM ({_coverage_sql(_PRICE_REQUESTS, _STORED_BARS)})
"""

FIND_MISSING_RANGES = f"""
SELECT request_id, side, range_start, range_end FROM ({_missing_ranges_sql(_PRICE_REQUESTS, _STORED_BARS)})
"""

PICK_FINEST_SOURCE = f"""
SELECT request_id, source_interval, source_bars FROM ({_finest_source_sql(_PRICE_REQUESTS)})
"""

DERIVE_REQUESTED_BARS = _derived_bars_sql(_PRICE_REQUESTS)

BUILD_PRICE_MANIFEST = f"""
SELECT request_id, side, provider, ticker, {_CALL_PARAMETERS}
FROM ({_missing_ranges_sql(_PRICE_REQUESTS, _STORED_BARS)}) WHERE provider IN {_PRICE_VENDORS} AND {_INTERVAL_POSITION} > 0
"""

_SERVED_RANGES = f"""
SELECT request_id, side, provider, ticker, bar_interval,
       if(provider = 'polygon', range_start::date::timestamp, range_start) AS opens,
       if(provider = 'polygon', range_end::date + INTERVAL '23:59:59.999999', range_end) AS closes
FROM ({_missing_ranges_sql(_PRICE_REQUESTS, _STORED_BARS)}) WHERE provider IN {_PRICE_VENDORS} AND {_INTERVAL_POSITION} > 0
"""


def _paginate_ranges(ranges: str) -> str:
    return f"""
    SELECT *, least(range_start + page - INTERVAL 1 MICROSECOND, closes) AS range_end FROM (
        SELECT *, to_minutes(CASE provider WHEN 'twelve_data' THEN 5000 * {sql.INTERVAL_MINUTES}
            WHEN 'polygon' THEN 50000 * {sql.INTERVAL_MINUTES} // 1440 * 1440 END) AS page
        FROM ({ranges})
    ), unnest(coalesce(generate_series(opens, closes, page), [opens])) AS pages(range_start)
    """


BUILD_PAGED_PRICE_MANIFEST = f"""
SELECT request_id, side, provider, ticker, bar_interval, range_start, range_end, {_CALL_PARAMETERS}
FROM ({_paginate_ranges(_SERVED_RANGES)})
"""

CONSOLIDATE_PRICE_CALLS = f"""
WITH served AS MATERIALIZED ({_SERVED_RANGES}), starts AS (
    SELECT DISTINCT provider, ticker, bar_interval, opens FROM served r WHERE NOT EXISTS (
        FROM served e
        WHERE (e.provider, e.ticker, e.bar_interval) = (r.provider, r.ticker, r.bar_interval)
          AND e.opens < r.opens
          AND (r.provider = 'alpha_vantage' OR e.closes + INTERVAL 1 MICROSECOND >= r.opens))
), merged AS (
    SELECT provider, ticker, bar_interval, s.opens, max(closes) AS closes
    FROM served ASOF JOIN starts s USING (provider, ticker, bar_interval, opens) GROUP BY ALL
), needed AS (
    SELECT provider, ticker, bar_interval, range_start, range_end,
           count(DISTINCT request_id) AS n_requests
    FROM ({_paginate_ranges("FROM merged")}) JOIN served r USING (provider, ticker, bar_interval)
    WHERE r.opens <= range_end AND r.closes >= range_start GROUP BY ALL
)
SELECT *, {_CALL_PARAMETERS} FROM needed
"""


def _format_news_bound(ts: str) -> str:
    return f"""CASE provider WHEN 'alpha_vantage' THEN strftime({ts}, '%Y%m%dT%H%M')
        WHEN 'marketaux' THEN replace({sql.precise_text(ts)}, ' ', 'T') || '+00:00'
        ELSE strftime({ts}, '%Y-%m-%d') END"""


_NEWS_PARAMETERS = f"""provider,
       replace(if(provider = 'newsapi', 'X stock OR X earnings OR X market', 'X'),
               'X', upper(ticker)) AS search_text,
       {_format_news_bound("start_ts")} AS from_text, {_format_news_bound("end_ts")} AS to_text,
       CASE WHEN provider != 'finnhub' THEN least(greatest(coalesce(max_items, 20), 1),
           CASE provider WHEN 'alpha_vantage' THEN 1000 WHEN 'marketaux' THEN 50 ELSE 100 END)
       END AS item_limit,
       CASE provider WHEN 'alpha_vantage' THEN 'function=NEWS_SENTIMENT'
           WHEN 'marketaux' THEN 'filter_entities=true&language=en'
           WHEN 'newsapi' THEN 'language=en&sortBy=publishedAt' END AS call_options
"""

BUILD_NEWS_MANIFEST = f"""
SELECT request_id, {_NEWS_PARAMETERS}
FROM requests WHERE kind = 'news' AND provider IN {_NEWS_VENDORS}
"""

PLAN_WATCHLIST_NEWS = f"""
SELECT entry_id, {_NEWS_PARAMETERS} FROM ({RESOLVE_NEWS_REQUESTS}) WHERE status = 'ok'
"""

PLAN_COMPACT_RETRIES = f"""
WITH judged AS (FROM ({QUARANTINE_PRICE_PAYLOADS}) JOIN payloads USING (payload_seq))
SELECT request_id, provider, upper(ticker) AS ticker, bar_interval, start_ts, end_ts,
       payload_seq AS refused_seq,
       (SELECT min(payload_seq) FROM judged a
        WHERE a.request_id = r.request_id AND a.provider = r.provider AND a.verdict = 'ok'
       ) AS answered_seq
FROM judged r WHERE retry_compact
QUALIFY payload_seq = min(payload_seq) OVER (PARTITION BY request_id)
"""

PLAN_WATCHLIST_BACKFILL = f"""
WITH entries AS MATERIALIZED (
    SELECT *, entry_id AS request_id FROM ({RESOLVE_PRICE_REQUESTS}) WHERE status = 'ok'
), known AS (FROM price_volume UNION ALL BY NAME ({_derived_bars_sql("FROM entries")}))
SELECT entry_id, side, provider, ticker, bar_interval, range_start, range_end, {_CALL_PARAMETERS}
FROM ({_missing_ranges_sql("FROM entries", "FROM known")})
"""

PLAN_GAP_BACKFILL = f"""
WITH asked AS (
    SELECT ticker, bar_interval, arg_max(provider, request_id) AS latest
    FROM ({_PRICE_REQUESTS}) WHERE provider IN {_PRICE_VENDORS} GROUP BY ALL
), holes AS (
    SELECT *, coalesce(latest, 'alpha_vantage') AS provider,
           after_ts + INTERVAL 1 MICROSECOND AS range_start,
           before_ts - INTERVAL 1 MICROSECOND AS range_end
    FROM ({FIND_INTERIOR_GAPS}) LEFT JOIN asked USING (ticker, bar_interval)
)
SELECT ticker, bar_interval, min(range_start) AS range_start, max(range_end) AS range_end,
       count(*) AS n_gaps, sum(missing_bars)::bigint AS missing_bars,
       provider, interval_code, from_text, to_text, output_size, call_options
FROM (SELECT *, {_CALL_PARAMETERS} FROM holes) GROUP BY ALL
"""

_INGEST_CTES = f"""
WITH known AS MATERIALIZED (
    SELECT {sql.BAR_COLUMNS}, 'stored' AS origin FROM price_volume
    UNION ALL SELECT {sql.BAR_COLUMNS}, 'derived' FROM ({DERIVE_REQUESTED_BARS})
), missing AS MATERIALIZED ({_missing_ranges_sql(_PRICE_REQUESTS, "FROM known")}),
offered AS (
    SELECT b.* FROM ({VENDOR_BARS}) b JOIN payloads USING (payload_seq)
    JOIN missing USING (request_id) WHERE ts BETWEEN range_start AND range_end
), final AS MATERIALIZED (
    FROM known UNION ALL
    SELECT {sql.BAR_COLUMNS}, 'vendor' FROM offered ANTI JOIN known USING (ticker, bar_interval, ts)
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, ts ORDER BY payload_seq) = 1
)
"""

INGEST_BARS = f"{_INGEST_CTES} FROM final"

RUN_PRICE_FLOW = f"""
{_INGEST_CTES}, failed AS (
    SELECT request_id FROM ({PRICE_VERDICTS}) WHERE request_id IN (SELECT request_id FROM missing)
    GROUP BY request_id HAVING bool_and(verdict != 'ok')
), series AS MATERIALIZED (
    SELECT ticker, bar_interval, NOT bool_and(request_id IN (FROM failed)) AS refreshed
    FROM ({_PRICE_REQUESTS}) WHERE bar_interval IS NOT NULL GROUP BY ticker, bar_interval
), written AS (
    SELECT ticker, bar_interval, count(*) AS factor_rows,
           arg_max(factor_value, ts) FILTER (factor_name = 'ema_26') AS last_ema_26
    FROM ({long_form_sql("FROM final JOIN series USING (ticker, bar_interval) WHERE refreshed")})
    GROUP BY ALL
)
SELECT ticker, bar_interval, count(*) FILTER (origin = 'derived') AS derived,
       count(*) FILTER (origin = 'vendor') AS inserted, count(origin) AS total_bars, refreshed,
       coalesce(factor_rows, 0) AS factor_rows, last_ema_26
FROM series LEFT JOIN written USING (ticker, bar_interval)
LEFT JOIN final USING (ticker, bar_interval) GROUP BY ALL
"""

RUN_WATCHLIST_FLOW = f"""
WITH resolved AS MATERIALIZED (SELECT *, entry_id AS request_id FROM ({RESOLVE_PRICE_REQUESTS})),
entries AS MATERIALIZED (FROM resolved WHERE status = 'ok'),
known AS MATERIALIZED (
    SELECT {sql.BAR_COLUMNS} FROM price_volume
    UNION ALL SELECT {sql.BAR_COLUMNS} FROM ({_derived_bars_sql("FROM entries")})
), missing AS MATERIALIZED ({_missing_ranges_sql("FROM entries", "FROM known")}),
offered AS (
    SELECT b.* FROM ({VENDOR_BARS}) b
    JOIN (SELECT payload_seq, provider FROM payloads) USING (payload_seq)
    JOIN missing USING (provider, ticker, bar_interval) WHERE ts BETWEEN range_start AND range_end
), final AS MATERIALIZED (
    FROM known UNION ALL
    SELECT {sql.BAR_COLUMNS} FROM offered ANTI JOIN known USING (ticker, bar_interval, ts)
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, ts ORDER BY payload_seq) = 1
), unanswered AS (
    SELECT provider, upper(ticker) AS ticker, bar_interval
    FROM ({QUARANTINE_PRICE_PAYLOADS}) JOIN payloads USING (payload_seq)
    GROUP BY 1, 2, 3 HAVING bool_and(verdict != 'ok')
), series AS MATERIALIZED (
    SELECT ticker, bar_interval, NOT bool_and(request_id IN (
        SELECT request_id FROM missing JOIN unanswered USING (provider, ticker, bar_interval)
    )) AS refreshed FROM entries GROUP BY ticker, bar_interval
), means AS (
    SELECT ticker, bar_interval, ts AS last_ts, factor_value AS last_ema_26
    FROM ({long_form_sql("FROM final JOIN series USING (ticker, bar_interval) WHERE refreshed")})
    WHERE factor_name = 'ema_26'
), served AS (
    SELECT later.request_id,
           (SELECT count(*) FROM missing WHERE missing.request_id = later.request_id) AS n_calls,
           earlier.n_bars AS bars_before, later.n_bars AS bars_after,
           later.last_ts, last_close, refreshed, last_ema_26
    FROM ({_coverage_sql("FROM entries", "FROM final")}) later JOIN series USING (ticker, bar_interval)
    LEFT JOIN (SELECT ticker, bar_interval, ts AS last_ts, close AS last_close FROM final)
        USING (ticker, bar_interval, last_ts)
    LEFT JOIN means USING (ticker, bar_interval, last_ts)
    JOIN ({_coverage_sql("FROM entries", _STORED_BARS)}) earlier USING (request_id)
)
SELECT entry_id, ticker, bar_interval, status, served.* EXCLUDE (request_id)
FROM resolved LEFT JOIN served USING (request_id)
"""
