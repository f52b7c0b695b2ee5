"""DuckDB SQL versions of the payload queries."""

from candlemill.queries import fragments_sql as sql


def _json_string(key: str) -> str:
    return f"""CASE WHEN json_type(j, '$."{key}"') = 'VARCHAR' THEN (j ->> '$."{key}"') END"""


def _has_json_key(key: str) -> str:
    return f"list_contains(json_keys(j), '{key}')"


def _vendor_error(message: str) -> str:
    return f"['vendor', {message}]"


_HAS_ERROR = """(j -> '$.error')::varchar NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')"""

_ALPHA_ERRORS = " ".join(
    f"WHEN provider = 'alpha_vantage' AND {_has_json_key(key)} THEN {_vendor_error(f'left({_json_string(key)}, 300)')}"
    for key in ("Error Message", "Note", "Information")
)

_UNREADABLE_CASES = """
WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN ['http', left(body, 300)]
WHEN j IS NULL THEN ['json', left(body, 300)]
"""

_PARSED_PAYLOADS = """
SELECT *, try_cast(CASE WHEN json_valid(body) THEN body END AS json) AS j,
       '$."' || CASE bar_interval WHEN '1day' THEN 'Time Series (Daily)'
           WHEN '1week' THEN 'Weekly Time Series'
           ELSE 'Time Series (' || bar_interval || ')' END || '"' AS series_path
FROM payloads
"""

PRICE_VERDICTS = f"""
SELECT *, CASE {_UNREADABLE_CASES}
    WHEN json_type(j) != 'OBJECT' OR bar_interval IS NULL
        OR provider NOT IN ('alpha_vantage', 'twelve_data', 'finnhub', 'polygon') THEN ['shape']
    {_ALPHA_ERRORS}
    WHEN provider = 'twelve_data' AND ({_json_string("status")} = 'error'
        OR {_has_json_key("code")} AND {_has_json_key("message")} AND NOT {_has_json_key("values")})
        THEN {_vendor_error(_json_string("message"))}
    WHEN provider IN ('finnhub', 'polygon') AND {_HAS_ERROR} THEN {_vendor_error(_json_string("error"))}
    WHEN provider = 'finnhub' AND coalesce({_json_string("s")}, '') NOT IN ('ok', 'no_data')
        THEN {_vendor_error(_json_string("s"))}
    WHEN provider = 'polygon'
        AND upper({_json_string("status")}) IN ('ERROR', 'NOT_AUTHORIZED', 'AUTH_ERROR')
        THEN {_vendor_error(_json_string("message"))}
    WHEN provider = 'alpha_vantage' AND json_type(j, series_path) IS DISTINCT FROM 'OBJECT'
        THEN ['shape']
    ELSE ['ok'] END AS outcome, outcome[1] AS verdict, outcome[2] AS detail
FROM ({_PARSED_PAYLOADS}) WHERE kind = 'price'
"""

NEWS_VERDICTS = f"""
SELECT *, CASE {_UNREADABLE_CASES}
    WHEN provider NOT IN ('alpha_vantage', 'finnhub', 'marketaux', 'newsapi')
        OR json_type(j) != 'OBJECT' AND provider != 'finnhub' THEN ['shape']
    {_ALPHA_ERRORS}
    WHEN provider IN ('finnhub', 'marketaux') AND {_HAS_ERROR} THEN {_vendor_error(_json_string("error"))}
    WHEN provider = 'newsapi' AND {_json_string("status")} = 'error' THEN {_vendor_error(_json_string("message"))}
    ELSE ['ok'] END AS outcome, outcome[1] AS verdict, outcome[2] AS detail
FROM ({_PARSED_PAYLOADS}) WHERE kind = 'news'
"""

QUARANTINE_PRICE_PAYLOADS = f"""
SELECT payload_seq, verdict, detail,
       coalesce(provider = 'alpha_vantage' AND verdict = 'vendor' AND bar_interval LIKE '%min'
                AND detail LIKE '%outputsize=full%', false) AS retry_compact
FROM ({PRICE_VERDICTS})
"""

QUARANTINE_NEWS_PAYLOADS = f"SELECT payload_seq, verdict, detail FROM ({NEWS_VERDICTS})"


def _unnest_items(
    payloads_sql: str,
    provider: str,
    list_exprs: dict[str, str],
    length_expr: str | None = None,
) -> str:
    """Build a query that unnests parallel lists by position from a vendor's valid payloads."""
    list_columns = ", ".join(
        f"{expr} AS {name}_list" for name, expr in list_exprs.items()
    )
    length_expr = (
        length_expr or f"least({', '.join(f'len({name}_list)' for name in list_exprs)})"
    )
    unnested_columns = ", ".join(
        f"unnest({name}_list[1:n]) AS {name}" for name in list_exprs
    )
    return f"""
    SELECT payload_seq, request_id, provider, ticker, bar_interval, start_ts, end_ts,
           unnest(range(n)) AS place, {unnested_columns}
    FROM (SELECT *, {list_columns}, {length_expr} AS n
          FROM ({payloads_sql}) WHERE verdict = 'ok' AND provider = '{provider}')
    """


def _decode_bars(raw_bars_sql: str, ts_expr: str) -> str:
    return f"""
    SELECT payload_seq, {sql.BAR_COLUMNS} FROM ({sql.typed_bars(raw_bars_sql, ts_expr)})
    WHERE ts BETWEEN start_ts AND end_ts
    QUALIFY row_number() OVER (PARTITION BY payload_seq, ts ORDER BY place DESC) = 1
    """


def _extract_fields(items_sql: str, **json_keys: str) -> str:
    fields = ", ".join(
        f"""(item ->> '$."{key}"') AS {name}""" for name, key in json_keys.items()
    )
    return f"SELECT *, {fields} FROM ({items_sql})"


def _epoch_to_timestamp(expr: str, micros_per_unit: int) -> str:
    return f"try(make_timestamp(({sql.number(expr)} * {micros_per_unit})::bigint))"


DECODE_ALPHA_BARS = _decode_bars(
    _extract_fields(
        f"""SELECT payload_seq, ticker, bar_interval, start_ts, end_ts,
                   e.id AS place, e.key AS ts, e.value AS item
            FROM (SELECT * EXCLUDE (j, body), json_extract(j, series_path) AS series
                  FROM ({PRICE_VERDICTS}) WHERE verdict = 'ok' AND provider = 'alpha_vantage'),
                 json_each(series) AS e""",
        open="1. open",
        high="2. high",
        low="3. low",
        close="4. close",
        volume="5. volume",
    ),
    sql.iso_time("ts"),
)

DECODE_TWELVE_BARS = _decode_bars(
    _extract_fields(
        _unnest_items(
            PRICE_VERDICTS, "twelve_data", {"item": "json_extract(j, '$.values[*]')"}
        ),
        ts="datetime",
        **{name: name for name in ("open", "high", "low", "close", "volume")},
    ),
    sql.iso_time("ts"),
)

_SHORT_KEYS = {
    "ts": "t",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
}

DECODE_FINNHUB_BARS = _decode_bars(
    _unnest_items(
        f"FROM ({PRICE_VERDICTS}) WHERE (j ->> '$.s') = 'ok'",
        "finnhub",
        {
            name: f"json_extract_string(j, '$.{key}[*]')"
            for name, key in _SHORT_KEYS.items()
        },
    ),
    _epoch_to_timestamp("ts", 1_000_000),
)

DECODE_POLYGON_BARS = _decode_bars(
    _extract_fields(
        _unnest_items(
            PRICE_VERDICTS, "polygon", {"item": "json_extract(j, '$.results[*]')"}
        ),
        **_SHORT_KEYS,
    ),
    _epoch_to_timestamp("ts", 1000),
)

VENDOR_BARS = " UNION ALL ".join(
    f"({bars_sql})"
    for bars_sql in (
        DECODE_ALPHA_BARS,
        DECODE_TWELVE_BARS,
        DECODE_FINNHUB_BARS,
        DECODE_POLYGON_BARS,
    )
)


def _decode_articles(
    provider: str,
    json_path: str,
    ts_expr: str,
    length_expr: str | None = None,
    **json_keys: str,
) -> str:
    items_sql = _unnest_items(
        NEWS_VERDICTS,
        provider,
        {"item": f"json_extract(j, '{json_path}[*]')"},
        length_expr,
    )
    return f"""
    SELECT payload_seq, {sql.NEWS_ID} AS news_id, ts, '' AS summary, {sql.FULL_TEXT} AS full_text
    FROM (
        SELECT *, {ts_expr} AS ts, coalesce(nullif(text, ''), fallback) AS body,
               CASE WHEN json_type(item, '$.source') = 'OBJECT' THEN (item ->> '$.source.name')
                    ELSE (item ->> '$.source') END AS source,
               CASE WHEN provider = 'marketaux' THEN (item ->> '$.uuid')
                    WHEN (item -> '$.id')::varchar != '0' THEN (item ->> '$.id') END AS vendor_id
        FROM ({_extract_fields(items_sql, url="url", **json_keys)})
    ) WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_seq, news_id ORDER BY place DESC) = 1
    """


DECODE_ALPHA_NEWS = _decode_articles(
    "alpha_vantage",
    "$.feed",
    sql.news_time("published"),
    published="time_published",
    title="title",
    text="summary",
    fallback="overall_sentiment_label",
)

DECODE_FINNHUB_NEWS = _decode_articles(
    "finnhub",
    "$",
    _epoch_to_timestamp("published", 1_000_000),
    "least(len(item_list), greatest(coalesce(max_items, 20), 0))",
    published="datetime",
    title="headline",
    text="summary",
    fallback="summary",
)

DECODE_MARKETAUX_NEWS = _decode_articles(
    "marketaux",
    "$.data",
    sql.news_time("published"),
    published="published_at",
    title="title",
    text="description",
    fallback="snippet",
)

DECODE_NEWSAPI_NEWS = _decode_articles(
    "newsapi",
    "$.articles",
    sql.news_time("published"),
    published="publishedAt",
    title="title",
    text="description",
    fallback="content",
)

VENDOR_ARTICLES = " UNION ALL ".join(
    f"({articles_sql})"
    for articles_sql in (
        DECODE_ALPHA_NEWS,
        DECODE_FINNHUB_NEWS,
        DECODE_MARKETAUX_NEWS,
        DECODE_NEWSAPI_NEWS,
    )
)

RECONCILE_VENDORS = f"""
SELECT ticker, bar_interval, ts, count(*)::int AS n_providers,
       min(close) AS min_close, max(close) AS max_close,
       first(provider ORDER BY close, provider) AS low_provider,
       first(provider ORDER BY close DESC, provider) AS high_provider,
       min(close) = max(close) AS agree
FROM (
    SELECT b.*, provider FROM ({VENDOR_BARS}) b JOIN payloads USING (payload_seq)
    QUALIFY payload_seq
        = max(payload_seq) OVER (PARTITION BY b.ticker, b.bar_interval, ts, provider)
) GROUP BY ticker, bar_interval, ts HAVING count(*) >= 2
"""
