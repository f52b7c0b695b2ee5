"""DuckDB SQL fragments shared across queries."""

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"
INTRADAY = "['1min', '5min', '15min', '30min', '60min']"
INTERVALS = "['1min', '5min', '15min', '30min', '60min', '1day', '1week']"
INTERVAL_MINUTES = (
    f"[1, 5, 15, 30, 60, 1440, 10080][list_position({INTERVALS}, bar_interval)]"
)
BAR_COLUMNS = "ticker, bar_interval, ts, open, high, low, close, volume"


def finite(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def stripped(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    is_decimal = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} THEN {finite(f'try_cast({expr} AS double)')} END"


def iso_time(expr: str) -> str:
    """Build SQL that parses an ISO date or datetime, discarding any UTC offset."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    iso_pattern = rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern}(Z|[+-]\d\d:\d\d)?)?"
    without_offset = rf"regexp_replace(trim({expr}, ' '), '(Z|[+-]\d\d:\d\d)$', '')"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{iso_pattern}')
               THEN try_cast({without_offset} AS timestamp) END"""


def news_time(expr: str) -> str:
    """Build SQL that parses a publication timestamp in compact or ISO format."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d{{8}}T\d{{4}}(\d\d)? *')
                THEN try_strptime(rpad(trim({expr}), 15, '0'), '%Y%m%dT%H%M%S')
                ELSE {iso_time(expr)} END"""


def precise_text(ts_expr: str) -> str:
    """Build SQL that formats a timestamp to the second, adding microseconds when non-zero."""
    return f"replace(strftime({ts_expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def typed_bars(raw_bars_sql: str, ts_expr: str) -> str:
    """Build a query that casts raw string bars and drops rows with a null key or price."""
    price_columns = ", ".join(
        f"{number(name)} AS {name}" for name in ("open", "high", "low", "close")
    )
    return f"""
    SELECT * FROM (
        SELECT * REPLACE (upper(ticker) AS ticker, {ts_expr} AS ts, {price_columns},
            coalesce(try_cast(round_even({number("volume")}, 0) AS bigint), 0) AS volume)
        FROM ({raw_bars_sql})
    ) WHERE COLUMNS(['ticker', 'bar_interval', 'ts', 'open', 'high', 'low', 'close']) IS NOT NULL
    """


def finite_bars(bars_sql: str = "FROM price_volume") -> str:
    """Build a query that replaces non-finite bar prices with null."""
    price_columns = ", ".join(
        f"{finite(name)} AS {name}" for name in ("open", "high", "low", "close")
    )
    return f"SELECT * REPLACE ({price_columns}) FROM ({bars_sql})"


def _hash_parts(*parts: str) -> str:
    concatenated = " || '|' || ".join(f"coalesce({part}, '')" for part in parts)
    return f"left(sha256({concatenated}), 24)"


NEWS_ID = f"""
CASE WHEN ts IS NULL THEN NULL
     WHEN provider = 'alpha_vantage' THEN 'alpha_' || {_hash_parts("url", precise_text("ts"), "title")}
     WHEN provider = 'finnhub'
         THEN 'finnhub_' || {_hash_parts("vendor_id", "url", precise_text("ts"), "title")}
     WHEN provider = 'marketaux'
         THEN 'marketaux_' || {_hash_parts("vendor_id", "url", "published", "title")}
     WHEN provider = 'newsapi' THEN 'newsapi_' || {_hash_parts("url", "published", "title")} END
"""

FULL_TEXT = stripped("""concat('Provider: ',
        CASE provider WHEN 'alpha_vantage' THEN 'Alpha Vantage' WHEN 'finnhub' THEN 'Finnhub'
            WHEN 'marketaux' THEN 'Marketaux' WHEN 'newsapi' THEN 'NewsAPI' ELSE provider END,
        chr(10), 'Title: ', title, chr(10), 'Source: ', source, chr(10), 'URL: ', url,
        chr(10), chr(10), body)""")

USABLE_VALUES = """
SELECT ticker, bar_interval, ts, factor_name, max(factor_value) AS factor_value
FROM (FROM factor_values WHERE COLUMNS(*) IS NOT NULL) WHERE isfinite(factor_value) GROUP BY ALL
"""

NEXT_RETURNS = f"""
SELECT ticker, bar_interval, ts, lead(ts) OVER w AS next_ts,
       CASE WHEN close > 0 AND lead(close) OVER w > 0
            THEN lead(close) OVER w / close - 1 END AS next_return
FROM ({finite_bars()}) WINDOW w AS (PARTITION BY ticker, bar_interval ORDER BY ts)
"""


def daily_spreads(factor_values_sql: str = USABLE_VALUES) -> str:
    """Build a query that computes the daily long-short spread per factor and timestamp."""
    return f"""
    SELECT factor_name, ts, avg(next_return) FILTER (factor_value > middle)
                            - avg(next_return) FILTER (factor_value < middle) AS spread
    FROM (
        SELECT *, median(factor_value) OVER (PARTITION BY factor_name, ts) AS middle
        FROM ({factor_values_sql}) JOIN ({NEXT_RETURNS}) USING (ticker, bar_interval, ts)
        WHERE bar_interval = '1day' AND next_return IS NOT NULL
    ) GROUP BY factor_name, ts HAVING count(*) >= 5 AND spread IS NOT NULL
    """
