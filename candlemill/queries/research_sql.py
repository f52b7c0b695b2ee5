"""The research queries as DuckDB SQL, including exact versions of the approximate queries."""

from candlemill.queries import fragments_sql as sql
from candlemill.queries.factors_sql import candidate_columns
from candlemill.queries.research import CANDIDATES, CHOSEN_FACTORS

_KEY = "ticker, bar_interval, ts"
_CROSS_SECTION_WINDOW = "WINDOW s AS (PARTITION BY factor_name, bar_interval, ts)"
_CUMULATIVE_WINDOW = "WINDOW w AS (PARTITION BY factor_name ORDER BY ts)"


def _mean_rank(column: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY factor_name, bar_interval, ts, {column})"
    return f"rank() OVER (s ORDER BY {column}) + ({tie_count} - 1) / 2"


_PIVOT_COLUMNS = ", ".join(
    f"max(factor_value) FILTER (factor_name = '{name}') AS {name}"
    for name in CHOSEN_FACTORS
)

FACTOR_MATRIX = f"""
SELECT ticker, ts, {_PIVOT_COLUMNS}, next_return
FROM ({sql.USABLE_VALUES}) JOIN ({sql.NEXT_RETURNS}) USING ({_KEY})
WHERE bar_interval = '1day' AND factor_name IN {CHOSEN_FACTORS} GROUP BY ALL
"""

CROSS_SECTION_SCORES = f"""
SELECT {_KEY}, factor_name, count(*) OVER s AS n_tickers,
       {_mean_rank("factor_value")} AS value_rank,
       (1 + 5 * (rank() OVER (s ORDER BY factor_value) - 1) // count(*) OVER s)::int AS quintile,
       CASE WHEN min(factor_value) OVER s < max(factor_value) OVER s
            THEN (factor_value - avg(factor_value) OVER s) / stddev_samp(factor_value) OVER s
       END AS zscore
FROM ({sql.USABLE_VALUES}) {_CROSS_SECTION_WINDOW}
"""

FACTOR_INFORMATION_COEFFICIENT = f"""
WITH ranked AS (
    SELECT factor_name, bar_interval, ts,
           {_mean_rank("factor_value")} AS x, {_mean_rank("next_return")} AS y
    FROM ({sql.USABLE_VALUES}) JOIN ({sql.NEXT_RETURNS}) USING ({_KEY})
    WHERE next_return IS NOT NULL {_CROSS_SECTION_WINDOW}
), periods AS (
    SELECT factor_name, bar_interval, corr(x, y) AS ic FROM ranked
    GROUP BY factor_name, bar_interval, ts
    HAVING count(*) >= 5 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT factor_name, bar_interval, count(*) AS n_periods, avg(ic) AS mean_ic,
       stddev_samp(ic) AS std_ic
FROM periods GROUP BY ALL
"""

TRACK_FACTOR_PERFORMANCE = f"""
WITH market AS (
    SELECT ts, avg(next_return) AS market_return FROM ({sql.NEXT_RETURNS})
    WHERE bar_interval = '1day' GROUP BY ts
), compounded AS (
    SELECT *, product(greatest(1 + spread, 0)) OVER w AS equity,
           product(1 + market_return) OVER w AS market_equity
    FROM ({sql.daily_spreads()}) JOIN market USING (ts) SEMI JOIN factor_master USING (factor_name)
    {_CUMULATIVE_WINDOW}
), falls AS (
    SELECT *, 1 - equity / greatest(max(equity) OVER w, 1) AS drawdown FROM compounded {_CUMULATIVE_WINDOW}
)
SELECT *, max(drawdown) OVER w AS max_drawdown, avg((spread > 1e-12)::int) OVER w AS win_rate,
       avg(spread) FILTER (spread > 1e-12) OVER w / -avg(spread) FILTER (spread < -1e-12) OVER w
           AS profit_loss_ratio
FROM falls {_CUMULATIVE_WINDOW}
"""

VET_CANDIDATE_FACTORS = f"""
WITH computed AS MATERIALIZED (
    FROM ({candidate_columns("FROM price_volume")})
    UNPIVOT (factor_value FOR factor_name IN ({", ".join(CANDIDATES)})) WHERE isfinite(factor_value)
), profiles AS (
    SELECT factor_name, count(factor_value) AS n_values, avg(factor_value) AS mean_value
    FROM unnest({list(CANDIDATES)}) AS proposed(factor_name)
    LEFT JOIN computed USING (factor_name) GROUP BY ALL
)
SELECT factor_name, n_values, mean_value, count(spread) AS n_periods,
       if(count(DISTINCT spread) > 1, avg(spread) / stddev_samp(spread) * sqrt(252), NULL)
           AS sharpe,
       CASE WHEN factor_name IN (SELECT factor_name FROM factor_master) THEN 'taken'
            WHEN sharpe IS NULL THEN 'unscored'
            WHEN sharpe < 0.5 THEN 'weak' ELSE 'admitted' END AS outcome
FROM profiles LEFT JOIN ({sql.daily_spreads("FROM computed")}) USING (factor_name)
GROUP BY factor_name, n_values, mean_value
"""

FACTOR_REDUNDANCY = f"""
WITH usable AS ({sql.USABLE_VALUES})
SELECT a.factor_name AS factor_a, b.factor_name AS factor_b, count(*) AS n_shared,
       CASE WHEN count(DISTINCT a.factor_value) > 1 AND count(DISTINCT b.factor_value) > 1
            THEN corr(a.factor_value, b.factor_value) END AS correlation
FROM usable a JOIN usable b USING ({_KEY}) WHERE a.factor_name < b.factor_name
GROUP BY factor_a, factor_b HAVING count(*) >= 20
"""

AUDIT_STORED_FACTORS = f"""
SELECT factor_name, bool_or(m.factor_name IS NOT NULL) AS in_catalog,
       count(v.factor_name) AS n_rows,
       n_rows - count(*) FILTER (isfinite(factor_value)) AS n_unusable,
       n_rows - count(b.ticker) AS n_without_bar,
       n_rows - count(DISTINCT (v.ticker, v.bar_interval, v.ts))
                    FILTER (v.factor_name IS NOT NULL) AS n_surplus
FROM factor_values v LEFT JOIN price_volume b USING ({_KEY})
FULL JOIN factor_master m USING (factor_name)
WHERE factor_name IS NOT NULL GROUP BY factor_name
"""

EXACT_STORE_COVERAGE = """
SELECT bar_interval, date_trunc('month', ts)::date AS month_start, count(*) AS n_bars,
       count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, ts::date)) AS ticker_days
FROM price_volume GROUP BY ALL
"""

EXACT_RETURN_CORRELATIONS = f"""
WITH moves AS (
    SELECT ticker, next_ts, next_return FROM ({sql.NEXT_RETURNS})
    WHERE bar_interval = '1day' AND next_return IS NOT NULL
)
SELECT a.ticker, b.ticker AS peer, count(*) AS n_shared,
       corr(a.next_return, b.next_return) AS correlation
FROM moves a JOIN moves b USING (next_ts) WHERE a.ticker != b.ticker GROUP BY a.ticker, b.ticker
HAVING count(*) >= 30 AND min(a.next_return) < max(a.next_return)
   AND min(b.next_return) < max(b.next_return)
"""
