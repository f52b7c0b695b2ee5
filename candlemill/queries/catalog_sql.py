"""DuckDB SQL equivalents of the catalog queries."""

from candlemill.factors.builtin import BUILTIN_DESCRIPTIONS
from candlemill.queries import fragments_sql as sql
from candlemill.queries.factors_sql import BUILTIN_NAMES

_BUILTINS = ", ".join(
    f"('{name}', $${BUILTIN_DESCRIPTIONS[name]}$$)" for name in BUILTIN_NAMES
)

REGISTER_BUILTIN_FACTORS = f"""
SELECT *, false AS added FROM factor_master
UNION ALL
SELECT *, TIMESTAMP '2026-01-31', NULL, true
FROM (VALUES {_BUILTINS}) AS builtins(factor_name, factor_formula)
WHERE factor_name NOT IN (SELECT factor_name FROM factor_master)
"""

REGISTER_CUSTOM_FACTORS = """
SELECT edit_seq, factor_name,
       CASE WHEN factor_name IS NULL THEN 'no_name'
            WHEN factor_name IN (SELECT factor_name FROM factor_master) THEN 'taken'
            WHEN row_number() OVER (PARTITION BY factor_name ORDER BY edit_seq) > 1 THEN 'repeated'
            ELSE 'added' END AS outcome
FROM catalog_edits WHERE edit_kind = 'register'
"""

UPDATE_FACTOR_SHARPE = """
SELECT m.* REPLACE (if(edit_seq IS NULL, historical_sharpe, nullif(sharpe, 'NaN'::double))
                    AS historical_sharpe),
       edit_seq IS NOT NULL AS updated
FROM factor_master m
LEFT JOIN catalog_edits e ON e.factor_name = m.factor_name AND edit_kind = 'set_sharpe'
QUALIFY row_number() OVER (PARTITION BY m.factor_name ORDER BY edit_seq DESC) = 1
"""

SCORE_FACTOR_SHARPE = f"""
WITH spreads AS ({sql.daily_spreads()})
SELECT factor_name, count(spread) AS n_periods, count(DISTINCT spread) > 1 AS scored,
       if(scored, avg(spread) / stddev_samp(spread) * sqrt(252), any_value(historical_sharpe))
           AS historical_sharpe
FROM factor_master LEFT JOIN spreads USING (factor_name) GROUP BY factor_name
"""

PRUNE_FACTORS = "FROM factor_master WHERE (historical_sharpe < 0.5) IS NOT TRUE"

REPLAY_CATALOG_EDITS = """
WITH RECURSIVE edits AS MATERIALIZED (
    SELECT * REPLACE (nullif(sharpe, 'NaN'::double) AS sharpe),
           row_number() OVER (ORDER BY edit_seq) AS step
    FROM catalog_edits
), catalog(step, name, entry) AS (
    SELECT 0::bigint, factor_name, if(m.factor_name IS NULL, NULL,
        {'formula': factor_formula, 'made': generation_time,
         'score': nullif(historical_sharpe, 'NaN'::double)})
    FROM factor_master m
    FULL JOIN (SELECT DISTINCT factor_name FROM edits WHERE factor_name IS NOT NULL)
        USING (factor_name)
    UNION ALL
    SELECT e.step, name, CASE
        WHEN edit_kind = 'register' AND factor_name = name AND entry IS NULL
            THEN {'formula': factor_formula, 'made': edited_at, 'score': sharpe}
        WHEN edit_kind = 'set_sharpe' AND factor_name = name AND entry IS NOT NULL
            THEN {'formula': entry.formula, 'made': entry.made, 'score': sharpe}
        WHEN edit_kind = 'prune' AND entry.score < sharpe THEN NULL
        ELSE entry END
    FROM catalog c JOIN edits e ON e.step = c.step + 1
)
SELECT name AS factor_name, entry.formula AS factor_formula, entry.made AS generation_time,
       entry.score AS historical_sharpe
FROM catalog WHERE step = (SELECT count(*) FROM edits) AND entry IS NOT NULL
"""

SCREEN_FACTORS = """
SELECT row_number() OVER (ORDER BY historical_sharpe DESC, factor_name) AS row_no, *
FROM factor_master WHERE historical_sharpe >= 0 AND NOT isnan(historical_sharpe)
"""

FACTOR_LINEAGE = """
WITH RECURSIVE factors AS (
    SELECT factor_name, factor_formula
    FROM (FROM factor_master UNION ALL BY NAME
          FROM catalog_edits WHERE edit_kind = 'register' AND factor_name IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY factor_name ORDER BY edit_seq NULLS FIRST) = 1
), uses AS MATERIALIZED (
    SELECT DISTINCT factor_name AS user_name, used
    FROM factors, unnest(regexp_extract_all(factor_formula, '[A-Za-z0-9_]+')) AS words(used)
    WHERE used IN (SELECT factor_name FROM factors)
), chains(factor_name, depends_on, depth) USING KEY (factor_name, depends_on) AS (
    SELECT user_name, used, 1 FROM uses
    UNION ALL
    SELECT DISTINCT c.factor_name, used, c.depth + 1
    FROM chains c JOIN uses ON user_name = c.depends_on
    WHERE NOT EXISTS (FROM recurring.chains seen
                      WHERE seen.factor_name = c.factor_name AND seen.depends_on = used)
)
FROM chains WHERE factor_name != depends_on
"""

RETIRE_WEAK_FACTORS = f"""
WITH RECURSIVE scores AS MATERIALIZED (
    SELECT factor_name, historical_sharpe, (historical_sharpe < 0.5) IS TRUE AS weak
    FROM ({SCORE_FACTOR_SHARPE})
), needs(survivor, name) AS (
    SELECT factor_name, factor_name FROM scores WHERE NOT weak
    UNION
    SELECT survivor, unnest(regexp_extract_all(factor_formula, '[A-Za-z0-9_]+'))
    FROM needs JOIN factor_master ON factor_name = name
), judged AS (
    SELECT *, (SELECT count(*) FROM needs WHERE name = factor_name AND name != survivor) AS n_users,
           (SELECT count(*) FROM factor_values v WHERE v.factor_name = s.factor_name) AS n_rows
    FROM scores s
)
SELECT factor_name, historical_sharpe, n_users AS n_dependents,
       if(NOT weak, 'kept', if(n_users > 0, 'needed', 'retired')) AS outcome,
       if(outcome = 'retired', n_rows, 0) AS rows_deleted, n_rows - rows_deleted AS rows_left
FROM judged
"""
