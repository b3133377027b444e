"""DuckDB statements for rebasing, cross rates and correlations."""

from fxrates.operators.bars_sql import LOG_RETURNS_CTE
from fxrates.operators.versions_sql import USABLE_TICKS_CTE

_W = "WITH " + USABLE_TICKS_CTE

REBASE_RATES = _W + """,
pos AS (SELECT * FROM usable WHERE rate > 0),
b AS (SELECT "timestamp", rate AS base_rate FROM pos WHERE currency = 'EUR')
SELECT p."timestamp", p.currency, p.rate / b.base_rate AS rate
FROM pos p JOIN b USING ("timestamp") WHERE p.currency <> 'EUR'
UNION ALL
SELECT "timestamp", 'USD' AS currency, 1.0 / base_rate AS rate FROM b
"""

CROSS_RATES = _W + """,
w AS (SELECT * FROM usable WHERE rate > 0 AND currency IN (SELECT currency FROM watchlist))
SELECT a."timestamp", a.currency AS base, b.currency AS quote, b.rate / a.rate AS rate
FROM w a JOIN w b ON a."timestamp" = b."timestamp" AND a.currency <> b.currency
"""

RETURN_CORRELATIONS = _W + LOG_RETURNS_CTE + """,
codes AS (SELECT DISTINCT currency FROM watchlist),
wr AS (SELECT * FROM returns WHERE currency IN (SELECT currency FROM codes)),
pairs AS (
  SELECT a.currency AS currency_a, b.currency AS currency_b FROM codes a JOIN codes b ON a.currency < b.currency
),
st AS (
  SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS n,
         covar_pop(a.r, b.r) AS c, var_pop(a.r) AS va, var_pop(b.r) AS vb
  FROM wr a JOIN wr b ON a.date = b.date AND a.currency < b.currency
  GROUP BY 1, 2
)
SELECT currency_a, currency_b, coalesce(n, 0) AS n,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN c / sqrt(va * vb) END AS correlation
FROM pairs LEFT JOIN st USING (currency_a, currency_b)
"""
