"""DuckDB statements for stored-forecast analysis."""

from fxrates.operators.trend_sql import FORECAST_RATES
from fxrates.operators.versions_sql import USABLE_TICKS_CTE

FORECAST_REVISIONS = """
SELECT currency, date, count(*) AS runs, min(run_date) AS first_run, max(run_date) AS last_run,
       arg_min(forecasted_rate, run_date) AS first_value, arg_max(forecasted_rate, run_date) AS last_value,
       max(forecasted_rate) - min(forecasted_rate) AS spread,
       arg_max(forecasted_rate, run_date) - arg_min(forecasted_rate, run_date) AS revision
FROM forecast_store GROUP BY currency, date
"""

LATEST_FORECASTS = """
SELECT currency, date, max(run_date) AS run_date, arg_max(forecasted_rate, run_date) AS forecasted_rate,
       CAST(date - max(run_date) AS INTEGER) AS lead_days
FROM forecast_store GROUP BY currency, date
"""

_MATCHED = "WITH " + USABLE_TICKS_CTE + """,
realised AS (SELECT currency, date, avg(rate) AS realised FROM usable GROUP BY currency, date),
m AS (
  SELECT f.run_date, f.date, f.currency, f.forecasted_rate, r.realised,
         f.forecasted_rate - r.realised AS err
  FROM forecast_store f JOIN realised r USING (currency, date)
)
"""

FORECAST_BACKTEST = _MATCHED + """
SELECT run_date, currency, count(*) AS days, avg(abs(err)) AS mae, avg(err) AS bias,
       avg(CASE WHEN realised <> 0 THEN abs(err) / abs(realised) END) AS mape
FROM m GROUP BY run_date, currency
"""

FORECAST_ERROR_BY_HORIZON = _MATCHED + """
SELECT currency, CAST(date - run_date AS INTEGER) AS lead, count(*) AS days, avg(abs(err)) AS mae,
       avg(err) AS bias, sqrt(avg(err * err)) AS rmse
FROM m GROUP BY 1, 2
"""

MISSING_FORECAST_RUNS = "WITH " + USABLE_TICKS_CTE + """,
cand AS (
  SELECT date AS run_date, currency, count(*) AS ticks FROM usable
  WHERE date BETWEEN (SELECT min(run_date) FROM forecast_store) AND (SELECT max(run_date) FROM forecast_store)
    AND currency IN (SELECT currency FROM forecast_store)
  GROUP BY 1, 2
)
SELECT c.run_date, c.currency, c.ticks,
       c.run_date IN (SELECT run_date FROM forecast_store) AS run_exists
FROM cand c ANTI JOIN forecast_store f ON f.run_date = c.run_date AND f.currency = c.currency
"""

UNION_FORECASTS = """
SELECT run_date, date, currency, forecasted_rate FROM forecast_store
UNION ALL
SELECT DATE '2025-01-01' AS run_date, date, currency, forecasted_rate FROM (""" + FORECAST_RATES + ")"

FORECAST_SKILL = _MATCHED + """
SELECT m.currency, CAST(m.date - m.run_date AS INTEGER) AS lead, count(*) AS days,
       avg(abs(m.err)) AS mae, avg(abs(b.realised - m.realised)) AS naive_mae,
       CASE WHEN avg(abs(b.realised - m.realised)) <> 0
            THEN 1 - avg(abs(m.err)) / avg(abs(b.realised - m.realised)) END AS skill
FROM m JOIN realised b ON b.currency = m.currency AND b.date = m.run_date
GROUP BY 1, 2
"""

FORECAST_BANDS = _MATCHED + """,
newest AS (SELECT currency, max(run_date) AS newest FROM forecast_store GROUP BY currency),
past AS (
  SELECT currency, CAST(m.date - m.run_date AS INTEGER) AS lead, list_sort(list(-err)) AS errors, count(*) AS n
  FROM m JOIN newest USING (currency) WHERE m.date <= newest GROUP BY ALL
)
SELECT f.currency, f.run_date, f.date, f.forecasted_rate, coalesce(p.n, 0) AS past_errors,
       f.forecasted_rate + p.errors[CAST((p.n + 19) // 20 AS INTEGER)] AS low,
       f.forecasted_rate + p.errors[CAST(p.n - (p.n + 19) // 20 + 1 AS INTEGER)] AS high
FROM forecast_store f JOIN newest w ON f.currency = w.currency AND f.run_date = w.newest
LEFT JOIN past p ON p.currency = f.currency AND p.lead = f.date - f.run_date
"""
