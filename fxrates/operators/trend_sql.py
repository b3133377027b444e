"""DuckDB statements for trend fitting and forecasts."""

from fxrates.operators.versions_sql import USABLE_TICKS_CTE

_W = "WITH " + USABLE_TICKS_CTE

# Line per currency with x = days since the earliest usable date.
_FIT_CTE = """,
origin AS (SELECT min(date) AS d0 FROM usable),
xy AS (SELECT currency, CAST(date - (SELECT d0 FROM origin) AS DOUBLE) AS x, rate AS y, date FROM usable),
fit AS (
  SELECT currency, count(*) AS n, min(x) AS min_x, max(x) AS max_x, avg(x) AS mx, avg(y) AS my,
         CASE WHEN min(x) = max(x) THEN 0.0 ELSE covar_pop(y, x) / var_pop(x) END AS slope,
         max(date) AS last_date
  FROM xy GROUP BY currency
)
"""

FIT_TREND = _W + _FIT_CTE + """
SELECT currency, slope, my - slope * mx AS intercept, n,
       CAST(min_x AS INTEGER) AS first_index, CAST(max_x AS INTEGER) AS last_index,
       (SELECT d0 FROM origin) AS d0
FROM fit
"""

SERIES_BOUNDS = _W + """
SELECT currency, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - (SELECT min(date) FROM usable) AS INTEGER) AS last_index, count(*) AS ticks
FROM usable GROUP BY currency
"""

FORECAST_HORIZON = _W + _FIT_CTE + """
SELECT currency, CAST(h AS INTEGER) AS horizon, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS date,
       CAST(max_x + h AS INTEGER) AS day_index
FROM fit, range(1, 31) t(h)
"""

FORECAST_RATES = _W + _FIT_CTE + """
SELECT CAST(last_date + CAST(h AS INTEGER) AS DATE) AS date, currency,
       my + slope * (max_x + h - mx) AS forecasted_rate
FROM fit, range(1, 31) t(h)
"""

FORECAST_BY_RUN_DATE = _W + """,
fit AS (SELECT date AS run_date, currency, avg(rate) AS level FROM usable GROUP BY date, currency)
SELECT run_date, CAST(run_date + CAST(h AS INTEGER) AS DATE) AS date, currency,
       level AS forecasted_rate
FROM fit, range(1, 31) t(h)
"""

FIT_QUALITY = _W + _FIT_CTE + """,
res AS (
  SELECT xy.currency, xy.y, f.my, xy.y - (f.my + f.slope * (xy.x - f.mx)) AS e
  FROM xy JOIN fit f USING (currency)
)
SELECT currency, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN min(y) = max(y) THEN NULL
            ELSE 1 - sum(e * e) / sum((y - my) * (y - my)) END AS r2
FROM res GROUP BY currency
"""

ROLLING_ORIGIN_BACKTEST = _W + """,
origins AS (
  SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS origin
  FROM range(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
),
realised AS (SELECT currency, date, avg(rate) AS realised FROM usable GROUP BY currency, date),
xy AS (
  SELECT o.origin, u.currency, CAST(u.date - o.origin AS DOUBLE) AS x, u.rate AS y, u.date
  FROM usable u JOIN origins o ON u.date <= o.origin
),
fit AS (
  SELECT origin, currency, max(x) AS max_x, avg(x) AS mx, avg(y) AS my, max(date) AS last_date,
         CASE WHEN min(x) = max(x) THEN 0.0 ELSE covar_pop(y, x) / var_pop(x) END AS slope
  FROM xy GROUP BY origin, currency
),
fc AS (
  SELECT origin, currency, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS date,
         my + slope * (max_x + h - mx) AS forecast
  FROM fit, range(1, 31) t(h)
)
SELECT origin, currency, count(*) AS days, avg(abs(forecast - realised)) AS mae,
       avg(forecast - realised) AS bias
FROM fc JOIN realised USING (currency, date)
GROUP BY origin, currency
"""
