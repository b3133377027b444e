"""DuckDB statement for the choice of training windows: every fit taken afresh from the ticks."""

from fxrates.operators.versions_sql import USABLE_TICKS_CTE

TUNED_FORECAST = "WITH " + USABLE_TICKS_CTE + """,
realised AS (SELECT currency, date, avg(rate) AS realised FROM usable GROUP BY currency, date),
ends AS (
  SELECT currency, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS origin, max(date) AS last_date
  FROM realised, range(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
  WHERE date <= CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
  GROUP BY ALL
  UNION ALL
  SELECT currency, NULL, max(date) FROM realised GROUP BY currency
),
xy AS (
  SELECT e.currency, e.origin, e.last_date, w.days AS window_days, CAST(u.date - e.last_date AS DOUBLE) AS x, u.rate AS y
  FROM ends e CROSS JOIN (VALUES (1), (7), (30), (90), (365)) w(days)
  JOIN usable u ON u.currency = e.currency AND u.date <= e.last_date AND u.date > e.last_date - w.days
),
fit AS (
  SELECT currency, origin, last_date, window_days, avg(x) AS mx, avg(y) AS my,
         CASE WHEN min(x) = max(x) THEN 0.0 ELSE covar_pop(y, x) / var_pop(x) END AS slope
  FROM xy GROUP BY ALL
),
fc AS (
  SELECT currency, origin, window_days, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS date, my + slope * (h - mx) AS forecast
  FROM fit, range(1, 31) t(h)
),
scores AS (
  SELECT currency, window_days, avg(abs(forecast - realised)) AS mae
  FROM fc JOIN realised USING (currency, date) WHERE origin IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT currency, min(window_days) AS window_days, arg_min(mae, window_days) AS mae
  FROM scores s WHERE mae <= (SELECT min(mae) FROM scores t WHERE t.currency = s.currency) * (1 + 1e-9)
  GROUP BY currency
)
SELECT f.currency, f.date, f.forecast AS forecasted_rate, f.window_days, b.mae
FROM fc f LEFT JOIN best b USING (currency)
WHERE f.origin IS NULL AND f.window_days = coalesce(b.window_days, 1)
"""
