"""DuckDB statements for bars, resampling and returns."""

from fxrates.operators.versions_sql import USABLE_TICKS_CTE

_W = "WITH " + USABLE_TICKS_CTE

DAILY_OHLC = _W + """
SELECT currency, date, arg_min(rate, "timestamp") AS open, max(rate) AS high, min(rate) AS low,
       arg_max(rate, "timestamp") AS close, avg(rate) AS mean_rate, count(*) AS ticks
FROM usable GROUP BY currency, date
"""

HOURLY_LAST_RATE = _W + """
SELECT currency, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       arg_max(rate, "timestamp") AS rate, max("timestamp") AS last_timestamp, count(*) AS ticks
FROM usable GROUP BY 1, 2
"""

MISSING_HOURS = _W + """,
h AS (SELECT DISTINCT currency, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour FROM usable),
grid AS (
  SELECT currency, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM h GROUP BY currency
)
SELECT g.currency, g.hour AT TIME ZONE 'UTC' AS hour
FROM grid g ANTI JOIN h ON g.currency = h.currency AND g.hour = h.hour
"""

MONTHLY_AVERAGE = _W + """
SELECT currency, CAST(date_trunc('month', date) AS DATE) AS month, avg(rate) AS mean_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, count(*) AS ticks
FROM usable GROUP BY 1, 2
"""

TICK_RETURNS = _W + """,
w AS (
  SELECT currency, "timestamp", rate,
         lag("timestamp") OVER s AS prev_timestamp, lag(rate) OVER s AS prev_rate
  FROM usable WHERE rate > 0 WINDOW s AS (PARTITION BY currency ORDER BY "timestamp")
)
SELECT *, ln(rate / prev_rate) AS log_return,
       CAST(epoch("timestamp") - epoch(prev_timestamp) AS BIGINT) AS gap_seconds
FROM w WHERE prev_timestamp IS NOT NULL
"""

DAILY_RETURNS = _W + """,
w AS (
  SELECT currency, date, close, lag(date) OVER s AS prev_date, lag(close) OVER s AS prev_close
  FROM closes WINDOW s AS (PARTITION BY currency ORDER BY date)
)
SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS pct_change
FROM w WHERE prev_date IS NOT NULL
"""

LOG_RETURNS_CTE = """,
lr AS (
  SELECT currency, date, ln(close / lag(close) OVER (PARTITION BY currency ORDER BY date)) AS r
  FROM closes WHERE close > 0
),
returns AS (SELECT * FROM lr WHERE r IS NOT NULL)
"""

ROLLING_VOLATILITY = _W + LOG_RETURNS_CTE + """
SELECT currency, date, count(r) OVER s AS n,
       CASE WHEN count(r) OVER s >= 2 THEN stddev_samp(r) OVER s END AS volatility
FROM returns
WINDOW s AS (PARTITION BY currency ORDER BY date
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_CLOSE = _W + """
SELECT currency, date, count(close) OVER s AS n, avg(close) OVER s AS ma7
FROM closes
WINDOW s AS (PARTITION BY currency ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

EWMA_DAILY_CLOSE = "WITH RECURSIVE " + USABLE_TICKS_CTE + """,
numbered AS (
  SELECT currency, date, close, row_number() OVER (PARTITION BY currency ORDER BY date) AS k
  FROM closes
),
smooth(currency, date, close, k, ewma) AS (
  SELECT currency, date, close, k, close FROM numbered WHERE k = 1
  UNION ALL
  SELECT n.currency, n.date, n.close, n.k, 0.2 * n.close + 0.8 * s.ewma
  FROM numbered n JOIN smooth s ON n.currency = s.currency AND n.k = s.k + 1
)
SELECT currency, date, close, ewma FROM smooth
"""

DAILY_CLOSE_FILLED = _W + """,
span AS (SELECT currency, min(date) AS lo, max(date) AS hi FROM closes GROUP BY currency),
grid AS (
  SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span
)
SELECT g.currency, g.date,
       last_value(c.close IGNORE NULLS) OVER (PARTITION BY g.currency ORDER BY g.date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       c.close IS NULL AS filled
FROM grid g LEFT JOIN closes c ON g.currency = c.currency AND g.date = c.date
"""

TOP_DAILY_MOVERS = DAILY_RETURNS.replace(
    "SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS pct_change\nFROM w WHERE prev_date IS NOT NULL",
    """, dr AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS pct_change
  FROM w WHERE prev_date IS NOT NULL
), ranked AS (
  SELECT date, currency, pct_change,
         row_number() OVER (PARTITION BY date ORDER BY abs(pct_change) DESC, currency) AS rank
  FROM dr WHERE pct_change IS NOT NULL
)
SELECT date, CAST(rank AS INTEGER) AS rank, currency, pct_change FROM ranked WHERE rank <= 3""",
)

WATCHLIST_CLOSE_PIVOT = _W + """
SELECT date,
  max(close) FILTER (WHERE currency = 'EUR') AS "EUR",
  max(close) FILTER (WHERE currency = 'GBP') AS "GBP",
  max(close) FILTER (WHERE currency = 'JPY') AS "JPY",
  max(close) FILTER (WHERE currency = 'IDR') AS "IDR",
  max(close) FILTER (WHERE currency = 'SGD') AS "SGD"
FROM closes WHERE currency IN (SELECT currency FROM watchlist)
GROUP BY date
"""

SPIKE_TICKS = _W + """,
m AS (SELECT currency, date, median(rate) AS day_median FROM usable GROUP BY currency, date)
SELECT u.currency, u."timestamp", u.date, u.seq, u.rate, m.day_median,
       CASE WHEN m.day_median <> 0 THEN u.rate / m.day_median - 1 END AS deviation
FROM usable u JOIN m USING (currency, date)
WHERE abs(u.rate - m.day_median) > 0.05 * abs(m.day_median)
"""
