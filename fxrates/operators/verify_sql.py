"""DuckDB statements for profiling and reconciliation."""

from fxrates.operators.versions_sql import USABLE_TICKS_CTE
from fxrates.sources.payloads_sql import FEED_ENTRIES_CTE

_W = "WITH " + USABLE_TICKS_CTE
_LATEST = """,
latest AS (
  SELECT currency, rate, "timestamp", date, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY "timestamp" DESC) AS rn FROM usable
  ) WHERE rn = 1
)
"""

STORE_PROFILE = """
SELECT count(*) AS total_records,
       count(DISTINCT date) + CASE WHEN count(*) FILTER (WHERE date IS NULL) > 0 THEN 1 ELSE 0 END AS unique_dates,
       count(DISTINCT currency) + CASE WHEN count(*) FILTER (WHERE currency IS NULL) > 0 THEN 1 ELSE 0 END
         AS unique_currencies
FROM rate_ticks
"""

DISTINCT_CURRENCIES = "SELECT DISTINCT currency FROM rate_ticks"

RECENT_TICKS = """
SELECT currency, rate, "timestamp" FROM rate_ticks
ORDER BY "timestamp" DESC NULLS LAST, currency ASC NULLS LAST, seq DESC LIMIT 5
"""

SCAN_DAY = """
SELECT seq, currency, rate, "timestamp", date FROM rate_ticks
WHERE date BETWEEN DATE '2024-06-30' AND DATE '2024-06-30'
"""

SCAN_STORE = 'SELECT seq, currency, rate, "timestamp", date FROM rate_ticks'

FILTER_CURRENCIES = """
SELECT seq, currency, rate, "timestamp", date FROM rate_ticks
WHERE currency IN (SELECT currency FROM watchlist)
"""

LATEST_PER_CURRENCY = _W + _LATEST + "SELECT * FROM latest"

STALE_CURRENCIES = _W + _LATEST + """
SELECT currency, "timestamp" AS last_timestamp,
       (epoch((SELECT max("timestamp") FROM latest)) - epoch("timestamp")) / 3600.0 AS lag_hours
FROM latest
WHERE (epoch((SELECT max("timestamp") FROM latest)) - epoch("timestamp")) / 3600.0 > 24
"""

_BOTH = _W + _LATEST + "," + FEED_ENTRIES_CTE

COVERAGE_COUNTS = _BOTH + """
SELECT (SELECT count(*) FROM snap) AS feed_currencies, (SELECT count(*) FROM latest) AS store_currencies
"""

COVERAGE_DIFF = _BOTH + """
SELECT currency, 'feed_only' AS side FROM snap
WHERE rate IS NOT NULL AND currency NOT IN (SELECT currency FROM latest)
UNION ALL
SELECT currency, 'store_only' AS side FROM latest
WHERE currency NOT IN (SELECT currency FROM snap WHERE rate IS NOT NULL)
"""

_LOOKUP = _BOTH + """,
lk AS (
  SELECT w.currency, CAST(w.position AS INTEGER) AS position, s.rate AS f, l.rate AS st
  FROM watchlist w LEFT JOIN snap s USING (currency) LEFT JOIN latest l USING (currency)
)
"""

WATCHLIST_RATES = _LOOKUP + """
SELECT currency, position, coalesce(f, 0.0) AS feed_rate, coalesce(st, 0.0) AS stored_rate FROM lk
"""

VERIFY_STORE = _LOOKUP + """
SELECT currency, position, coalesce(f, 0.0) AS feed_rate, coalesce(st, 0.0) AS stored_rate,
       CASE WHEN coalesce(f, 0) <> 0 AND coalesce(st, 0) <> 0 THEN abs(f - st) ELSE 0.0 END AS difference,
       CASE WHEN f IS NULL AND st IS NULL THEN 'missing_in_both'
            WHEN f IS NULL THEN 'missing_in_feed'
            WHEN st IS NULL THEN 'missing_in_store'
            WHEN f <> 0 AND st <> 0 THEN 'compared'
            ELSE 'zero_rate' END AS status
FROM lk
"""

RECONCILE_HISTORY = _W + "," + FEED_ENTRIES_CTE + """,
entries AS (SELECT * FROM feed WHERE rate IS NOT NULL AND rate <> 0),
nz AS (SELECT currency, "timestamp", rate FROM usable WHERE rate <> 0),
matched AS (
  SELECT e.seq, e.fetched_at, e.currency, e.rate AS feed_rate, t.rate AS stored_rate,
         t."timestamp" AS stored_at
  FROM entries e ASOF JOIN nz t ON e.currency = t.currency AND e.fetched_at >= t."timestamp"
)
SELECT seq, fetched_at, currency, feed_rate, stored_rate, stored_at,
       CAST(floor(epoch_us(fetched_at) / 1e6 - epoch_us(stored_at) / 1e6) AS BIGINT) AS age_seconds,
       abs(feed_rate - stored_rate) AS difference,
       abs(feed_rate - stored_rate) / abs(stored_rate) AS rel_difference
FROM matched
"""

FEED_DISAGREEMENT_SUMMARY = """
SELECT currency, count(*) AS snapshots, avg(rel_difference) AS mean_rel, max(rel_difference) AS max_rel,
       avg(CASE WHEN rel_difference > 0.01 THEN 1.0 ELSE 0.0 END) AS share_over_1pct,
       avg(age_seconds) AS mean_age_seconds, max(fetched_at) AS last_fetched_at
FROM (""" + RECONCILE_HISTORY + ") GROUP BY currency"
