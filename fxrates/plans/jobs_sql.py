"""DuckDB statements for what the store-writing jobs leave behind.

Each statement gives the final content of a store after the job has run
over the tables ``rate_ticks``, ``quote_payloads`` and ``forecast_store``.
"""

from fxrates.operators.verify_sql import VERIFY_STORE
from fxrates.operators.versions_sql import USABLE_TICKS_CTE
from fxrates.sources.payloads_sql import PAYLOAD_ENTRIES_CTE

_NEW_TICKS = """,
new_ticks AS (
  SELECT e.seq, e.currency, e.rate, to_timestamp(g.epoch) AS "timestamp",
         CAST(to_timestamp(g.epoch) AT TIME ZONE 'UTC' AS DATE) AS date
  FROM entries e JOIN good_payloads g USING (seq) WHERE e.rate IS NOT NULL
),
all_versions AS (
  SELECT seq, currency, rate, "timestamp", date FROM rate_ticks
  UNION ALL SELECT * FROM new_ticks
),
store_after AS (
  SELECT seq, currency, rate, "timestamp", date FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, "timestamp" ORDER BY seq DESC) AS rn
    FROM all_versions
  ) WHERE rn = 1
),
"""

_AFTER = "WITH " + PAYLOAD_ENTRIES_CTE + _NEW_TICKS + USABLE_TICKS_CTE.replace(
    "FROM rate_ticks", "FROM store_after"
)

INGEST_PAYLOADS = _AFTER + ' SELECT currency, rate, "timestamp", date, seq FROM store_after'

# The store as if the payloads received in March 2024 had never come.
WITHDRAW_PAYLOADS = INGEST_PAYLOADS.replace(
    "WHERE e.rate IS NOT NULL",
    """WHERE e.rate IS NOT NULL AND NOT (
    g.received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND g.received_at < TIMESTAMPTZ '2024-04-01 00:00:00+00')""",
)

APPEND_INGEST = _AFTER + " SELECT * FROM all_versions"

STREAM_DAILY_OHLC = _AFTER + """
SELECT currency, date, arg_min(rate, "timestamp") AS open, max(rate) AS high, min(rate) AS low,
       arg_max(rate, "timestamp") AS close, avg(rate) AS mean_rate, count(*) AS ticks
FROM usable GROUP BY currency, date
"""

STREAM_LATEST_RATES = _AFTER + """
SELECT currency, rate, "timestamp", date, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY "timestamp" DESC) AS rn FROM usable
) WHERE rn = 1
"""

UPSERT_CHANGES = "WITH " + PAYLOAD_ENTRIES_CTE + _NEW_TICKS + USABLE_TICKS_CTE + """,
after AS (SELECT * FROM store_after)
SELECT a.currency, a."timestamp",
       CASE WHEN d.seq IS NULL THEN 'insert' ELSE 'replace' END AS action,
       d.seq AS old_seq, d.rate AS old_rate, a.seq AS new_seq, a.rate AS new_rate, a.date
FROM after a LEFT JOIN deduped d
  ON a.currency IS NOT DISTINCT FROM d.currency AND a."timestamp" IS NOT DISTINCT FROM d."timestamp"
WHERE d.seq IS NULL OR d.seq <> a.seq
"""

_RUNS = "WITH " + USABLE_TICKS_CTE + """,
new_runs AS (
  SELECT date AS run_date, CAST(date + CAST(h AS INTEGER) AS DATE) AS date, currency,
         avg_rate AS forecasted_rate
  FROM (SELECT date, currency, avg(rate) AS avg_rate FROM usable GROUP BY date, currency), range(1, 31) t(h)
)
"""

DAILY_FORECAST = _RUNS + """,
fresh AS (SELECT * FROM new_runs WHERE run_date = DATE '2024-06-30')
SELECT run_date, date, currency, forecasted_rate FROM forecast_store
WHERE run_date <> DATE '2024-06-30' OR NOT EXISTS (SELECT 1 FROM fresh)
UNION ALL
SELECT run_date, date, currency, forecasted_rate FROM fresh
"""

BACKFILL_FORECAST_STORE = _RUNS + """
SELECT run_date, date, currency, forecasted_rate FROM forecast_store
WHERE run_date NOT IN (SELECT run_date FROM new_runs)
UNION ALL
SELECT run_date, date, currency, forecasted_rate FROM new_runs
"""

STREAM_FORECAST = _AFTER + """,
touched AS (
  SELECT date FROM new_ticks
  UNION
  SELECT r.date FROM rate_ticks r JOIN new_ticks n
    ON r.currency = n.currency AND r."timestamp" = n."timestamp" AND r.seq < n.seq
),
new_runs AS (
  SELECT date AS run_date, CAST(date + CAST(h AS INTEGER) AS DATE) AS date, currency,
         avg_rate AS forecasted_rate
  FROM (
    SELECT date, currency, avg(rate) AS avg_rate FROM usable
    WHERE date IN (SELECT date FROM touched) GROUP BY date, currency
  ), range(1, 31) t(h)
)
SELECT run_date, date, currency, forecasted_rate FROM forecast_store
WHERE run_date NOT IN (SELECT run_date FROM new_runs)
UNION ALL
SELECT run_date, date, currency, forecasted_rate FROM new_runs
"""

_VERIFIED_AFTER = VERIFY_STORE.replace("WITH " + USABLE_TICKS_CTE, _AFTER)
_FORECAST_AFTER = _AFTER + """,
fresh AS (SELECT currency, avg(rate) AS forecasted_rate FROM usable WHERE date = DATE '2024-06-30' GROUP BY currency)
SELECT * FROM fresh
UNION ALL
SELECT currency, forecasted_rate FROM forecast_store
WHERE run_date = DATE '2024-06-30' AND date = DATE '2024-07-01' AND NOT EXISTS (SELECT 1 FROM fresh)
"""

DAILY_ROUND = f"""
SELECT v.*, f.forecasted_rate FROM ({_VERIFIED_AFTER}) v LEFT JOIN ({_FORECAST_AFTER}) f ON v.currency = f.currency
"""
