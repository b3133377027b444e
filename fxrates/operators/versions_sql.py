"""DuckDB statements for the version operators, over a ``rate_ticks`` view.

Used by the tests to check the Spark operators against an independent engine.
"""

# Last version of every quote, then the usable ones; other statements start from these CTEs.
USABLE_TICKS_CTE = """
deduped AS (
  SELECT currency, rate, "timestamp", date, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, "timestamp" ORDER BY seq DESC) AS rn
    FROM rate_ticks
  ) WHERE rn = 1
),
usable AS (
  SELECT * FROM deduped
  WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL AND date IS NOT NULL
    AND rate IS NOT NULL AND NOT isnan(rate) AND NOT isinf(rate)
),
closes AS (
  SELECT currency, date, arg_max(rate, "timestamp") AS close FROM usable GROUP BY currency, date
)
"""

DEDUPE_TICKS = "WITH " + USABLE_TICKS_CTE + " SELECT * FROM deduped"

SUPERSEDED_TICKS = """
WITH r AS (SELECT DISTINCT seq, currency, rate, "timestamp", date FROM rate_ticks),
w AS (
  SELECT *, max(seq) OVER k AS new_seq, first_value(rate) OVER (k ORDER BY seq DESC) AS new_rate
  FROM r WINDOW k AS (PARTITION BY currency, "timestamp")
)
SELECT currency, "timestamp", seq AS old_seq, rate AS old_rate, new_seq, new_rate,
       new_rate - rate AS change
FROM w WHERE seq <> new_seq
"""

OUT_OF_ORDER_TICKS = """
WITH r AS (
  SELECT DISTINCT seq, currency, rate, "timestamp" FROM rate_ticks
  WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL
),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY currency ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM r
)
SELECT seq, currency, "timestamp", rate,
       CAST(epoch(before) - epoch("timestamp") AS BIGINT) AS lag_seconds
FROM w WHERE before > "timestamp"
"""

DAY_INDEX = "WITH " + USABLE_TICKS_CTE + """
SELECT currency, rate, "timestamp", date, seq,
       CAST(date - (SELECT min(date) FROM usable) AS INTEGER) AS days_since_start
FROM usable
"""
