"""DuckDB statement for the daily rates of two providers."""

from fxrates.operators.versions_sql import USABLE_TICKS_CTE
from fxrates.sources.payloads_sql import FEED_ENTRIES_CTE

DAILY_RATES_WITH_FALLBACK = "WITH " + USABLE_TICKS_CTE + "," + FEED_ENTRIES_CTE + """,
s AS (SELECT currency, date, arg_max(rate, "timestamp") AS rate FROM usable WHERE rate <> 0 GROUP BY ALL),
f AS (
  SELECT currency, date, rate FROM (
    SELECT currency, rate, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS date,
           row_number() OVER (PARTITION BY currency, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM feed WHERE rate IS NOT NULL AND rate <> 0 AND currency <> 'USD'
  ) WHERE rn = 1
)
SELECT currency, date, rate, 'store' AS source FROM s
UNION ALL
SELECT currency, date, rate, 'feed' FROM f ANTI JOIN s USING (currency, date)
"""
