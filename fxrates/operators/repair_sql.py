"""DuckDB statement for the repaired tick store."""

REPAIRED_TICKS = r"""
WITH clean AS (
  SELECT translate(trim(currency, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency, rate, "timestamp", seq
  FROM rate_ticks
)
SELECT currency, rate, "timestamp", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, "timestamp" ORDER BY seq DESC) AS rn FROM clean
  WHERE currency <> '' AND "timestamp" IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) AND NOT isinf(rate)
) WHERE rn = 1
"""
