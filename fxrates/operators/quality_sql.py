"""DuckDB statements for the data-quality report."""

TICK_QUALITY_PROFILE = """
WITH r AS (
  SELECT seq, currency, rate, "timestamp", date, count(*) AS mult
  FROM rate_ticks GROUP BY ALL
),
k AS (SELECT *, max(seq) OVER (PARTITION BY currency, "timestamp") AS max_seq FROM r)
SELECT date,
  sum(mult) AS rows,
  sum(CASE WHEN currency IS NULL THEN mult ELSE 0 END) AS null_currency,
  sum(CASE WHEN rate IS NULL THEN mult ELSE 0 END) AS null_rate,
  sum(CASE WHEN isnan(rate) THEN mult ELSE 0 END) AS nan_rate,
  sum(CASE WHEN rate = 0 THEN mult ELSE 0 END) AS zero_rate,
  sum(CASE WHEN "timestamp" IS NULL THEN mult ELSE 0 END) AS null_timestamp,
  sum(CASE WHEN currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{3}') THEN mult ELSE 0 END) AS bad_code,
  sum(mult - 1) AS exact_repeats,
  sum(CASE WHEN seq < max_seq THEN 1 ELSE 0 END) AS superseded,
  sum(CASE WHEN "timestamp" IS NOT NULL AND date <> CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)
           THEN mult ELSE 0 END) AS day_mismatch
FROM k GROUP BY date
"""

CODE_ALIASES = """
WITH codes AS (
  SELECT currency, count(*) AS rows, min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM rate_ticks WHERE currency IS NOT NULL GROUP BY currency
)
SELECT o.currency, upper(trim(o.currency)) AS canonical, o.rows, o.first_seen, o.last_seen
FROM codes o JOIN codes k ON k.currency = upper(trim(o.currency))
WHERE NOT regexp_full_match(o.currency, '[A-Z]{3}') AND regexp_full_match(k.currency, '[A-Z]{3}')
"""
