"""DuckDB statements for payload decoding, over ``quote_payloads`` and
``comparison_payloads`` views."""

# JSON number grammar, as in fxrates.functions.json_values.
_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# One row per payload entry with its typed rate; payload-level fields beside it.
PAYLOAD_ENTRIES_CTE = """
p AS (
  SELECT seq, received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS body
  FROM quote_payloads
),
f AS (
  SELECT seq, received_at, body, body IS NOT NULL AS is_obj,
         CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.timestamp') AS BIGINT) END AS epoch,
         json_type(body, '$.rates') = 'OBJECT' AS has_rates,
         coalesce(len(json_keys(CASE WHEN json_type(body, '$.rates') = 'OBJECT'
                                     THEN json_extract(body, '$.rates') END)), 0) AS n_rates
  FROM p
),
e AS (
  SELECT f.seq, j.key AS currency, j.value AS v
  FROM f, json_each(CASE WHEN f.has_rates THEN json_extract(f.body, '$.rates') ELSE '{}' END) j
),
typed AS (
  SELECT seq, currency,
    CASE
      WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v AS DOUBLE)
      WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '""" + _NUMBER + """')
        THEN TRY_CAST(v ->> '$' AS DOUBLE)
    END AS r
  FROM e
),
entries AS (
  SELECT seq, currency, CASE WHEN NOT isinf(r) THEN r END AS rate FROM typed
),
good_payloads AS (SELECT * FROM f WHERE is_obj AND epoch IS NOT NULL AND has_rates AND n_rates > 0)
"""

DECODE_RATE_PAYLOADS = "WITH " + PAYLOAD_ENTRIES_CTE + """
SELECT e.seq, e.currency, e.rate, f.epoch AS quote_epoch FROM entries e JOIN f USING (seq)
"""

NORMALIZE_TICKS = "WITH " + PAYLOAD_ENTRIES_CTE + """
SELECT e.currency, e.rate, to_timestamp(g.epoch) AS "timestamp",
       CAST(to_timestamp(g.epoch) AT TIME ZONE 'UTC' AS DATE) AS date, e.seq
FROM entries e JOIN good_payloads g USING (seq) WHERE e.rate IS NOT NULL
"""

_REFUSALS = "WITH " + PAYLOAD_ENTRIES_CTE + """,
refused AS (
  SELECT seq, received_at, CAST(NULL AS VARCHAR) AS currency,
         CASE WHEN NOT is_obj THEN 'malformed' ELSE 'missing_fields' END AS reason
  FROM f WHERE NOT (is_obj AND epoch IS NOT NULL AND has_rates AND n_rates > 0)
  UNION ALL
  SELECT g.seq, g.received_at, e.currency, 'bad_rate' AS reason
  FROM entries e JOIN good_payloads g USING (seq) WHERE e.rate IS NULL
)
"""

REJECTED_PAYLOADS = _REFUSALS + "SELECT seq, currency, reason FROM refused"

REJECTION_SUMMARY = _REFUSALS + """,
totals AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total_payloads
  FROM quote_payloads GROUP BY 1
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS refused,
       count(DISTINCT seq) AS payloads, any_value(t.total_payloads) AS total_payloads
FROM refused JOIN totals t ON t.day = CAST(received_at AT TIME ZONE 'UTC' AS DATE)
GROUP BY 1, 2
"""

DUPLICATE_PAYLOADS = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies,
       arg_min(received_at, seq) AS first_received_at
FROM quote_payloads GROUP BY payload HAVING count(*) >= 2
"""

# Second-provider snapshot entries.
FEED_ENTRIES_CTE = """
cp AS (
  SELECT seq, fetched_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.conversion_rates') = 'OBJECT'
              THEN json_extract(payload, '$.conversion_rates') END AS rates
  FROM comparison_payloads
),
ce AS (
  SELECT cp.seq, cp.fetched_at, j.key AS currency, j.value AS v
  FROM cp, json_each(coalesce(cp.rates, '{}')) j
),
ctyped AS (
  SELECT seq, fetched_at, currency,
    CASE
      WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v AS DOUBLE)
      WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '""" + _NUMBER + """')
        THEN TRY_CAST(v ->> '$' AS DOUBLE)
    END AS r
  FROM ce
),
feed AS (SELECT seq, fetched_at, currency, CASE WHEN NOT isinf(r) THEN r END AS rate FROM ctyped),
snap AS (
  SELECT * FROM feed WHERE seq = (SELECT arg_max(seq, (fetched_at, seq)) FROM feed)
)
"""

DECODE_COMPARISON_PAYLOADS = "WITH " + FEED_ENTRIES_CTE + " SELECT seq, fetched_at, currency, rate FROM feed"
