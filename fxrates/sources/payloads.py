"""Decoding of provider responses landed as text.

Each payload is parsed once with ``from_json`` against a fixed schema; rate
maps are read as ``map<string,string>`` so that a quoted number in one entry
does not void the whole map, and each value is then typed by
:func:`fxrates.functions.json_number`. A payload is only trusted when the
whole text parses as a JSON object, so a
truncated body never yields the fields parsed before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.functions import json_number, local_day

RATE_PAYLOAD_SCHEMA = "timestamp bigint, rates map<string,string>"
COMPARISON_PAYLOAD_SCHEMA = "conversion_rates map<string,string>"

MALFORMED = "malformed"
MISSING_FIELDS = "missing_fields"
BAD_RATE = "bad_rate"


#: First and last second, and first and last day since 1970, of the years 1 to 9999.
FIRST_EPOCH, LAST_EPOCH = -62135596800, 253402300799
FIRST_DAY, LAST_DAY = -719162, 2932896

_STRICT = {"allowSingleQuotes": "false"}


def _is_object(payload: Column) -> Column:
    """The whole text is one JSON object: nothing after it, no second one, no single quotes.

    As an array's only element the text must be one value. A text that closes the
    array itself passes that test, but not the second one, with a further element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2
    strict = F.from_json(payload, "map<string,string>", _STRICT).isNotNull()
    return F.coalesce(alone & closed & strict, F.lit(False))


def _last_of_each_key(rates: Column) -> Column:
    """Where an object repeats a key, its last entry counts."""
    entries = F.map_entries(rates)
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    repeats = F.size(F.array_distinct(F.map_keys(rates))) < F.size(rates)
    return F.when(repeats, F.map_from_entries(last)).otherwise(rates)


def parse_rate_payloads(payloads: DataFrame) -> DataFrame:
    """seq, received_at (when present), is_object, epoch, rates per payload."""
    extra = [c for c in ("received_at",) if c in payloads.columns]
    parsed = F.from_json("payload", RATE_PAYLOAD_SCHEMA)
    return payloads.select(
        "seq",
        *extra,
        _is_object(F.col("payload")).alias("is_object"),
        parsed.alias("p"),
    ).select(
        "seq",
        *extra,
        "is_object",
        F.when(F.col("is_object"), F.col("p.timestamp")).alias("epoch"),
        F.when(F.col("is_object"), _last_of_each_key(F.col("p.rates"))).alias("rates"),
    )


def decode_rate_payloads(payloads: DataFrame) -> DataFrame:
    """Raw quote rows: one per entry of each payload's ``rates`` object.

    Returns seq, currency (key as written), rate (NULL unless a finite JSON
    number or quoted number) and quote_epoch (NULL unless the payload's
    ``timestamp`` is a JSON integer).
    """
    parsed = parse_rate_payloads(payloads)
    return parsed.select(
        "seq", "epoch", F.explode(F.col("rates")).alias("currency", "raw")
    ).select(
        "seq",
        "currency",
        json_number(F.col("raw")).alias("rate"),
        F.col("epoch").alias("quote_epoch"),
    )


def classify_payloads(payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every payload entry with its typed tick and a refusal reason.

    Columns: seq, currency, rate, timestamp, date, reason (and received_at
    when the input has it). ``reason`` is NULL
    for a good tick. A payload refused as a whole gives one row with a NULL
    currency and reason ``malformed`` or ``missing_fields``; an entry of a
    good payload whose value is not a finite number gives ``bad_rate``. An
    instant outside the years 1 to 9999, in UTC or by its day in ``tz``, cannot
    be filed and counts as missing.
    """
    parsed = parse_rate_payloads(payloads)
    ts = F.timestamp_seconds(F.when(F.col("epoch").between(FIRST_EPOCH, LAST_EPOCH), F.col("epoch")))
    day = local_day(ts, tz)
    extra = [c for c in ("received_at",) if c in parsed.columns]
    payload_reason = (
        F.when(~F.col("is_object"), F.lit(MALFORMED))
        .when(
            day.isNull()
            | ~F.unix_date(day).between(FIRST_DAY, LAST_DAY)
            | F.col("rates").isNull()
            | (F.size(F.col("rates")) == 0),
            F.lit(MISSING_FIELDS),
        )
    )
    staged = parsed.select(
        "seq",
        *extra,
        "epoch",
        payload_reason.alias("payload_reason"),
        F.explode_outer(F.when(payload_reason.isNull(), F.col("rates"))).alias(
            "currency", "raw"
        ),
    )
    rate = json_number(F.col("raw"))
    return staged.select(
        "seq",
        *extra,
        "currency",
        rate.alias("rate"),
        F.when(F.col("payload_reason").isNull(), ts).alias("timestamp"),
        F.when(F.col("payload_reason").isNull(), day).alias("date"),
        F.coalesce(
            F.col("payload_reason"), F.when(rate.isNull(), F.lit(BAD_RATE))
        ).alias("reason"),
    )


def good_ticks(classified: DataFrame) -> DataFrame:
    """Good entries of :func:`classify_payloads` as ticks."""
    return classified.where(F.col("reason").isNull()).select(
        "currency", "rate", "timestamp", "date", "seq"
    )


def refusals(classified: DataFrame) -> DataFrame:
    """Refused payloads and entries of :func:`classify_payloads`."""
    return classified.where(F.col("reason").isNotNull()).select(
        "seq", "currency", "reason"
    )


def normalize_ticks(payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed ticks (currency, rate, timestamp, date, seq) of good entries."""
    return good_ticks(classify_payloads(payloads, tz))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantine rows (seq, currency, reason) for everything ingest refuses."""
    return refusals(classify_payloads(payloads))


def decode_comparison_payloads(payloads: DataFrame) -> DataFrame:
    """Second-provider snapshot entries: seq, fetched_at, currency, rate.

    Only bodies that parse as a JSON object with a ``conversion_rates`` object
    give rows; the 'USD' entry is kept.
    """
    parsed = F.from_json("payload", COMPARISON_PAYLOAD_SCHEMA)
    rates = F.when(_is_object(F.col("payload")), _last_of_each_key(parsed.getField("conversion_rates")))
    return payloads.select(
        "seq", "fetched_at", F.explode(rates).alias("currency", "raw")
    ).select(
        "seq", "fetched_at", "currency", json_number(F.col("raw")).alias("rate")
    )
