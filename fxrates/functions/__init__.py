"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fxrates.functions.json_values import json_number, JSON_NUMBER_PATTERN
from fxrates.functions.time import local_day, utc_day, utc_hour, days_around, days_between, on_days
from fxrates.functions.ticks import is_finite, usable_rate, is_iso_code

__all__ = [
    "json_number",
    "JSON_NUMBER_PATTERN",
    "local_day",
    "utc_day",
    "utc_hour",
    "days_around",
    "days_between",
    "on_days",
    "is_finite",
    "usable_rate",
    "is_iso_code",
]
