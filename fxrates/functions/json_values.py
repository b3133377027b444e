"""Typing of JSON values that providers send as numbers or as quoted numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number grammar (RFC 8259): optional minus, integer part without leading
# zeros, optional fraction, optional exponent.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def json_number(text: Column) -> Column:
    """A map value decoded as text, typed as a finite double, else NULL.

    Values come from ``from_json`` with a ``map<string,string>`` schema, so a
    JSON number arrives as its text and a JSON string as its content. Both are
    accepted when the whole text is a finite number in JSON number syntax;
    null, "N/A", booleans, objects and arrays give NULL.
    """
    value = F.when(text.rlike(JSON_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(
        value.isNotNull() & (F.abs(value) < F.lit(float("inf"))), value
    ).cast("double")
