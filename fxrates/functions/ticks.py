"""Predicates over tick columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(x: Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def usable_rate(x: Column) -> Column:
    """A rate a fit or a bar may use: finite, zero kept."""
    return is_finite(x)


def is_iso_code(code: Column) -> Column:
    """Exactly three upper-case ASCII letters."""
    return code.rlike(r"^[A-Z]{3}\z")
