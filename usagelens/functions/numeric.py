"""Numeric helpers that behave the same on every engine and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value goes through ``DECIMAL(38, 18)`` so that the rounding applies
    to the decimal the double prints as, which keeps it stable across
    engines; the result is a double again.
    """
    return F.round(c.cast("decimal(38,18)"), places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def try_cast(c: Column, data_type: str) -> Column:
    """Cast that gives null instead of raising when the value does not convert."""
    return c.try_cast(data_type)
