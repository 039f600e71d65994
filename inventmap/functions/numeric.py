"""Rounding and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy and pandas. Never returns negative zero.

    Spark's ``bround`` uses a double's decimal representation instead, and differs on values like 0.5015.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def rate(numerator: Column, denominator: Column, per: int, decimals: int) -> Column:
    """Return ``numerator / denominator * per``, rounded, or null if the denominator is null or zero."""
    return round_half_even(try_divide(numerator, denominator) * per, decimals)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
