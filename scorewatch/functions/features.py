"""Feature expressions for card transactions.

Missing values behave as in the original pandas job: a comparison with a
missing value is false, so every 0/1 flag is 0 when its input is null or NaN.
Spark would call ``NaN > 100`` true, so NaN is turned into null first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """The value, or null when it is NaN."""
    return F.when(~F.isnan(c), c)


def flag(cond: Column) -> Column:
    """1 when `cond` is true, 0 when it is false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def log_amount(amount: Column) -> Column:
    """ln(1 + amount); null for null, NaN or amounts at or below -1."""
    a = nan_to_null(amount)
    return F.when(a > -1, F.log1p(a))


def hour_angle(hour: Column) -> Column:
    return F.lit(2 * math.pi) * hour.cast("double") / F.lit(24.0)


def hour_sin(hour: Column) -> Column:
    """sin(2*pi*hour/24): the hour of day on the unit circle."""
    return F.sin(hour_angle(hour))


def hour_cos(hour: Column) -> Column:
    """cos(2*pi*hour/24)."""
    return F.cos(hour_angle(hour))


def night_flag(hour: Column) -> Column:
    """1 for hours before 06:00 or from 22:00."""
    return flag((hour < 6) | (hour >= 22))


def high_velocity_flag(count: Column, threshold: int = 3) -> Column:
    """1 when the card made at least `threshold` transactions in the last hour."""
    return flag(count >= threshold)


def far_from_home_flag(distance_km: Column, limit_km: float = 100.0) -> Column:
    """1 when the transaction happened more than `limit_km` from home."""
    return flag(nan_to_null(distance_km) > limit_km)


def new_card_flag(age_days: Column, limit_days: int = 30) -> Column:
    """1 when the card is younger than `limit_days`."""
    return flag(age_days < limit_days)


def one_hot(category: Column, value: str) -> Column:
    """1 when `category` equals `value` exactly (case, accents and spaces matter)."""
    return flag(category == F.lit(value))


def decode_one_hot(flags: list[tuple[str, Column]], default: str = "unknown") -> Column:
    """Name of the first set flag in `flags` order, else `default`."""
    expr = F.lit(default)
    for name, c in reversed(flags):
        expr = F.when(c == 1, F.lit(name)).otherwise(expr)
    return expr
