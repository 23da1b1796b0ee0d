"""Unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind speed factors to miles per hour.
KNOTS_TO_MPH = 1.15077945
METERS_PER_SECOND_TO_MPH = 2.23694


def wind_to_mph(value: Column, units: Column) -> Column:
    """Convert a wind speed to mph from its declared units.

    Lower-cased units containing 'knot' are knots; containing 'm/s' or 'meter'
    are metres per second (so 'kilometers' also matches, as the feed's own rule
    does); anything else, including no units, is already mph.
    """
    u = F.lower(F.coalesce(units, F.lit("")))
    return (
        F.when(u.contains("knot"), value * F.lit(KNOTS_TO_MPH))
        .when(u.contains("m/s") | u.contains("meter"), value * F.lit(METERS_PER_SECOND_TO_MPH))
        .otherwise(value)
    )


def celsius_to_fahrenheit(c: Column) -> Column:
    return c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)
