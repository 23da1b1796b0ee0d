"""Column expressions shared by the operators (all built-in Spark functions)."""

from wxverify.functions.numbers import nan_to_null, parse_number, round_half_away
from wxverify.functions.timeparts import (
    BUCKETS,
    bucket_label,
    iso_date,
    lead_hours,
    local_to_utc,
    parse_minute_time,
)
from wxverify.functions.units import wind_to_mph

__all__ = [
    "BUCKETS",
    "bucket_label",
    "iso_date",
    "lead_hours",
    "local_to_utc",
    "nan_to_null",
    "parse_minute_time",
    "parse_number",
    "round_half_away",
    "wind_to_mph",
]
