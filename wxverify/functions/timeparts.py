"""Time helpers: lead time, lead buckets, strict parsing and local-to-UTC rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lead-time buckets in hours: label, lower bound (inclusive), upper bound (exclusive).
BUCKETS = (
    ("0-6h", 0, 6),
    ("6-24h", 6, 24),
    ("24-48h", 24, 48),
    ("48-72h", 48, 72),
    ("72-168h", 72, 168),
)

MICROS_PER_HOUR = 3_600_000_000


def lead_hours(valid: Column, issued: Column) -> Column:
    """(valid - issued) in fractional hours, not rounded."""
    return (F.unix_micros(valid) - F.unix_micros(issued)) / F.lit(float(MICROS_PER_HOUR))


def bucket_label(lead: Column, buckets=BUCKETS) -> Column:
    """Bucket label of a fractional lead time; NULL outside every bucket."""
    expr = None
    for label, lo, hi in buckets:
        cond = (lead >= F.lit(lo)) & (lead < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def iso_date(ts: Column) -> Column:
    """ISO date text of a UTC timestamp (session zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd")


def parse_minute_time(text: Column) -> Column:
    """Strict 'yyyy-MM-dd HH:mm' UTC time; any other form or an impossible date is NULL."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")),
    )


def parse_us_date(text: Column) -> Column:
    """'M/d/yyyy' with one or two digits for month and day; else NULL (also for 00/00/0000)."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "M/d/yyyy"))


def hour_ending_local(day: Column, hour_ending: Column) -> Column:
    """Local wall time of an hour-ending label: day plus (hour mod 24) hours, plus a day for 24.

    Hours 0 and 25 stay on ``day``; only 24 moves to the next day.
    """
    return F.transform(
        F.array(hour_ending),
        lambda h: F.to_timestamp_ntz(day)
        + F.make_dt_interval(F.when(h == 24, 1).otherwise(0).cast("int"), F.pmod(h, F.lit(24)).cast("int")),
    )[0]


def local_to_utc(local_ntz: Column, tz: str) -> Column:
    """UTC instant of an hourly wall-clock time in ``tz``.

    A wall time that occurs twice (autumn) is ambiguous and gives NULL; a wall
    time skipped by the spring change moves forward to the first valid
    instant.  Ambiguity is detected by a two-hour jump to the next wall hour.
    The wall time is bound once in a lambda so the optimizer never copies its
    (possibly large) defining expression into several places.
    """

    def resolve(local: Column) -> Column:
        as_ts = local.cast("timestamp")
        u = F.to_utc_timestamp(as_ts, tz)
        u_next = F.to_utc_timestamp(as_ts + F.expr("INTERVAL 1 HOUR"), tz)
        ambiguous = (F.unix_micros(u_next) - F.unix_micros(u)) == F.lit(2 * MICROS_PER_HOUR)
        skipped = F.from_utc_timestamp(u, tz) != as_ts
        return F.when(ambiguous, F.lit(None).cast("timestamp")).when(
            skipped, F.date_trunc("hour", u)
        ).otherwise(u)

    return F.transform(F.array(local_ntz), resolve)[0]
