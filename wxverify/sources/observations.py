"""Raw station readings (CSV text fields) parsed into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.numbers import parse_number
from wxverify.functions.timeparts import parse_minute_time


def parse_observations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(readings, quarantine)``.

    ``readings``: ``station`` trimmed, ``ts`` the strict 'yyyy-MM-dd HH:mm' UTC
    time, ``tmpf`` a number or NULL ('M', 'T', blank).  Repeated rows stay.
    ``quarantine``: the raw rows whose time cannot be read, with a reason.
    """
    parsed = raw.select(
        F.trim("station").alias("station"),
        parse_minute_time(F.col("valid")).alias("ts"),
        parse_number(F.col("tmpf")).alias("tmpf"),
        F.col("valid"),
        F.col("tmpf").alias("tmpf_text"),
    )
    readings = parsed.filter(F.col("ts").isNotNull()).select("station", "ts", "tmpf")
    quarantine = parsed.filter(F.col("ts").isNull()).select(
        "station", "valid", F.col("tmpf_text").alias("tmpf"), F.lit("unreadable time").alias("reason")
    )
    return readings, quarantine


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Identical parsed readings count once."""
    return readings.dropDuplicates(["station", "ts", "tmpf"])
