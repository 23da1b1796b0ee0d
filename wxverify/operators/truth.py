"""Observed truth: the reading nearest each top of the hour, and dense hourly truth per zone.

The nearest-reading search is a two-sided as-of join with a ±30 minute
tolerance by default.  Instead of a range join, every reading is expanded to the
hours whose window contains it (at most two by default), and each (station, hour) group is
reduced with ``min_by``.  Groups are bounded by the readings of one station
in one hour, so no key can grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRUTH_SOURCE = "iowa_mesonet_asos"
WINDOW_MIN = 30


def _candidates(readings: DataFrame, window_min: int, day_bounded: bool) -> DataFrame:
    """Each reading paired with the top-of-hour instants within ``window_min`` minutes of it."""
    window = F.make_dt_interval(mins=F.lit(window_min))
    first, last = F.date_trunc("hour", F.col("ts") - window), F.date_trunc("hour", F.col("ts") + window)
    hours = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_ts")
    expanded = readings.select("station", "ts", "tmpf", hours)
    offset_sec = (F.unix_seconds(F.col("ts")) - F.unix_seconds(F.col("hour_ts")))
    cand = expanded.withColumn("offset_sec", offset_sec).filter(
        F.abs(F.col("offset_sec")) <= window_min * 60
    )
    if day_bounded:
        cand = cand.filter(F.to_date("ts") == F.to_date("hour_ts"))
    return cand


def nearest_observation(
    readings: DataFrame, window_min: int = WINDOW_MIN, day_bounded: bool = False
) -> DataFrame:
    """Per station and hour with at least one reading in the window: the nearest non-NULL reading.

    Ties go to the earlier reading, then the lower value.  ``n_obs_in_window``
    counts all candidates, NULL-valued ones too.  ``day_bounded`` restricts
    candidates to the hour's own UTC date (a 23:53 reading then does not serve
    00:00 of the next day).  ``readings`` should already be de-duplicated.
    """
    cand = _candidates(readings, window_min, day_bounded)
    rank = F.when(
        F.col("tmpf").isNotNull(), F.struct(F.abs("offset_sec").alias("d"), F.col("ts"), F.col("tmpf"))
    )
    best = F.min_by(F.struct("tmpf", "offset_sec"), rank)
    out = cand.groupBy("station", "hour_ts").agg(
        best.alias("best"), F.count(F.lit(1)).alias("n_obs_in_window")
    )
    return out.select(
        "station",
        "hour_ts",
        F.col("best.tmpf").alias("tmpf"),
        # Whole minutes; readings are on whole minutes, so this is exact.
        F.floor(F.col("best.offset_sec") / 60).cast("long").alias("obs_minute_offset"),
        "n_obs_in_window",
    )


def window_study(readings: DataFrame, stations: DataFrame, forecasts: DataFrame, start: str, end: str, tolerances: tuple[int, ...]) -> DataFrame:
    """Hours filled, distance of the reading and forecast error per zone for each tolerance in minutes.

    The nearest reading within a small tolerance is the one within a large tolerance, if it's near enough.  So each
    hour's reading is looked for once.  Hours see readings of any date.
    """
    nearest = nearest_observation(readings.where(F.col("tmpf").isNotNull()), max(tolerances)).withColumnRenamed("hour_ts", "valid_ts_utc")
    hours = hour_grid(stations.select("station", "zone"), start, end).join(nearest, ["station", "valid_ts_utc"])
    hours = hours.select("zone", "valid_ts_utc", F.col("tmpf").alias("observed"), F.abs("obs_minute_offset").alias("distance"))
    errors = forecasts.join(hours, ["zone", "valid_ts_utc"]).select("zone", "source", "distance", F.abs(F.col("forecast_tmpf") - F.col("observed")).alias("off"))
    within = lambda value: [F.struct(F.lit(t).alias("tolerance_min"), *value(F.col("distance") <= t)) for t in tolerances]
    stacked = lambda df, value: df.groupBy("zone").agg(F.array(*within(value)).alias("t")).select("zone", F.inline("t"))
    filled = stacked(hours, lambda near: [F.count(F.when(near, 1)).alias("hours_filled"), F.avg(F.when(near, F.col("distance"))).alias("mean_distance_min")])
    by_source = lambda near, source: F.avg(F.when(near & (F.col("source") == source), F.col("off"))).alias(f"mae_{source}")
    scored = stacked(errors, lambda near: [by_source(near, "noaa"), by_source(near, "vendor")])
    asked = stations.select("zone", F.explode(F.array(*map(F.lit, tolerances))).alias("tolerance_min"))
    out = asked.join(filled, ["zone", "tolerance_min"], "left").join(scored, ["zone", "tolerance_min"], "left")
    return out.withColumn("hours_filled", F.coalesce("hours_filled", F.lit(0)))


def hour_grid(stations: DataFrame, start: str, end: str) -> DataFrame:
    """Every top-of-hour of UTC dates ``start`` through ``end`` (inclusive) for each zone row."""
    hours = F.sequence(
        F.to_timestamp(F.lit(start)),
        F.to_timestamp(F.lit(end)) + F.expr("INTERVAL 23 HOURS"),
        F.expr("INTERVAL 1 HOUR"),
    )
    return stations.withColumn("valid_ts_utc", F.explode(hours))


def hourly_truth(
    readings: DataFrame,
    stations: DataFrame,
    start: str,
    end: str,
    window_min: int = WINDOW_MIN,
) -> DataFrame:
    """Dense hourly truth: 24 rows per zone and UTC day from ``start`` to ``end``.

    ``stations`` has ``station, zone, c_region, icao`` (see
    ``sources.zones.station_lookup``).  Candidates are day-bounded, so hour 00
    never sees the previous evening's readings.  Hours with no reading get
    NULL values and a count of 0.
    """
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end)) + F.expr("INTERVAL 1 DAY")
    # Only readings that can serve an hour of the range are reduced.
    in_range = readings.filter(
        (F.col("ts") >= lo - F.expr(f"INTERVAL {window_min} MINUTES"))
        & (F.col("ts") <= hi + F.expr(f"INTERVAL {window_min} MINUTES"))
    ).join(stations.select("station").distinct(), "station", "left_semi")
    nearest = nearest_observation(in_range, window_min, day_bounded=True).withColumnRenamed(
        "hour_ts", "valid_ts_utc"
    )
    grid = hour_grid(stations, start, end)
    joined = grid.join(nearest, ["station", "valid_ts_utc"], "left")
    return joined.select(
        "valid_ts_utc",
        "zone",
        F.col("c_region").cast("int").alias("c_region"),
        "icao",
        F.col("tmpf").alias("tmpf_observed"),
        "obs_minute_offset",
        F.coalesce(F.col("n_obs_in_window"), F.lit(0)).cast("long").alias("n_obs_in_window"),
        F.lit(TRUTH_SOURCE).alias("source"),
    )
