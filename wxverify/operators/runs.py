"""The forecast history as runs: stretches of snapshots that repeat the same forecast of a target hour.

Most issues only repeat what the one before said.  One row then stands for all of them, and giving each run back to
the snapshots of its location restores the history exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.schemas import FORECAST_HOURLY
from wxverify.sources.history import HISTORY_COLUMNS, hour_bits, usual_hour
from wxverify.functions.timeparts import lead_hours

VALUES = tuple(c for c in HISTORY_COLUMNS if c not in ("location_name", "snapshot_ts_utc", "valid_ts_utc", "hour_offset"))


def numbered_snapshots(history: DataFrame) -> DataFrame:
    """``number`` of each snapshot among all of its location, in order of time.

    Snapshots are counted within a day and days within a location, so no task holds all snapshots of a busy one.
    """
    snapshots = history.select("location_name", "snapshot_ts_utc").distinct().withColumn("day", F.to_date("snapshot_ts_utc"))
    days = snapshots.groupBy("location_name", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("location_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("location_name", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("location_name", "day").orderBy("snapshot_ts_utc"))
    placed = snapshots.withColumn("in_day", in_day).join(before, ["location_name", "day"])
    return placed.select("location_name", "snapshot_ts_utc", (F.col("before") + F.col("in_day")).alias("number"))


def _missing_hours(history: DataFrame) -> DataFrame:
    """Target hours that a snapshot may lack although the location's snapshot before it has them.

    ``snapshot_ts_utc`` is the later snapshot.  Usual hours are compared as bits, one row a snapshot.  Any other time is
    listed whether the later snapshot has it or not.
    """
    numbers = numbered_snapshots(history)
    following = numbers.select("location_name", (F.col("number") - 1).alias("number"), F.col("snapshot_ts_utc").alias("next_ts"))
    pairs = numbers.join(following, ["location_name", "number"]).select("location_name", "snapshot_ts_utc", "next_ts")
    words = hour_bits()
    hours = F.filter(F.sequence(F.lit(0), F.lit(64 * len(words) - 1)), lambda h: F.get(F.col("bits"), F.floor(h / 64).cast("int")).bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), h % 64)) != 0)
    start = F.expr("unix_micros(snapshot_ts_utc) div 3600000000")
    held = history.groupBy("location_name", "snapshot_ts_utc").agg(F.array(*words).alias("bits"))
    held = held.select("location_name", "snapshot_ts_utc", F.transform(hours, lambda h: (start + h) * 3600).alias("hours"))
    later = held.select("location_name", F.col("snapshot_ts_utc").alias("next_ts"), F.col("hours").alias("next_hours"))
    gone = held.join(pairs, ["location_name", "snapshot_ts_utc"]).join(later, ["location_name", "next_ts"]).select(
        "location_name", "next_ts", F.explode(F.array_except("hours", "next_hours")).alias("hour")
    ).select("location_name", "next_ts", F.timestamp_seconds("hour").alias("valid_ts_utc"))
    other = history.where(~usual_hour()).join(pairs, ["location_name", "snapshot_ts_utc"]).select("location_name", "next_ts", "valid_ts_utc")
    return gone.unionByName(other).withColumnRenamed("next_ts", "snapshot_ts_utc")


def history_runs(history: DataFrame) -> DataFrame:
    """One row per run of ``history``, which holds each location, snapshot and target hour once.

    A run ends where a value changes (NULL equals NULL) and where a snapshot of the location lacks the target hour.
    Rows are shuffled and sorted once, by target hour, with a row for each missing hour among them.
    """
    values = F.struct(*VALUES)
    told = history.select("location_name", "valid_ts_utc", "snapshot_ts_utc", F.lit(False).alias("missing"), values.alias("values"))
    lacking = _missing_hours(history).select(
        "location_name", "valid_ts_utc", "snapshot_ts_utc", F.lit(True).alias("missing"), F.lit(None).cast(told.schema["values"].dataType).alias("values")
    )
    hour = Window.partitionBy("location_name", "valid_ts_utc")
    # A snapshot that has the hour after all comes before its own row of a missing one, which then ends nothing.
    in_order = hour.orderBy("snapshot_ts_utc", "missing")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    issued = F.when(~F.col("missing"), F.col("snapshot_ts_utc"))
    rows = told.unionByName(lacking).select(
        "*",
        F.last("values", ignorenulls=True).over(before).alias("last_values"),
        F.max(issued).over(before).alias("last_issue"),
        F.max(F.when(F.col("missing"), F.col("snapshot_ts_utc"))).over(before).alias("last_missing"),
        F.count(issued).over(before).alias("n_before"),
        F.max(issued).over(hour).alias("newest"),
        F.count(issued).over(hour).alias("n"),
    )
    same = F.col("last_values").eqNullSafe(F.col("values")) & F.coalesce(F.col("last_missing") <= F.col("last_issue"), F.lit(True))
    begins = rows.where(~F.col("missing") & (F.col("last_issue").isNull() | ~same))
    # What lies before the next run's first row ends this one.
    return begins.select(
        "location_name",
        "valid_ts_utc",
        F.col("snapshot_ts_utc").alias("first_snapshot_ts_utc"),
        F.coalesce(F.lead("last_issue").over(in_order), F.col("newest")).alias("last_snapshot_ts_utc"),
        (F.coalesce(F.lead("n_before").over(in_order), F.col("n")) - F.col("n_before")).alias("n_issues"),
        "values",
    ).select("location_name", "valid_ts_utc", "first_snapshot_ts_utc", "last_snapshot_ts_utc", "n_issues", "values.*")


def expanded_runs(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The history behind ``runs``, given all ``snapshots`` (``location_name``, ``snapshot_ts_utc``, ``number``).

    The number of a run's first snapshot and its length name all others, so this is a join on equal keys.
    """
    first = snapshots.select("location_name", F.col("snapshot_ts_utc").alias("first_snapshot_ts_utc"), F.col("number").alias("first"))
    numbers = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n_issues") - 1)).alias("number")
    issues = runs.join(first, ["location_name", "first_snapshot_ts_utc"]).select("location_name", "valid_ts_utc", *VALUES, numbers)
    lead = F.bround(lead_hours(F.col("valid_ts_utc"), F.col("snapshot_ts_utc")), 0).cast("long")
    return issues.join(snapshots, ["location_name", "number"]).withColumn("hour_offset", lead).select(*FORECAST_HOURLY.fieldNames())
