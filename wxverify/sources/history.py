"""The stored forecast history: one row per location, issue (snapshot) and target hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.functions.numbers import nan_to_null
from wxverify.schemas import FORECAST_HOURLY, MEASURES
from wxverify.sources.sinks import stage

HISTORY_KEY = ("location_name", "snapshot_ts_utc", "valid_ts_utc")
HISTORY_COLUMNS = tuple(f.name for f in FORECAST_HOURLY.fields)
SNAPSHOT_KEY = ("location_name", "snapshot_ts_utc")


def typed_history(df: DataFrame) -> DataFrame:
    """All thirteen columns matched by name and cast to the declared types; NaN measures read as NULL."""
    cols = []
    for f in FORECAST_HOURLY.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if f.name in MEASURES:
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _usual_hour(words: int) -> tuple[Column, Column]:
    """Whether ``valid_ts_utc`` is a whole hour within ``words * 64`` hours after the issue's own, and which one."""
    hour = F.expr("unix_micros(valid_ts_utc) div 3600000000 - unix_micros(snapshot_ts_utc) div 3600000000")
    whole = F.unix_micros("valid_ts_utc") % 3600000000 == 0
    return F.coalesce(whole & hour.between(0, words * 64 - 1), F.lit(False)), hour


def usual_hour(words: int = 4) -> Column:
    """Whether ``hour_bits`` hold the target hour of a row."""
    return _usual_hour(words)[0]


def hour_bits(words: int = 4) -> list[Column]:
    """Aggregates of a snapshot's rows: its usual target hours as bits of ``words`` numbers, from the issue's hour on."""
    usual, hour = _usual_hour(words)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (hour % 64).cast("int"))
    held = lambda w: F.bit_or(F.when(usual & hour.between(64 * w, 64 * w + 63), bit))
    return [F.coalesce(held(w), F.lit(0).cast("long")) for w in range(words)]


def distinct_hours(words: int = 4) -> Column:
    """Aggregate of a snapshot's rows: how many different ``valid_ts_utc`` they have, exactly.

    Whole hours within ``words * 64`` hours after the issue are bits of a few numbers, so a snapshot is one row before
    the shuffle.  Only other times are compared one by one.
    """
    return sum(map(F.bit_count, hour_bits(words)), F.count_distinct(F.when(~usual_hour(words), F.col("valid_ts_utc"))))


def without_repeats(history: DataFrame) -> DataFrame:
    """Each location, snapshot and target hour of ``history`` once.

    Few snapshots are stored more than once.  Those are found first, and only their rows are shuffled; all others pass
    as they are.  The list of repeated snapshots is stored, so Spark knows its size and copies it to all tasks only if
    it's small.
    """
    keys = history.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("n"), distinct_hours().alias("hours"))
    repeated = stage(keys.where(F.col("n") > F.col("hours")).select(*(F.col(c).alias(f"repeated_{c}") for c in SNAPSHOT_KEY)), "repeated-snapshots")
    same = [F.col(c).eqNullSafe(F.col(f"repeated_{c}")) for c in SNAPSHOT_KEY]
    once = history.join(repeated, same, "left_anti")
    return once.unionByName(history.join(repeated, same, "left_semi").dropDuplicates(list(HISTORY_KEY)))


def distinct_history(df: DataFrame) -> DataFrame:
    """Drop repeated appends: rows equal on (location, snapshot, target hour) are copies."""
    return without_repeats(typed_history(df))


def read_snapshot_files(spark, folder: str, pattern: str = "snapshot_*.parquet") -> DataFrame:
    """History stored as one Parquet file per snapshot anywhere below ``folder``.

    Only files named like ``pattern`` are read (truth and score files living
    in the same tree are not), columns are merged by name across files, and
    the result is typed like the history table.
    """
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("mergeSchema", "true")
        .parquet(folder)
    )
    return typed_history(df)
