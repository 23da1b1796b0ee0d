"""Truth jobs: the zone list, parsed readings, nearest readings and dense hourly truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.operators import truth as truth_ops
from wxverify.plans import defaults, inputs
from wxverify.session import use_utc
from wxverify.sources import observations
from wxverify.sources.sinks import replace_partitions
from wxverify.sources.tables import read_table
from wxverify.sources.zones import ZONE_COLUMNS


def zones_load(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned zone list in table order (malformed and conflicting rows set aside)."""
    return inputs.zone_list(spark, root).orderBy("row_order").select(*ZONE_COLUMNS)


def zones_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined zone rows with the reason each was set aside."""
    return inputs.zone_rejects(spark, root)


def observations_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed station readings; rows with unreadable times are left out (see ``observations_quarantine``)."""
    use_utc(spark)
    return observations.parse_observations(read_table(spark, root, "station_obs"))[0]


def observations_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Station rows whose time cannot be read, set aside with a reason."""
    use_utc(spark)
    return observations.parse_observations(read_table(spark, root, "station_obs"))[1]


def nearest_observation(spark: SparkSession, root: str) -> DataFrame:
    """Nearest reading to every station-hour within 30 minutes, looking across midnight."""
    return truth_ops.nearest_observation(inputs.readings(spark, root), day_bounded=False)


def hourly_truth(
    spark: SparkSession, root: str, start: str = defaults.PERIOD_START, end: str = defaults.PERIOD_END
) -> DataFrame:
    """24 rows per zone and UTC day of the period, with the nearest same-day reading."""
    return inputs.hourly_truth(spark, root, start, end)


def write_hourly_truth(
    spark: SparkSession,
    root: str,
    truth_path: str,
    start: str = defaults.PERIOD_START,
    end: str = defaults.PERIOD_END,
) -> None:
    """Write truth as one partition per UTC date, replacing only those dates.

    A date is written even when some zones had no readings (their rows are NULL).
    """
    t = hourly_truth(spark, root, start, end).withColumn("valid_date", F.to_date("valid_ts_utc"))
    replace_partitions(t, truth_path, "valid_date", ("zone", "valid_ts_utc"))
