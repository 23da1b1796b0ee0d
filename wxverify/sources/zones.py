"""The zone dimension: a hand-kept list cleaned into one row per zone.

Cleaning removes blanks and a byte-order mark, turns a blank ``wban`` into
NULL and reads ``c_region`` as a whole number.  Malformed rows (blank zone,
non-numeric region, missing or non-finite coordinates) and zones that still
have two differing rows after cleaning are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.functions.numbers import parse_whole_number

ZONE_COLUMNS = ("zone", "c_region", "icao", "wban", "lat", "lon")
BOM = "﻿"


def _clean_text(c: Column) -> Column:
    # Strip surrounding blanks, a leading byte-order mark, then blanks again.
    return F.trim(F.regexp_replace(F.trim(c), "^" + BOM, ""))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def clean_zones(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(zone_list, rejects)``.

    ``zone_list`` has the cleaned columns plus ``row_order`` and ``last_row``
    (positions of the zone's first and last row in the table) when ``raw``
    carries an order; ``rejects`` has the cleaned columns and a ``reason``.
    """
    has_order = "row_order" in raw.columns
    order = F.col("row_order") if has_order else F.lit(None)
    c_region_text = _clean_text(F.col("c_region"))
    cleaned = raw.select(
        _clean_text(F.col("zone")).alias("zone"),
        parse_whole_number(c_region_text).try_cast("int").alias("c_region"),
        _clean_text(F.col("icao")).alias("icao"),
        F.nullif(_clean_text(F.col("wban")), F.lit("")).alias("wban"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        c_region_text.alias("c_region_text"),
        order.alias("row_order"),
    )
    reason = (
        F.when(F.coalesce(F.col("zone"), F.lit("")) == "", F.lit("blank zone"))
        .when(F.col("c_region").isNull(), F.lit("c_region is not a whole number"))
        .when(~_finite(F.col("lat")) | ~_finite(F.col("lon")), F.lit("missing or non-finite coordinates"))
    )
    tagged = cleaned.withColumn("reason", reason)
    malformed = tagged.filter(F.col("reason").isNotNull())
    good = tagged.filter(F.col("reason").isNull())

    # Identical rows after cleaning count once; a zone left with two differing rows is a conflict.
    # One shuffle: clustering by zone serves both the de-duplication and the per-zone count
    # (a dimension has no hot zone).
    distinct_rows = (
        good.repartition("zone")
        .groupBy(*ZONE_COLUMNS)
        .agg(F.min("row_order").alias("row_order"), F.max("row_order").alias("last_row"),
             F.min("c_region_text").alias("c_region_text"))
        .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("zone")))
    )
    zone_list = distinct_rows.filter("versions = 1").select(*ZONE_COLUMNS, "row_order", "last_row")
    conflicts = distinct_rows.filter("versions > 1").withColumn("reason", F.lit("zone has conflicting rows"))
    cols = [*ZONE_COLUMNS, "c_region_text", "reason"]
    rejects = malformed.select(*cols).unionByName(conflicts.select(*cols))
    if not has_order:
        zone_list = zone_list.drop("row_order", "last_row")
    return zone_list, rejects


def region_lookup(zone_list: DataFrame) -> DataFrame:
    """``c_region -> zone``: when several zones share a region, the zone on the later table row wins.

    A zone's position is its last row in the table, as when rows are read in
    order into a region map and each row overwrites earlier ones.
    """
    order = "last_row" if "last_row" in zone_list.columns else "row_order"
    return zone_list.groupBy("c_region").agg(F.max_by("zone", order).alias("zone"))


def station_lookup(zone_list: DataFrame) -> DataFrame:
    """Every zone with its station code: ``icao`` without its leading 'K', NULL for any other ``icao``."""
    station = F.when(F.col("icao").startswith("K"), F.substring("icao", 2, 1_000_000))
    return zone_list.select(station.alias("station"), "zone", "c_region", "icao")
