"""Hand-computed cases of the domain rules, on small rows built here (odd rows included)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wxverify.functions.timeparts import bucket_label, hour_ending_local, local_to_utc, parse_us_date
from wxverify.operators import history as hist
from wxverify.operators import scoring, truth
from wxverify.schemas import FORECAST_HOURLY, SCORES, VENDOR_CAPTURE
from wxverify.sources import observations, vendor, zones
from wxverify.sources.sinks import merge_scores

T = dt.datetime


def readings(spark, rows):
    raw = spark.createDataFrame(rows, "station string, valid string, tmpf string")
    return observations.distinct_readings(observations.parse_observations(raw)[0])


def nearest(spark, rows, day_bounded=False):
    out = truth.nearest_observation(readings(spark, rows), day_bounded=day_bounded)
    return {r.hour_ts: (r.tmpf, r.obs_minute_offset, r.n_obs_in_window) for r in out.collect()}


def test_nearest_reading_skips_missing_values(spark):
    got = nearest(spark, [("ABC", "2026-03-01 11:53", "60"), ("ABC", "2026-03-01 12:02", "M"), ("ABC", "2026-03-01 12:20", "62")])
    assert got[T(2026, 3, 1, 12)] == (60.0, -7, 3)


def test_window_includes_both_ends(spark):
    got = nearest(spark, [("ABC", "2026-03-01 12:30", "55")])
    assert got[T(2026, 3, 1, 12)] == (55.0, 30, 1)
    assert got[T(2026, 3, 1, 13)] == (55.0, -30, 1)


def test_tie_goes_to_earlier_reading(spark):
    got = nearest(spark, [("ABC", "2026-03-01 11:55", "50"), ("ABC", "2026-03-01 12:05", "52")])
    assert got[T(2026, 3, 1, 12)] == (50.0, -5, 2)


def test_only_missing_readings(spark):
    got = nearest(spark, [("ABC", "2026-03-01 12:00", "M"), ("ABC", "2026-03-01 12:00", "M")])
    assert got[T(2026, 3, 1, 12)] == (None, None, 1)


def test_midnight_is_day_bounded_only_when_asked(spark):
    rows = [("ABC", "2026-02-28 23:53", "41")]
    assert T(2026, 3, 1, 0) not in nearest(spark, rows, day_bounded=True)
    assert nearest(spark, rows)[T(2026, 3, 1, 0)] == (41.0, -7, 1)


def test_unreadable_times_are_quarantined(spark):
    # Made-up feed rows with broken times.
    raw = spark.createDataFrame(
        [("ABC", "2026-03-04T19:53:00Z", "46.9"), ("ABC", "2026-02-30 10:00", "1"), (" ABC ", "2026-03-01 10:53", "T")],
        "station string, valid string, tmpf string",
    )
    good, bad = observations.parse_observations(raw)
    assert [(r.station, r.tmpf) for r in good.collect()] == [("ABC", None)]
    assert bad.count() == 2


def test_hourly_truth_is_dense(spark):
    stations = spark.createDataFrame([("ABC", "Z1", 1, "KABC"), ("XYZ", "Z2", 2, "KXYZ")], "station string, zone string, c_region int, icao string")
    t = truth.hourly_truth(readings(spark, [("ABC", "2026-03-01 12:10", "50")]), stations, "2026-03-01", "2026-03-02")
    assert t.count() == 2 * 2 * 24
    empty = t.filter("zone = 'Z2'").collect()
    assert all(r.tmpf_observed is None and r.n_obs_in_window == 0 for r in empty)


@pytest.mark.parametrize(
    "lead, label",
    [(-0.1, None), (0.0, "0-6h"), (6.0, "6-24h"), (167.9, "72-168h"), (168.0, None)],
)
def test_buckets(spark, lead, label):
    assert spark.range(1).select(bucket_label(F.lit(lead)).alias("b")).first().b == label


def test_metrics_of_two_errors(spark):
    d = spark.createDataFrame(
        [("2026-03-01", "Z", "noaa", "0-6h", 3.0), ("2026-03-01", "Z", "noaa", "0-6h", -4.0)],
        "asos_date string, zone string, source string, bucket string, error double",
    )
    r = scoring.score_by_bucket(d).first()
    assert (r.n, r.mae, r.bias, r.max_abs_error) == (2, 3.5, -0.5, 4.0)
    assert math.isclose(r.rmse, math.sqrt(12.5))


def local_utc(spark, day, hour):
    df = spark.createDataFrame([(day, hour)], "d string, h long")
    out = df.select(local_to_utc(hour_ending_local(parse_us_date(F.col("d")), F.col("h")), "America/New_York").alias("u"))
    return out.first().u


def test_hour_ending_24_moves_to_next_day(spark):
    assert local_utc(spark, "4/18/2026", 24) == T(2026, 4, 19, 4)


def test_spring_gap_moves_forward(spark):
    assert local_utc(spark, "3/8/2026", 2) == T(2026, 3, 8, 7)
    assert local_utc(spark, "3/8/2026", 3) == T(2026, 3, 8, 7)


def test_autumn_overlap_is_dropped(spark):
    assert local_utc(spark, "11/2/2025", 1) is None
    assert local_utc(spark, "11/2/2025", 2) == T(2025, 11, 2, 7)


def test_vendor_units_and_codes(spark):
    # Made-up export lines; the comments name the odd ones.
    zl = spark.createDataFrame([("Z1", 7, 0)], "zone string, c_region int, row_order int")
    lines = spark.createDataFrame(
        [
            ("2026-03-01.csv", "3/1/2026", "12", "30", 0, "", "", 7, 4),
            ("2026-03-01.csv", "3/1/2026", "13", "86", 0, "", "", 7, 1),
            ("2026-03-01.csv", "3/1/2026", "12", "30", 0, "", "", 7, 4),  # repeated line
            ("2026-03-01.csv", "3/1/2026", "24.5", "30", 0, "", "", 7, 4),  # fractional hour
            ("2026-03-01_pm.csv", "3/1/2026", "12", "30", 0, "", "", 7, 4),  # afternoon file
            ("2026-03-01.csv", "00/00/0000", "12", "30", 0, "", "", 7, 4),  # bad date
            ("2026-03-01.csv", "3/1/2026", "12", "30", 0, "", "", 99, 4),  # unmapped region
        ],
        VENDOR_CAPTURE,
    )
    rows = vendor.vendor_forecasts(lines, zl).collect()
    assert [(r.forecast_tmpf, r.valid_ts_utc, r.snapshot_ts_utc) for r in rows] == [(86.0, T(2026, 3, 1, 17), T(2026, 3, 1, 14))]


def test_later_zone_wins_a_shared_region(spark):
    # Made-up zone list: a byte-order mark, a repeated line, a non-numeric region, a blank row, a conflict.
    raw = spark.createDataFrame(
        [("﻿A", "2", "KA", "", 1.0, 1.0, 0), ("B", "2", "KB", " ", 1.0, 1.0, 1), ("A", "2", "KA", None, 1.0, 1.0, 2),
         ("C", "n/a", "KC", "1", 1.0, 1.0, 3), ("", "3", "", "", None, None, 4), ("D", "4", "KD", "1", 1.0, 1.0, 5),
         ("D", "4", "KD", "2", 1.0, 1.0, 6)],
        "zone string, c_region string, icao string, wban string, lat double, lon double, row_order int",
    )
    zl, rejects = zones.clean_zones(raw)
    assert sorted(r.zone for r in zl.collect()) == ["A", "B"]
    # A's repeated line comes after B's row, so A wins the shared region.
    assert [r.zone for r in zones.region_lookup(zl).collect()] == ["A"]
    assert {r.reason for r in rejects.collect()} == {
        "c_region is not a whole number", "blank zone", "zone has conflicting rows"}


def test_upsert_replaces_keys_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [("2026-03-01", "Z", "noaa", "A", 1, 1.0, 0.0, 1.0, 1.0), ("2026-03-01", "Z", "noaa", "B", 1, 1.0, 0.0, 1.0, 1.0),
         ("2026-03-01", "Z", "noaa", "B", 2, 2.0, 0.0, 2.0, 2.0)],
        SCORES,
    )
    new = spark.createDataFrame(
        [("2026-03-01", "Z", "noaa", "A", 5, 5.0, 0.0, 5.0, 5.0), ("2026-03-01", "Z", "noaa", "C", 3, 3.0, 0.0, 3.0, 3.0)], SCORES
    )
    once = merge_scores(stored, new)
    twice = merge_scores(once, new)
    def key(df):
        return sorted((r.bucket, r.n) for r in df.collect())

    assert key(once) == [("A", 5), ("B", 1), ("B", 2), ("C", 3)]
    assert key(twice) == key(once)
    assert key(merge_scores(stored, new.limit(0))) == key(stored)


def history_rows(spark, rows):
    full = [
        (snap, loc, 0.0, 0.0, None, 0, valid, off, temp, None, None, None, None) for snap, loc, valid, off, temp in rows
    ]
    return spark.createDataFrame(full, FORECAST_HOURLY)


def test_stability_example(spark):
    v = T(2026, 3, 2, 12)
    h = history_rows(spark, [(T(2026, 3, 1, 23), "Z", v, 13, 60.0), (T(2026, 3, 2, 5), "Z", v, 7, 64.0),
                             (T(2026, 3, 2, 11), "Z", v, 1, 62.0), (T(2026, 3, 2, 11), "Z", v, 1, 62.0)])
    r = hist.forecast_stability(h).first()
    assert (r.temp_spread, r.max_leadtime, r.n_snaps) == (4.0, 13, 3)
    assert math.isclose(r.temp_std, 2.0)
    assert hist.stability_by_leadtime(hist.forecast_stability(h)).first().leadtime_bucket == 12


def test_cadence_truncates_to_minutes(spark):
    v = T(2026, 3, 2, 12)
    h = history_rows(spark, [(T(2026, 3, 1, 0, 7, 50), "Z", v, 0, 1.0), (T(2026, 3, 1, 1, 7, 10), "Z", v, 0, 1.0),
                             (T(2026, 3, 1, 3, 7, 0), "Z", v, 0, 1.0), (T(2026, 3, 2, 0, 7, 0), "Y", v, 0, 1.0)])
    got = {r.location_name: (r.n_snapshots, r.n_gaps, r.median_gap_min, r.max_gap_min) for r in hist.snapshot_cadence(h).collect()}
    assert got == {"Z": (3, 2, 90.0, 120), "Y": (1, 0, None, None)}


def test_cadence_links_across_days(spark):
    v = T(2026, 3, 2, 12)
    h = history_rows(spark, [(T(2026, 3, 1, 23, 30), "Z", v, 0, 1.0), (T(2026, 3, 3, 0, 30), "Z", v, 0, 1.0)])
    r = hist.snapshot_cadence(h).first()
    assert (r.n_gaps, r.max_gap_min) == (1, 25 * 60)
