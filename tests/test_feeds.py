"""Choosing between the feeds: deliveries read back, the laws of the comparisons, and recovered files in the score table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import comparing
from wxverify.operators import feeds, scoring
from wxverify.plans import feeds as plans
from wxverify.plans import inputs, recovery
from wxverify.schemas import SCORES
from wxverify.sources import vendor
from wxverify.sources.sinks import merge_scores


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_delivered_files_read_like_the_vendors_own(spark, data_dir, scratch):
    root, folder = f"{data_dir}/sf0.001", f"{scratch}/delivery"
    zl = inputs.zone_list(spark, root)
    names = plans.run_replacement_feed(spark, root, folder)
    assert names and all(name.endswith(".csv") for name in names)
    with open(f"{folder}/{names[0]}") as file:
        assert file.readline().strip() == "D_TEMP,H_TEMP,Q_TEMP,F_WKND_HLDY,D_LST_UPD,C_LST_UPD_USER_ID,C_REGION,C_WEATHER_SOURCE"
    back = vendor.vendor_forecasts(vendor.read_export_files(spark, folder), zl).select("zone", F.to_date("snapshot_ts_utc"), "valid_ts_utc", "forecast_tmpf")
    public = inputs.unified_forecasts(spark, root, zl).where("source = 'noaa'").join(feeds.region_lookup(zl).select("zone"), "zone")
    own = feeds.outlook_on(public, names[0][:10], names[-1][:10])
    own = own.where(F.datediff("valid_ts_utc", "issue_date").between(0, 1)).select("zone", "issue_date", "valid_ts_utc", "forecast_tmpf")
    assert own.count() and comparing.same_rows(rows(back), rows(own))
    with pytest.raises(FileExistsError):
        plans.run_replacement_feed(spark, root, folder)


def test_newest_snapshot_by_two_in_the_afternoon(spark):
    at = lambda day, *time: dt.datetime(2026, 3, day, *time)
    issued = [at(1, 3), at(1, 14), at(1, 14, 0, 1), at(4, 13), at(4, 15)]
    table = spark.createDataFrame([("A", s, at(9), float(i)) for i, s in enumerate(issued)] * 2, "zone string, snapshot_ts_utc timestamp, valid_ts_utc timestamp, forecast_tmpf double")
    got = sorted((r.issue_date.day, r.forecast_tmpf) for r in feeds.outlook_on(table, "2026-02-28", "2026-03-05").collect())
    assert got == [(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0), (5, 4.0)]
    assert feeds.outlook_on(table.limit(0), "2026-03-01", "2026-03-05").count() == 0


def test_band_of_past_errors(spark):
    spread = [("A", "0-6h", float(e)) for e in range(1, 71)]
    always_warm = [("B", "0-6h", 3.0)] * 30 + [("C", "0-6h", 3.0)] * 29 + [("C", "0-6h", None)]
    band = feeds.error_band(spark.createDataFrame(spread + always_warm, "zone string, bucket string, error double"))
    assert {tuple(r) for r in band.collect()} == {("A", "0-6h", 70, 7.0, 63.0), ("B", "0-6h", 30, 3.0, 3.0), ("C", "0-6h", 29, 3.0, 3.0)}
    now = dt.datetime(2026, 3, 1)
    outlook = spark.createDataFrame([(z, now, now, "0-6h", 50.0) for z in "ABCD"], "zone string, valid_ts_utc timestamp, snapshot_ts_utc timestamp, bucket string, forecast_tmpf double")
    got = {r.zone: (r.n_errors, r.low, r.high) for r in feeds.outlook_band(outlook, band).collect()}
    assert got == {"A": (70, -13.0, 43.0), "B": (30, 47.0, 47.0), "C": (29, None, None), "D": (0, None, None)}


def test_swapped_file_names_swap_the_errors(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    zl, lines = inputs.zone_list(spark, root), spark.read.parquet(f"{root}/vendor_capture.parquet")
    truth = inputs.hourly_truth(spark, root, zl=zl)
    name = F.col("capture_file")
    other = F.when(name.endswith("_pm.csv"), F.replace(name, F.lit("_pm"), F.lit(""))).otherwise(F.replace(name, F.lit(".csv"), F.lit("_pm.csv")))
    told = rows(feeds.refresh_skill(lines, zl, truth))
    swapped = rows(feeds.refresh_skill(lines.withColumn("capture_file", other), zl, truth))
    assert told and comparing.same_rows(swapped, [(z, n, pm, am, -gain) for z, n, am, pm, gain in told])


def test_a_raised_station_moves_only_its_own_zone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    zl, truth = inputs.zone_list(spark, root), inputs.hourly_truth(spark, root)
    actuals = vendor.vendor_actuals(spark.read.parquet(f"{root}/vendor_capture.parquet"), zl)
    forecasts = inputs.unified_forecasts(spark, root, zl)
    before = {r.zone: r for r in feeds.station_bias(forecasts, actuals, zl, truth).collect()}
    zone = next(z for z, r in before.items() if r.n_actuals and r.n_noaa and r.n_vendor)
    raised = truth.withColumn("tmpf_observed", F.col("tmpf_observed") + F.when(F.col("zone") == zone, 50).otherwise(0))
    after = {r.zone: r for r in feeds.station_bias(forecasts, actuals, zl, raised).collect()}
    for mean in ("actuals_diff", "noaa_bias", "vendor_bias"):
        assert after[zone][mean] == pytest.approx(before[zone][mean] - 50)
    assert after[zone].shared_bias == max(after[zone][m] for m in ("actuals_diff", "noaa_bias", "vendor_bias"))
    rest = lambda told: [tuple(r) for z, r in told.items() if z != zone]
    assert comparing.same_rows(rest(after), rest(before))


def test_recovered_files_are_scored_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    unscored = recovery.run_archive_backfill(spark, root, scratch)
    read = lambda: rows(spark.read.schema(SCORES).parquet(f"{scratch}/daily_by_bucket").select(*SCORES.fieldNames()))
    first = read()
    forecasts = recovery.vendor_day_recovery(spark, root).withColumn("source", F.lit("vendor"))
    pairs = scoring.score_detail(forecasts.drop("origin"), inputs.hourly_truth(spark, root))
    want = merge_scores(inputs.score_history(spark, root), scoring.score_by_bucket(pairs))
    assert pairs.count() and comparing.same_rows(first, rows(want))
    issued = {r[0] for r in pairs.where("bucket IS NOT NULL").select(F.date_format("snapshot_ts_utc", "yyyy-MM-dd")).distinct().collect()}
    assert issued.isdisjoint(unscored)
    assert recovery.run_archive_backfill(spark, root, scratch) == unscored
    assert comparing.same_rows(read(), first)
