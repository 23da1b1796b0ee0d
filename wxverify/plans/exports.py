"""History compaction, ad-hoc SQL views and the per-zone dashboard export."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.operators import history as hist
from wxverify.operators import runs
from wxverify.operators import scores as score_ops
from wxverify.plans import inputs
from wxverify.schemas import SCORES
from wxverify.sources.history import distinct_history
from wxverify.sources.sinks import in_ranges, path_exists, stage
from wxverify.sources.tables import table_path

VERSIONS = "_versions"


def history_compact(spark: SparkSession, root: str) -> DataFrame:
    """The history without repeated appends, NaN measures as NULL; nothing else changed."""
    return distinct_history(inputs.history(spark, root))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def run_history_compact(spark: SparkSession, root: str, dest: str) -> str:
    """Write the compacted history as a new version under ``dest`` and publish it.

    The copy is partitioned by UTC snapshot date and sorted by location and
    times.  Only after it is completely written does a marker in
    ``dest/_versions`` name it current; readers of ``read_compacted`` switch
    then.  Older versions are left in place for the operator to retire.
    Returns the version folder.
    """
    version = f"{dest.rstrip('/')}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    out = history_compact(spark, root).withColumn("snapshot_date", F.to_date("snapshot_ts_utc"))
    (
        in_ranges(out, "snapshot_date", "location_name", "snapshot_ts_utc", "valid_ts_utc")
        .write.mode("errorifexists")
        .partitionBy("snapshot_date")
        .parquet(version)
    )
    fs, marker = _fs(spark, f"{dest.rstrip('/')}/{VERSIONS}/{version.rsplit('/', 1)[1]}")
    stream = fs.create(marker, False)
    stream.write(bytearray(version.encode("utf-8")))
    stream.close()
    return version


def read_compacted(spark: SparkSession, dest: str) -> DataFrame:
    """The current compacted history (the newest published version)."""
    fs, p = _fs(spark, f"{dest.rstrip('/')}/{VERSIONS}")
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    if not names:
        raise FileNotFoundError(f"no published version under {dest}")
    return spark.read.parquet(f"{dest.rstrip('/')}/{names[-1]}")


def history_runs(spark: SparkSession, root: str) -> DataFrame:
    """The history as stretches of snapshots that repeat the same forecast of a target hour."""
    return runs.history_runs(history_compact(spark, root))


def _size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def run_history_runs(spark: SparkSession, root: str, dest: str) -> dict[str, int]:
    """Write the runs and their snapshots under ``dest``, and tell the rows and bytes before and after."""
    history = history_compact(spark, root)
    in_ranges(runs.history_runs(history), "location_name", "valid_ts_utc").write.mode("errorifexists").parquet(f"{dest}/runs")
    runs.numbered_snapshots(history).write.mode("errorifexists").parquet(f"{dest}/snapshots")
    return {
        "rows_before": inputs.history(spark, root).count(),
        "rows_after": spark.read.parquet(f"{dest}/runs").count(),
        "bytes_before": _size(spark, table_path(root, "forecast_hourly")),
        "bytes_after": _size(spark, dest),
    }


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose history, snapshot list, latest forecast and scores as temporary views for ``spark.sql``."""
    h = inputs.history(spark, root)
    views = {
        "forecast_hourly": h,
        "snapshots": hist.snapshot_catalog(h),
        "latest_forecast": hist.latest_forecast(h),
    }
    if path_exists(spark, table_path(root, "score_history")):
        views["scores"] = inputs.score_history(spark, root)
    else:
        views["scores"] = spark.createDataFrame([], SCORES)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the views and list them with their row counts (a query over each view)."""
    names = register_views(spark, root)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _or_empty(name: str):
    return F.when(F.col(name).isNull(), F.array()).otherwise(F.col(name))


def zone_report_export(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's report of each location, as JSON records by section.

    * ``summary``: one record with metadata, headline, the newest snapshot's
      curve, stability per lead band, and pooled accuracy.
    * ``trajectory``: one record per snapshot, with its curve.
    * ``revision``: one record per target hour that several snapshots
      predicted, with how the prediction moved.

    ``item`` is the snapshot's or the target's time.  A location's history
    grows without limit, so it's spread over records and never nested in one.
    """
    # All sections come from one copy without repeats.
    h = stage(history_compact(spark, root), "reported-history")
    meta = hist.zone_summary(h)
    cc = hist.current_conditions(h)
    headline = cc.select("location_name", F.struct(*[c for c in cc.columns if c != "location_name"]).alias("headline"))
    latest = hist.latest_forecast(h).groupBy("location_name").agg(
        F.sort_array(F.collect_list(F.struct("valid_ts_utc", "temp_f", "precip_prob_pct", "cloud_cover_pct", "wind_mph", "wind_dir_deg"))).alias("latest_curve")
    )
    stability = hist.stability_by_leadtime(hist.forecast_stability(h, distinct=True)).groupBy("location_name").agg(
        F.sort_array(F.collect_list(F.struct("leadtime_bucket", "avg_temp_spread", "avg_precip_spread", "avg_wind_spread", "n"))).alias("stability")
    )
    pooled = score_ops.pooled_accuracy(inputs.score_history(spark, root))
    accuracy = pooled.groupBy(F.col("zone").alias("location_name")).agg(
        F.sort_array(F.collect_list(F.struct("source", "bucket", "total_obs", "days", "weighted_mae", "weighted_bias", "first_date", "last_date"))).alias("accuracy")
    )
    gaps = hist.snapshot_cadence(h).select("location_name", "median_gap_min")
    rec = (
        meta.join(gaps, "location_name", "left")
        .join(headline, "location_name", "left")
        .join(latest, "location_name", "left")
        .join(stability, "location_name", "left")
        .join(accuracy, "location_name", "left")
    )
    report = F.struct(
        F.struct("n_snapshots", "median_gap_min", F.date_format("first_snap", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("first_snap"),
                 F.date_format("last_snap", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("last_snap"), "lat", "lon").alias("meta"),
        F.col("headline"),
        *[_or_empty(c).alias(c) for c in ("latest_curve", "stability", "accuracy")],
    )
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}
    record = lambda df, section, item, body: df.select(
        "location_name", F.lit(section).alias("section"), item.cast("timestamp").alias("item"), F.to_json(body, opts).alias("report")
    )
    curves = hist.forecast_trajectories(h, distinct=True, ordered=False).groupBy("location_name", "snapshot_ts_utc").agg(
        F.sort_array(F.collect_list(F.struct("valid_ts_utc", "temp_f", "precip_prob_pct"))).alias("curve")
    )
    moved = hist.drift_vs_latest(h, distinct=True).groupBy("location_name", "valid_ts_utc").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min_by("temp_f", "snapshot_ts_utc").alias("first_temp_f"),
        F.max_by("temp_f", "snapshot_ts_utc").alias("last_temp_f"),
        F.min("temp_f").alias("lowest_temp_f"),
        F.max("temp_f").alias("highest_temp_f"),
    )
    told = [c for c in moved.columns if c not in ("location_name", "valid_ts_utc")]
    return (
        record(rec, "summary", F.lit(None), report)
        .unionByName(record(curves, "trajectory", F.col("snapshot_ts_utc"), F.struct("curve")))
        .unionByName(record(moved, "revision", F.col("valid_ts_utc"), F.struct(*told)))
    )


def run_zone_report_export(spark: SparkSession, root: str, dest: str) -> None:
    """Write the records as JSON lines, each location's close together."""
    in_ranges(zone_report_export(spark, root), "location_name", "section", "item").write.mode("overwrite").json(dest)
