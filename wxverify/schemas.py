"""Declared schemas of every stored table (no schema inference anywhere)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ZONES_RAW = _schema(
    ("zone", StringType()),
    ("c_region", StringType()),
    ("icao", StringType()),
    ("wban", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

ZONE_LIST = _schema(
    ("zone", StringType()),
    ("c_region", IntegerType()),
    ("icao", StringType()),
    ("wban", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

FORECAST_HOURLY = _schema(
    ("snapshot_ts_utc", TimestampType()),
    ("location_name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("valid_ts_local", TimestampNTZType()),
    ("utc_offset_min", IntegerType()),
    ("valid_ts_utc", TimestampType()),
    ("hour_offset", LongType()),
    ("temp_f", DoubleType()),
    ("precip_prob_pct", DoubleType()),
    ("cloud_cover_pct", DoubleType()),
    ("wind_speed_mph", DoubleType()),
    ("wind_dir_deg", DoubleType()),
)

MEASURES = ("temp_f", "precip_prob_pct", "cloud_cover_pct", "wind_speed_mph", "wind_dir_deg")

FORECAST_DOCS = _schema(
    ("location_name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("snapshot_ts_utc", TimestampType()),
    ("xml", StringType()),
)

STATION_OBS = _schema(
    ("station", StringType()),
    ("valid", StringType()),
    ("tmpf", StringType()),
)

VENDOR_CAPTURE = _schema(
    ("capture_file", StringType()),
    ("d_temp", StringType()),
    ("h_temp", StringType()),
    ("q_temp", StringType()),
    ("f_wknd_hldy", IntegerType()),
    ("d_lst_upd", StringType()),
    ("c_lst_upd_user_id", StringType()),
    ("c_region", LongType()),
    ("c_weather_source", IntegerType()),
)

SCORES = _schema(
    ("asos_date", StringType()),
    ("zone", StringType()),
    ("source", StringType()),
    ("bucket", StringType()),
    ("n", LongType()),
    ("mae", DoubleType()),
    ("bias", DoubleType()),
    ("rmse", DoubleType()),
    ("max_abs_error", DoubleType()),
)

SCORE_KEY = ("asos_date", "zone", "source", "bucket")

LANDED_FILES = _schema(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("content", BinaryType()),
)

DELIVERIES = _schema(
    ("id", LongType()),
    ("received_ts", TimestampNTZType()),
    ("subject", StringType()),
    ("sender", StringType()),
    (
        "attachments",
        ArrayType(
            StructType(
                [StructField("name", StringType(), True), StructField("content", BinaryType(), True)]
            )
        ),
    ),
)

HOURLY_TRUTH = _schema(
    ("valid_ts_utc", TimestampType()),
    ("zone", StringType()),
    ("c_region", IntegerType()),
    ("icao", StringType()),
    ("tmpf_observed", DoubleType()),
    ("obs_minute_offset", LongType()),
    ("n_obs_in_window", LongType()),
    ("source", StringType()),
)

UNIFIED_FORECASTS = _schema(
    ("snapshot_ts_utc", TimestampType()),
    ("valid_ts_utc", TimestampType()),
    ("zone", StringType()),
    ("forecast_tmpf", DoubleType()),
    ("source", StringType()),
)

SCORE_DETAIL = _schema(
    ("asos_date", StringType()),
    ("valid_ts_utc", TimestampType()),
    ("zone", StringType()),
    ("source", StringType()),
    ("snapshot_ts_utc", TimestampType()),
    ("leadtime_h", DoubleType()),
    ("bucket", StringType()),
    ("forecast_tmpf", DoubleType()),
    ("tmpf_observed", DoubleType()),
    ("error", DoubleType()),
    ("abs_error", DoubleType()),
)

BOOLEAN = BooleanType()

# The stored history as the jobs write it: partitioned by UTC snapshot date.
STORED_HISTORY = StructType(FORECAST_HOURLY.fields + [StructField("snapshot_date", DateType(), True)])

# Rejected forecast documents as the ingest writes them.
STORED_REJECTS = _schema(
    ("location_name", StringType()),
    ("snapshot_ts_utc", TimestampType()),
    ("reason", StringType()),
    ("snapshot_date", DateType()),
)

# Stored vendor forecasts of the vendor stream: line identity, partitioned by capture date.
STORED_VENDOR = StructType(
    [StructField("line_key", StringType(), True)]
    + UNIFIED_FORECASTS.fields
    + [StructField("capture_date", DateType(), True)]
)

TABLE_SCHEMAS = {
    "zones": ZONES_RAW,
    "forecast_hourly": FORECAST_HOURLY,
    "forecast_docs": FORECAST_DOCS,
    "station_obs": STATION_OBS,
    "vendor_capture": VENDOR_CAPTURE,
    "score_history": SCORES,
    "landed_files": LANDED_FILES,
    "deliveries": DELIVERIES,
}
