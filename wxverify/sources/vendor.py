"""The vendor's daily export lines, normalised to UTC rows per zone.

Each morning file ``yyyy-MM-dd.csv`` (the capture date C) holds, per region,
local date and hour-ending, values of several series: code 1 observed actuals
in °F, code 4 forecasts in °C, code 2 another series.  Afternoon files
(``_pm``) are not scored.  The issue time of a capture is C at 14:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.numbers import parse_number, parse_whole_number
from wxverify.functions.timeparts import hour_ending_local, local_to_utc, parse_us_date
from wxverify.functions.units import celsius_to_fahrenheit
from wxverify.sources.zones import region_lookup

VENDOR_TZ = "America/New_York"
ISSUE_HOUR_UTC = 14
FORECAST_CODE = 4
ACTUALS_CODE = 1
MORNING_FILE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
EXPORT_FILE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(_pm)?\.csv$"
#: Columns that a whole export file must have.
FILE_COLUMNS = ("d_temp", "h_temp", "q_temp", "c_region", "c_weather_source")
LINE_COLUMNS = (
    "capture_file",
    "d_temp",
    "h_temp",
    "q_temp",
    "f_wknd_hldy",
    "d_lst_upd",
    "c_lst_upd_user_id",
    "c_region",
    "c_weather_source",
)


def capture_date(capture_file) -> F.Column:
    """Capture date of a morning file name; NULL for any other name."""
    return F.when(
        capture_file.rlike(MORNING_FILE),
        F.try_to_date(F.regexp_extract(capture_file, MORNING_FILE, 1), "yyyy-MM-dd"),
    )


def line_key(cols=LINE_COLUMNS) -> F.Column:
    """SHA-256 identity of an export line (all its fields, NULLs distinguished from blanks)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def placed_lines(
    lines: DataFrame, zone_list: DataFrame, tz: str = VENDOR_TZ, carry: tuple[str, ...] = (), identity: tuple[str, ...] = LINE_COLUMNS
) -> DataFrame:
    """Lines of any file and series as ``carry``, ``valid_ts_utc``, ``zone`` and ``value``, still in the file's unit.

    Lines equal in ``identity`` count once; unmapped regions and lines whose date, hour or value cannot be read are
    dropped; the wall time follows the hour-ending rule and New York clock changes.
    """
    picked = lines.dropDuplicates(list(identity))
    regions = region_lookup(zone_list)
    parsed = picked.join(regions, picked["c_region"] == regions["c_region"], "inner").select(
        *carry,
        "zone",
        parse_us_date(F.col("d_temp")).alias("local_day"),
        parse_whole_number(F.col("h_temp")).alias("hour_ending"),
        parse_number(F.col("q_temp")).alias("value"),
    )
    parsed = parsed.filter(
        F.col("local_day").isNotNull() & F.col("hour_ending").isNotNull() & F.col("value").isNotNull()
    )
    # Staged columns keep each generated expression small (one parse per row).
    local = parsed.withColumn("valid_ts_local", hour_ending_local(F.col("local_day"), F.col("hour_ending")))
    out = local.select(*carry, local_to_utc(F.col("valid_ts_local"), tz).alias("valid_ts_utc"), "zone", "value")
    return out.filter(F.col("valid_ts_utc").isNotNull())


def vendor_rows(
    lines: DataFrame,
    zone_list: DataFrame,
    weather_source: int,
    tz: str = VENDOR_TZ,
    carry: tuple[str, ...] = (),
    identity: tuple[str, ...] = LINE_COLUMNS,
) -> DataFrame:
    """One series of the morning files as (capture_date, snapshot, valid, zone, value); see ``placed_lines``."""
    picked = (
        lines.filter(F.col("c_weather_source") == weather_source)
        .withColumn("capture_date", capture_date(F.col("capture_file")))
        .filter(F.col("capture_date").isNotNull())
    )
    issued = F.col("capture_date").cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(ISSUE_HOUR_UTC))
    placed = placed_lines(picked, zone_list, tz, (*carry, "capture_date"), identity)
    return placed.select(*carry, "capture_date", issued.alias("snapshot_ts_utc"), "valid_ts_utc", "zone", "value")


def vendor_forecasts(
    lines: DataFrame,
    zone_list: DataFrame,
    tz: str = VENDOR_TZ,
    carry: tuple[str, ...] = (),
    identity: tuple[str, ...] = LINE_COLUMNS,
) -> DataFrame:
    """Vendor forecast rows in °F for UTC days C and C+1 of each capture C."""
    rows = vendor_rows(lines, zone_list, FORECAST_CODE, tz, carry, identity)
    days = F.datediff(F.to_date("valid_ts_utc"), F.col("capture_date"))
    return rows.filter(days.between(0, 1)).select(
        *carry,
        "snapshot_ts_utc",
        "valid_ts_utc",
        "zone",
        celsius_to_fahrenheit(F.col("value")).alias("forecast_tmpf"),
        F.lit("vendor").alias("source"),
    )


def vendor_actuals(lines: DataFrame, zone_list: DataFrame, tz: str = VENDOR_TZ) -> DataFrame:
    """Vendor observed actuals (°F, unchanged), placed in UTC with no capture-date filter."""
    rows = vendor_rows(lines, zone_list, ACTUALS_CODE, tz)
    return rows.select("capture_date", "valid_ts_utc", "zone", F.col("value").alias("actual_tmpf"))


def unit_check(lines: DataFrame, zone_list: DataFrame, truth: DataFrame) -> DataFrame:
    """Whether the values of each export file, zone and series are in °F or °C, told from observed temperature.

    Both readings of the values are compared with the observed °F; the one that is nearer on average is the ``unit``.
    ``changed`` tells whether it differs from the unit on record.  Unlike an alarm on large errors this also works on
    days so cold that both scales nearly agree with each other.
    """
    dated = lines.filter(F.col("capture_file").rlike(EXPORT_FILE) & F.col("c_weather_source").isNotNull())
    placed = placed_lines(dated, zone_list, carry=("capture_file", "c_weather_source"))
    seen = truth.filter(F.col("tmpf_observed").isNotNull()).select("zone", "valid_ts_utc", "tmpf_observed")
    off = lambda value: F.avg(F.abs(value - F.col("tmpf_observed")))
    told = placed.join(seen, ["zone", "valid_ts_utc"]).groupBy("capture_file", "zone", "c_weather_source").agg(
        F.count(F.lit(1)).alias("n"),
        off(F.col("value")).alias("mae_if_f"),
        off(celsius_to_fahrenheit(F.col("value"))).alias("mae_if_c"),
    )
    unit = F.when(F.col("mae_if_f") < F.col("mae_if_c"), "F").when(F.col("mae_if_c") < F.col("mae_if_f"), "C")
    on_record = F.when(F.col("c_weather_source").isin(ACTUALS_CODE, 2), "F").when(F.col("c_weather_source") == FORECAST_CODE, "C")
    return told.withColumn("unit", unit).withColumn("changed", F.col("unit") != on_record)


def file_lines(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The lines of whole export files (``capture_file`` and binary ``content``) as capture lines, with their ``line`` text.

    A file is comma-separated UTF-8 text.  Its header names the columns, in any order and among others; a byte-order
    mark and the kind of line end don't matter, and quoted fields may hold commas.  A file that lacks one of the
    columns gives no lines, as does null content; lines without a whole number as region or series are dropped.
    """
    text = F.regexp_replace(F.decode("content", "UTF-8"), "^\uFEFF", "")
    # A comma before the first field makes every field begin with one.
    fields = lambda line: F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*+"|[^,]*+)'), F.lit(1)), _unquoted)
    rows = files.select("capture_file", *carry, F.split(text, "\r\n|\n|\r").alias("rows")).select(
        "capture_file", *carry, F.transform(fields(F.get("rows", F.lit(0))), lambda name: F.upper(F.trim(name))).alias("header"), F.explode(F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0)))).alias("line")
    )
    place = {c: F.array_position("header", c.upper()) for c in FILE_COLUMNS}
    complete = rows.where(F.least(*place.values()) > 0).withColumn("fields", fields(F.col("line")))
    value = lambda c: F.get("fields", (place[c] - 1).cast("int"))
    return complete.select(
        "capture_file", *carry, "line", *(value(c).alias(c) for c in FILE_COLUMNS[:3]),
        parse_whole_number(value("c_region")).alias("c_region"), parse_whole_number(value("c_weather_source")).cast("int").alias("c_weather_source"),
    ).where("c_region IS NOT NULL AND c_weather_source IS NOT NULL")


def _unquoted(field: F.Column) -> F.Column:
    inner = F.replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def read_export_files(spark, folder: str) -> DataFrame:
    """Vendor export CSV files (header line, upper-case column names) as capture lines.

    All fields are read as text and typed like the ``vendor_capture`` table;
    ``capture_file`` is the file's name, which carries the capture date.
    """
    from wxverify.schemas import VENDOR_CAPTURE

    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(folder)
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for f in VENDOR_CAPTURE.fields:
        if f.name == "capture_file":
            cols.append(F.col("_metadata.file_name").alias("capture_file"))
        elif f.name in by_lower:
            src = F.col(f"`{by_lower[f.name]}`")
            typed = src if f.dataType.simpleString() == "string" else F.trim(src).try_cast(f.dataType)
            cols.append(typed.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
