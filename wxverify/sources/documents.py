"""Forecast documents (DWML XML text) turned into hourly forecast rows.

A document holds time layouts (a key and a list of start times with local
offsets) and one ``parameters`` block whose elements each name a layout and
list ``value`` slots.  Five (tag, type) elements are tracked; for each, the
first match in the first ``parameters`` block is used.  Per element,
unreadable times are removed first, then values pair with the remaining times
by position, cut to the shorter list; a repeated time keeps its last value.
The rows are the union of all tracked times of the document.

Parsing runs per document inside the tasks with ``from_xml`` (no Python).
The only shuffle groups the exploded (document, time) rows, which also
collapses documents that landed twice, so the large XML text is never
shuffled.  How many tasks parse is up to the reader's split size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.functions.numbers import parse_number
from wxverify.functions.units import wind_to_mph
from wxverify.schemas import FORECAST_HOURLY

# Tracked elements: (xml tag, type attribute, output column).
TRACKED = (
    ("temperature", "hourly", "temp_f"),
    ("probability-of-precipitation", "floating", "precip_prob_pct"),
    ("cloud-amount", "total", "cloud_cover_pct"),
    ("wind-speed", "sustained", "wind_speed_mph"),
    ("direction", "wind", "wind_dir_deg"),
)

DOC_KEY = ("location_name", "snapshot_ts_utc")

_ELEMENT = "array<struct<_type: string, `_time-layout`: string, _units: string, value: array<string>>>"
_TAGS = sorted({t for t, _, _ in TRACKED})
DOCUMENT_SCHEMA = (
    "data struct<`time-layout`: array<struct<`layout-key`: string, `start-valid-time`: array<string>>>, "
    "parameters: array<struct<" + ", ".join(f"`{t}`: {_ELEMENT}" for t in _TAGS) + ">>>, "
    "_corrupt_record string"
)


# Parts that may hold anything that looks like a tag, and the document type with the declarations inside it.
ASIDES = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_PLAIN = r"""(?:[^\[\]<>"']|"[^"]*+"|'[^']*+')*+"""
DOCTYPE = rf"""<!DOCTYPE{_PLAIN}(?:\[(?:[^\]"']|"[^"]*+"|'[^']*+')*+\]\s*+)?>"""
TAG = r"""<(?:[^>"']|"[^"]*+"|'[^']*+')*+>"""

_ENTRY_ARRAY = "array<struct<measure: string, pos: int, t: string, value: double>>"


def _instant(t: Column) -> Column:
    return F.try_to_timestamp(F.trim(t), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def _one_root(xml: Column) -> Column:
    """Whether nothing but blanks, comments and instructions stands around a single root element.

    The parser stops at the end of the root.  So the depth of the tags must return to zero once, at the last one.
    """
    plain = F.regexp_replace(F.regexp_replace(xml, ASIDES, ""), DOCTYPE, "")
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))

    def follow(seen: Column, tag: Column) -> Column:
        alone = tag.endswith("/>")
        depth = seen["depth"] + F.when(tag.startswith("</"), -1).when(alone, 0).otherwise(1)
        return F.struct(depth.alias("depth"), (seen["roots"] + F.when(depth == 0, 1).otherwise(0)).alias("roots"))

    whole = lambda text: F.regexp_like(text, F.lit(r"(?s)^\uFEFF?\s*+<.*>\s*+$"))
    ends = lambda text: F.aggregate(F.regexp_extract_all(text, F.lit(TAG), F.lit(0)), start, follow)
    return _bind(plain, lambda text: whole(text) & (ends(text) == F.struct(F.lit(0).alias("depth"), F.lit(1).alias("roots"))))


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    The optimizer inlines a projected column into every place that uses it;
    for an XML parse that would mean re-parsing the document each time.  A
    one-element ``transform`` binds it to a lambda variable instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _element_entries(doc: Column, tag: str, typ: str, col: str) -> Column:
    """Paired slots of one tracked element as struct(measure, pos, t, value); empty when absent."""
    params = F.get(doc.getField("data").getField("parameters"), 0)
    element = F.get(F.filter(params.getField(tag), lambda e: e.getField("_type") == typ), 0)

    def with_element(e: Column) -> Column:
        layout = F.get(
            F.filter(
                doc.getField("data").getField("time-layout"),
                lambda lay: lay.getField("layout-key") == e.getField("_time-layout"),
            ),
            0,
        )
        times = F.filter(layout.getField("start-valid-time"), lambda t: _instant(t).isNotNull())

        def with_times(ts: Column) -> Column:
            values = e.getField("value")
            n = F.least(F.coalesce(F.size(ts), F.lit(0)), F.coalesce(F.size(values), F.lit(0)))

            def slot(t: Column, i: Column) -> Column:
                v = parse_number(F.get(values, i))
                if col == "wind_speed_mph":
                    v = wind_to_mph(v, e.getField("_units"))
                return F.struct(F.lit(col).alias("measure"), i.alias("pos"), F.trim(t).alias("t"), v.alias("value"))

            return F.transform(F.slice(ts, 1, F.greatest(n, F.lit(0))), slot)

        return _bind(times, with_times)

    return F.coalesce(_bind(element, with_element), F.array().cast(_ENTRY_ARRAY))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Per landed document: key, coordinates, ``entries`` and a reject reason (NULL if fine).

    ``entries`` lists every paired slot of the tracked elements as
    struct(measure, pos, t, value), values already converted (wind to mph).
    """
    doc = F.from_xml(F.col("xml"), DOCUMENT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})

    def summarise(d: Column) -> Column:
        params = d.getField("data").getField("parameters")

        def with_entries(entries: Column) -> Column:
            reason = (
                F.when(
                    d.isNull() | d.getField("_corrupt_record").isNotNull() | ~_one_root(F.col("xml")),
                    F.lit("not well-formed XML"),
                )
                .when(params.isNull() | (F.size(params) == 0), F.lit("no parameters element"))
                .when(F.size(entries) == 0, F.lit("no tracked value pairs with a readable time"))
            )
            # Rejected documents carry no entries, so the row path never needs the reason.
            kept = F.when(reason.isNull(), entries).otherwise(F.array().cast(_ENTRY_ARRAY))
            return F.struct(kept.alias("entries"), reason.alias("reason"))

        return _bind(F.concat(*[_element_entries(d, tag, typ, col) for tag, typ, col in TRACKED]), with_entries)

    p = docs.select("location_name", "lat", "lon", "snapshot_ts_utc", _bind(doc, summarise).alias("s"))
    return p.select("location_name", "lat", "lon", "snapshot_ts_utc", "s.entries", "s.reason")


def document_rejects(parsed: DataFrame) -> DataFrame:
    """One row per distinct rejected document key, with its reason."""
    # A filter before the grouping would move below the parse and repeat it.
    return parsed.groupBy(*DOC_KEY).agg(F.min("reason").alias("reason")).filter(F.col("reason").isNotNull())


def document_rows(parsed: DataFrame) -> DataFrame:
    """Hourly forecast rows of the accepted documents (one per document and tracked time)."""
    long = parsed.select("location_name", "lat", "lon", "snapshot_ts_utc", F.explode_outer("entries").alias("e")).select(
        "location_name", "lat", "lon", "snapshot_ts_utc", "e.measure", "e.pos", "e.t", "e.value"
    )
    # An inner explode would make Spark filter on the entries first, which parses every document again.
    long = long.filter(F.col("measure").isNotNull())
    long = long.withColumn("valid_ts_utc", _instant(F.col("t"))).withColumn(
        "valid_ts_local", F.to_timestamp_ntz(F.substring("t", 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    )
    # The last slot of a repeated time wins, per measure; the union of times forms the rows.
    wide = long.groupBy(*DOC_KEY, "valid_ts_utc").agg(
        F.min("lat").alias("lat"),
        F.min("lon").alias("lon"),
        F.max_by("valid_ts_local", "pos").alias("valid_ts_local"),
        *[
            F.max_by("value", F.when(F.col("measure") == col, F.col("pos"))).alias(col)
            for _, _, col in TRACKED
        ],
    )
    lead = (F.unix_micros("valid_ts_utc") - F.unix_micros("snapshot_ts_utc")) / F.lit(3_600_000_000.0)
    offset = ((F.unix_micros(F.col("valid_ts_local").cast("timestamp")) - F.unix_micros("valid_ts_utc")) / 60_000_000)
    out = wide.withColumn("utc_offset_min", offset.cast("int")).withColumn(
        "hour_offset", F.bround(lead, 0).cast("long")
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FORECAST_HOURLY.fields])
