"""Document ingest against a brute-force parse in plain Python, and on small made-up documents."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tests import comparing
from wxverify.schemas import FORECAST_DOCS
from wxverify.sources import documents

TRACKED = [("temperature", "hourly", "temp_f"), ("probability-of-precipitation", "floating", "precip_prob_pct"),
           ("cloud-amount", "total", "cloud_cover_pct"), ("wind-speed", "sustained", "wind_speed_mph"),
           ("direction", "wind", "wind_dir_deg")]


def _num(text):
    try:
        v = float((text or "").strip())
    except ValueError:
        return None
    return None if v != v or v in (float("inf"), float("-inf")) else v


def _time(text):
    try:
        t = dt.datetime.strptime(text.strip(), "%Y-%m-%dT%H:%M:%S%z")
    except (ValueError, AttributeError):
        return None
    return t


def brute_force(location, lat, lon, snap, xml):
    """Rows of one document, computed the slow obvious way (None when rejected)."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    data = root.find("data")
    params = data.find("parameters") if data is not None else None
    if params is None:
        return None
    layouts = {}
    for lay in data.findall("time-layout"):
        key = lay.findtext("layout-key")
        if key is not None and key not in layouts:
            layouts[key] = [t.text for t in lay.findall("start-valid-time")]
    rows = {}
    for tag, typ, col in TRACKED:
        el = next((e for e in params.findall(tag) if e.get("type") == typ), None)
        if el is None:
            continue
        times = [t for t in (_time(x) for x in layouts.get(el.get("time-layout"), [])) if t is not None]
        values = [v.text for v in el.findall("value")]
        units = (el.get("units") or "").lower()
        for t, v in zip(times, values):
            x = _num(v)
            if x is not None and col == "wind_speed_mph":
                x = x * 1.15077945 if "knot" in units else x * 2.23694 if ("m/s" in units or "meter" in units) else x
            rows.setdefault(t, {})[col] = x
    if not rows:
        return None
    out = []
    for t, m in rows.items():
        utc = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        local = t.replace(tzinfo=None)
        lead = (utc - snap).total_seconds() / 3600
        out.append((snap, location, lat, lon, local, int(t.utcoffset().total_seconds() // 60), utc, round(lead),
                    *[m.get(c) for _, _, c in TRACKED]))
    return out


def test_matches_brute_force_on_sample(spark, data_dir):
    docs = spark.read.schema(FORECAST_DOCS).parquet(f"{data_dir}/sf0.01/forecast_docs.parquet")
    expected, rejected = [], set()
    seen = set()
    for r in docs.collect():
        if (r.location_name, r.snapshot_ts_utc) in seen:
            continue
        seen.add((r.location_name, r.snapshot_ts_utc))
        rows = brute_force(r.location_name, r.lat, r.lon, r.snapshot_ts_utc, r.xml)
        if rows is None:
            rejected.add((r.location_name, r.snapshot_ts_utc))
        else:
            expected.extend(rows)
    parsed = documents.parse_documents(docs)
    got = [tuple(r) for r in documents.document_rows(parsed).collect()]
    assert comparing.same_rows(got, expected)
    assert {(r.location_name, r.snapshot_ts_utc) for r in documents.document_rejects(parsed).collect()} == rejected


def _doc(spark, xml):
    df = spark.createDataFrame([("Z", 1.0, 2.0, dt.datetime(2026, 4, 18, 17, 37), xml)], FORECAST_DOCS)
    parsed = documents.parse_documents(df)
    return documents.document_rows(parsed).orderBy("valid_ts_utc").collect(), documents.document_rejects(parsed).collect()


def test_ragged_document(spark):
    # Made-up document: a second value slot left empty, wind in knots.
    xml = ("<dwml><data><time-layout><layout-key>k1</layout-key>"
           "<start-valid-time>2026-04-18T14:00:00-04:00</start-valid-time><start-valid-time>2026-04-18T15:00:00-04:00</start-valid-time>"
           "</time-layout><parameters><temperature type=\"hourly\" time-layout=\"k1\"><value>70</value><value/></temperature>"
           "<wind-speed type=\"sustained\" time-layout=\"k1\" units=\"knots\"><value>10</value></wind-speed></parameters></data></dwml>")
    rows, rejects = _doc(spark, xml)
    assert not rejects
    assert [(r.valid_ts_utc, r.temp_f, r.wind_speed_mph, r.utc_offset_min) for r in rows] == [
        (dt.datetime(2026, 4, 18, 18), 70.0, 11.5077945, -240), (dt.datetime(2026, 4, 18, 19), None, None, -240)]


def test_bad_time_is_removed_before_pairing(spark):
    # Made-up document with an unreadable time in the middle and a repeated time.
    xml = ("<dwml><data><time-layout><layout-key>k</layout-key><start-valid-time>2026-04-18T14:00:00-04:00</start-valid-time>"
           "<start-valid-time>bad</start-valid-time><start-valid-time>2026-04-18T16:00:00-04:00</start-valid-time>"
           "<start-valid-time>2026-04-18T16:00:00-04:00</start-valid-time></time-layout>"
           "<parameters><temperature type=\"hourly\" time-layout=\"k\"><value>1</value><value>2</value><value>3</value>"
           "<value>4</value></temperature></parameters></data></dwml>")
    rows, _ = _doc(spark, xml)
    assert [(r.valid_ts_utc.hour, r.temp_f) for r in rows] == [(18, 1.0), (20, 3.0)]


def test_rejects(spark):
    # Made-up broken inputs: an error page, a truncated document, no parameters, no readable times.
    cases = {
        "<html><body>Service Unavailable</body></html>": "no parameters element",
        "<dwml><data><time-layout><layout-key>k</layout-key>": "not well-formed XML",
        "<dwml><data><time-layout><layout-key>k</layout-key></time-layout></data></dwml>": "no parameters element",
        "<dwml><data><time-layout><layout-key>k</layout-key><start-valid-time>x</start-valid-time></time-layout>"
        "<parameters><temperature type=\"hourly\" time-layout=\"k\"><value>1</value></temperature></parameters></data></dwml>":
            "no tracked value pairs with a readable time",
    }
    for xml, reason in cases.items():
        rows, rejects = _doc(spark, xml)
        assert rows == [] and [r.reason for r in rejects] == [reason]


def test_pairs_are_never_both_rows_and_rejects(spark, data_dir):
    docs = spark.read.schema(FORECAST_DOCS).parquet(f"{data_dir}/odd/forecast_docs.parquet")
    parsed = documents.parse_documents(docs)
    ok = documents.document_rows(parsed).select("location_name", "snapshot_ts_utc").distinct()
    bad = documents.document_rejects(parsed).select("location_name", "snapshot_ts_utc")
    assert ok.join(bad, ["location_name", "snapshot_ts_utc"]).count() == 0
    total = docs.select("location_name", "snapshot_ts_utc").distinct().count()
    assert ok.count() + bad.count() == total
    assert documents.document_rows(parsed).filter(F.col("valid_ts_utc").isNull()).count() == 0


BODY = ("<data><time-layout><layout-key>k</layout-key><start-valid-time>2026-04-18T14:00:00-04:00</start-valid-time></time-layout>"
        "<parameters><temperature type=\"hourly\" time-layout=\"k\"><value>1</value></temperature></parameters></data>")


@pytest.mark.parametrize("xml", [
    f"<dwml><!-- ends with </dwml> -->{BODY}</dwml>",
    f"<?xml version=\"1.0\"?><!DOCTYPE dwml [<!ELEMENT dwml ANY><!ENTITY a \"]>\">]><dwml>{BODY}</dwml>\n<!-- end -->",
    f"<dwml>{BODY}<dwml a=\"x>y\"><dwml/></dwml></dwml>",
    f"<dwml>{BODY}<more><![CDATA[</dwml>]]></more></dwml>",
])
def test_well_formed_documents_are_accepted(spark, xml):
    rows, rejects = _doc(spark, xml)
    assert [r.temp_f for r in rows] == [1.0] and not rejects


@pytest.mark.parametrize("end", ["text", "<dwml/>", "<other></other>", "</dwml>", "<!-- a -->text<!-- b -->"])
def test_anything_behind_the_root_is_rejected(spark, end):
    rows, rejects = _doc(spark, f"<dwml>{BODY}</dwml>{end}")
    assert rows == [] and [r.reason for r in rejects] == ["not well-formed XML"]
