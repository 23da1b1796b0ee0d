"""Repeated appends count once, and looking for them doesn't shuffle what was stored once."""

import datetime as dt
import re

from wxverify.operators import history as ops
from wxverify.schemas import FORECAST_HOURLY
from wxverify.session import use_utc
from wxverify.sources.history import distinct_history, without_repeats

ISSUED = dt.datetime(2026, 3, 1, 5, 7)
HOUR = dt.timedelta(hours=1)


def _rows(spark, rows):
    """Made-up history: location, snapshot, target hour and temperature."""
    full = [(s, loc, 1.0, 2.0, v, 0, v, 0, t, None, None, None, None) for loc, s, v, t in rows]
    return spark.createDataFrame(full, FORECAST_HOURLY)


def _odd_history():
    """Whole hours near and far from the issue, odd minutes, missing keys, and some of all these stored again."""
    top = dt.datetime(2026, 3, 1, 5)
    times = [top + HOUR * i for i in (-300, -1, 0, 1, 63, 64, 127, 128, 191, 192, 255, 256, 900)]
    times += [top + HOUR + dt.timedelta(minutes=30), top + HOUR + dt.timedelta(microseconds=1), None]
    once = [("once", ISSUED, v, 50.0) for v in times[:-1]]
    again = [("again", ISSUED + k * HOUR, v, 51.0) for k in range(3) for v in times]
    return once + again + again[5:20] + [again[3]] * 3 + [(None, ISSUED, times[0], 1.0)] * 2 + [("again", None, times[1], 1.0)] * 2


def test_each_target_hour_of_a_snapshot_is_kept_once(spark):
    rows = _odd_history()
    got = [(r.location_name, r.snapshot_ts_utc, r.valid_ts_utc, r.temp_f) for r in distinct_history(_rows(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == set(rows)


def test_catalogue_counts_target_hours_once(spark):
    rows = _odd_history()
    got = {(r.location_name, r.snapshot_ts_utc): r["rows"] for r in ops.snapshot_catalog(_rows(spark, rows)).collect()}
    hours = {(loc, s): {v for a, b, v, _ in rows if (a, b) == (loc, s) and v} for loc, s, _, _ in rows}
    assert got == {k: len(v) for k, v in hours.items()}


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_snapshots_stored_once_are_not_shuffled(spark):
    """Only the branch of repeated snapshots is, and views by target hour shuffle all rows once more at most."""
    h = _rows(spark, _odd_history())
    plan = without_repeats(h)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan.split("LeftSemi")[0] and "Exchange hashpartitioning" not in plan.split("LeftAnti")[0]
    assert _exchanges(without_repeats(h)) == 1
    assert _exchanges(ops.revised_hours(h)) == 2
    assert _exchanges(ops.drift_by_lead(h)) == 3


def test_rows_of_target_hours_are_dealt_into_many_parts(spark):
    """Also where the session names few, as a task sorts its whole part."""
    h = _rows(use_utc(spark), _odd_history())
    plan = ops.revised_hours(h)._jdf.queryExecution().executedPlan().toString()
    parts = re.findall(r"Exchange hashpartitioning\(location_name#\d+, valid_ts_utc#\d+, (\d+)\)", plan)
    assert [int(n) >= 200 for n in parts] == [True]
