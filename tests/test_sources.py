"""Readers of raw layouts: snapshot files in a folder tree and vendor CSV exports."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from wxverify.sources import vendor
from wxverify.sources.history import read_snapshot_files
from wxverify.sources.tables import read_table


def test_snapshot_files_round_trip(spark, data_dir, scratch):
    # Split a sample history into per-snapshot files, add a truth file that must be ignored.
    t = pq.read_table(f"{data_dir}/sf0.001/forecast_hourly.parquet")
    keys = sorted(set(zip(t.column("location_name").to_pylist(), t.column("snapshot_ts_utc").to_pylist())),
                  key=lambda k: (str(k[0]), k[1]))[:6]
    expected = 0
    for i, (loc, snap) in enumerate(keys):
        mask = [a == loc and b == snap for a, b in zip(t.column("location_name").to_pylist(), t.column("snapshot_ts_utc").to_pylist())]
        part = t.filter(pa.array(mask))
        if i % 2:  # older files lack a column; merging by name fills it with NULL
            part = part.drop(["wind_dir_deg"])
        folder = os.path.join(scratch, str(loc).strip() or "blank", snap.strftime("%Y-%m-%d"))
        os.makedirs(folder, exist_ok=True)
        pq.write_table(part, os.path.join(folder, f"snapshot_{i}.parquet"))
        expected += part.num_rows
    pq.write_table(pa.table({"x": [1]}), os.path.join(scratch, "truth_2026-03-01.parquet"))
    got = read_snapshot_files(spark, scratch)
    assert got.count() == expected
    assert "wind_dir_deg" in got.columns


def test_vendor_csv_round_trip(spark, data_dir, scratch):
    all_lines = read_table(spark, f"{data_dir}/sf0.001", "vendor_capture")
    name = sorted(r.capture_file for r in all_lines.select("capture_file").distinct().collect() if "_pm" not in r.capture_file)[0]
    rows = all_lines.filter(all_lines.capture_file == name).collect()
    assert rows
    header = "D_TEMP,H_TEMP,Q_TEMP,F_WKND_HLDY,D_LST_UPD,C_LST_UPD_USER_ID,C_REGION,C_WEATHER_SOURCE"
    with open(os.path.join(scratch, name), "w") as fh:
        fh.write(header + "\n")
        for r in rows:
            vals = [r.d_temp, r.h_temp, r.q_temp, r.f_wknd_hldy, r.d_lst_upd, r.c_lst_upd_user_id, r.c_region, r.c_weather_source]
            fh.write(",".join("" if v is None else f'"{v}"' for v in vals) + "\n")
    got = vendor.read_export_files(spark, scratch)
    assert got.count() == len(rows)
    assert {r.capture_file for r in got.collect()} == {name}
    assert sorted((r.c_region, r.c_weather_source) for r in got.collect()) == sorted((r.c_region, r.c_weather_source) for r in rows)
