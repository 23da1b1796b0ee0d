"""Report outputs keep the declared table layouts, whatever the data."""

import pytest

from wxverify.plans.catalog import REPORTS
from wxverify.schemas import FORECAST_HOURLY, HOURLY_TRUTH, SCORES, ZONE_LIST


def layout(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize(
    "name, schema",
    [
        ("zones_load", ZONE_LIST),
        ("hourly_truth", HOURLY_TRUTH),
        ("latest_scores", SCORES),
        ("history_scan", FORECAST_HOURLY),
        ("history_compact", FORECAST_HOURLY),
        ("snapshot_ingest", FORECAST_HOURLY),
    ],
)
@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_report_layout(spark, data_dir, name, schema, sample):
    df = REPORTS[name](spark, f"{data_dir}/{sample}")
    assert layout(df.schema) == layout(schema)
