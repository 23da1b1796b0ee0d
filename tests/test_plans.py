"""Physical plans: no Python in the hot path, filters reach the scan, skew-safe aggregation."""

import pytest

from wxverify.plans.catalog import REPORTS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_plans(spark, data_dir, name):
    p = plan(REPORTS[name](spark, f"{data_dir}/sf0.001"))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in p, f"{name} runs Python: {op}"


@pytest.mark.parametrize("name", ["zone_report_export", "bias_correction_fit", "bias_corrected_scores", "skill_vs_persistence"])
def test_history_is_read_before_its_parts_are_worked_out(spark, data_dir, name):
    """These reports use the history or the scored pairs several times, but from a stored copy."""
    assert plan(REPORTS[name](spark, f"{data_dir}/sf0.001")).count("forecast_hourly.parquet") == 0
