"""Every report with reference SQL returns what the SQL states, on a sample and on the odd tables."""

import pytest

from tests import comparing
from wxverify.plans import reference_sql
from wxverify.plans.catalog import REPORTS

NAMES = [n for n in reference_sql.available() if n in REPORTS]


def test_every_sql_has_a_report():
    assert set(reference_sql.available()) <= set(REPORTS)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_dir, sample, name):
    root = f"{data_dir}/{sample}"
    problem = comparing.diff(REPORTS[name](spark, root), root, reference_sql.compose(name))
    assert problem is None, problem
