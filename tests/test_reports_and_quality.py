import pytest
from helpers import data_dir
from spendmart.plans import reports as rp


def test_single_pass_reports_equal_the_separate_reports(spark):
    from spendmart.plans.silver import silver_build

    silver = silver_build(spark, data_dir("sf0.01"))
    together = rp.reports_from_aggregates(rp.report_aggregates(silver))
    for name, build in rp.REPORTS.items():
        a = [tuple(r) for r in together[name].collect()]
        b = [tuple(r) for r in build(silver).collect()]
        assert len(a) == len(b), name
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert abs(u - v) <= 1e-9 * max(1.0, abs(u), abs(v)), name
                else:
                    assert u == v, name
