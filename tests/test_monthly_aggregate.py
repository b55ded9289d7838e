"""The maintained monthly aggregate equals the star's months, also when the daily
loads stop somewhere and are run again; and the forecast made from such months."""

from datetime import date, datetime

import pytest

from spendmart.model import RAW_SCHEMA
from spendmart.plans.gold import GoldLoad
from spendmart.plans.replay import MonthlyAggregate, monthly_aggregate, replay_daily
from spendmart.plans.reports import forecast_from_totals
from spendmart.session import new_work_dir
from spendmart.sources.warehouse import Warehouse


class Stopped(Exception):
    pass


def made_up_days(spark):
    """Two made-up deliveries on two days; the second repeats a transaction."""

    def row(number, day, amount, landed):
        return (number, f"{day} 10:00:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", amount, "made-up.csv", landed)

    first, second = datetime(2025, 3, 1, 8), datetime(2025, 3, 2, 8)
    rows = [row("1", "2025-01-05", "10.00", first), row("2", "2025-02-05", "20.00", first)]
    rows += [row("2", "2025-02-05", "99.00", second), row("3", "2025-02-06", "5.50", second)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def stop_once(monkeypatch, owner, name):
    """The method stops the second day's load once it has done its work."""
    work, calls = getattr(owner, name), []

    def stopping(self, *args):
        calls.append(name)
        work(self, *args)
        if len(calls) == 2:
            raise Stopped

    monkeypatch.setattr(owner, name, stopping)


@pytest.mark.parametrize(
    "owner, name",
    [(GoldLoad, "append_dimensions"), (GoldLoad, "append_fact"), (MonthlyAggregate, "add_fact_rows")],
    ids=["before the fact rows", "before the aggregate", "after the aggregate"],
)
def test_a_stopped_replay_is_finished_by_another(spark, monkeypatch, owner, name):
    work = new_work_dir(spark, "test-monthly")
    raw, warehouse = made_up_days(spark), Warehouse.create(spark, f"{work}/warehouse")
    stop_once(monkeypatch, owner, name)
    with pytest.raises(Stopped):
        replay_daily(spark, raw, warehouse, MonthlyAggregate(spark, f"{work}/monthly"))
    replay_daily(spark, raw, warehouse, MonthlyAggregate(spark, f"{work}/monthly"))
    kept = MonthlyAggregate(spark, f"{work}/monthly").current()
    found = sorted((r.year, r.month, float(r.total_spent), r.transactions) for r in kept.collect())
    assert found == [(2025, 1, 10.0, 1), (2025, 2, 25.5, 2)]
    star = warehouse.star()
    assert sorted(kept.collect()) == sorted(monthly_aggregate(star.fact, star.dim_date).collect())


def test_months_without_a_delivery_have_no_part_in_the_forecast(spark):
    # 100 more each month from January; March and April were never delivered.
    months = [(date(2024, m, 1), 100.0 * m) for m in (1, 2, 5, 6, 7)]
    rows = forecast_from_totals(spark.createDataFrame(months, "month_start date, total double"), 3).orderBy("month_end").collect()
    assert [r["month_end"] for r in rows] == [date(2024, 8, 31), date(2024, 9, 30), date(2024, 10, 31)]
    for row, expected in zip(rows, (800.0, 900.0, 1000.0)):
        assert [row["lower"], row["forecast"], row["upper"]] == pytest.approx([expected] * 3, abs=0.01)
