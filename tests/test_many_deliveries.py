"""Deliveries loaded together end as if each had been loaded after the one before it."""

from datetime import date, datetime

import pytest

from spendmart.model import RAW_SCHEMA
from spendmart.plans.gold import GoldLoad, LoadRejected, wide_view
from spendmart.plans.replay import MonthlyAggregate, replay_daily
from spendmart.plans.withdrawal import load_days
from spendmart.session import new_work_dir
from spendmart.sources.load_log import LoggedWarehouse
from spendmart.sources.warehouse import Warehouse


def made_up_raw(spark, *more):
    """Made-up deliveries of four days. Transaction 1 comes on the first two with another
    state each time; an age is missing on the second and on the fourth."""

    def row(day, number, state, age="30", amount="10.00"):
        return (number, f"2025-01-0{number} 10:00:00", "Male", age, "Single", state, "Gold", "employed", "Card", "1", amount, f"{day}.csv", datetime(2025, 3, day, 8))

    rows = [row(1, "1", "Ohio"), row(2, "1", "Utah", "50"), row(2, "2", "Iowa", ""), row(3, "3", "Ohio"), row(4, "4", "Ohio", "20"), row(4, "5", "Ohio", "")]
    return spark.createDataFrame(rows + [row(*values) for values in more], RAW_SCHEMA)


@pytest.fixture()
def staged(monkeypatch):
    """The loads that were staged."""
    stage, calls = GoldLoad.stage, []
    monkeypatch.setattr(GoldLoad, "stage", lambda load: (calls.append(load), stage(load)))
    return calls


def found(warehouse):
    return {r["transaction_id"]: (r["state_name"], r["age"]) for r in wide_view(warehouse.star()).collect()}


LOADED = {1: ("Ohio", 30), 2: ("Iowa", 50), 3: ("Ohio", 30), 4: ("Ohio", 20), 5: ("Ohio", 20)}


def test_days_are_staged_together_and_added_one_by_one(spark, staged):
    work = new_work_dir(spark, "test-days")
    warehouse = Warehouse.create(spark, f"{work}/star")
    aggregate = MonthlyAggregate(spark, f"{work}/monthly")
    replay_daily(spark, made_up_raw(spark), warehouse, aggregate)
    assert len(staged) == 1 and found(warehouse) == LOADED
    assert warehouse.table("dim_location").count() == 3
    assert [tuple(map(float, r)) for r in aggregate.current().collect()] == [(2025, 1, 50, 5)]
    assert aggregate._latest()[:2] == (4, 5)


def test_days_before_a_failing_one_are_loaded(spark):
    warehouse = Warehouse.create(spark, new_work_dir(spark, "test-failing-day"))
    raw = made_up_raw(spark, (3, "6", "Maine"), (3, "6", "Texas"))
    with pytest.raises(LoadRejected, match="two different fact rows"):
        replay_daily(spark, raw, warehouse)
    assert found(warehouse) == {1: LOADED[1], 2: LOADED[2]}
    assert {r["state_name"] for r in warehouse.table("dim_location").collect()} == {"Ohio", "Utah", "Iowa"}


def test_logged_days_are_staged_together_with_a_version_each(spark, staged):
    warehouse = LoggedWarehouse.create(spark, new_work_dir(spark, "test-logged-days"))
    load_days(made_up_raw(spark), warehouse)
    assert len(staged) == 1 and found(warehouse) == LOADED
    assert [e[:2] for e in warehouse.events() if not e[2]] == [(n, str(date(2025, 3, n))) for n in range(1, 5)]
