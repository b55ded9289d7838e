"""A withdrawn landing day leaves the star as if it had never come."""

from datetime import date, datetime

import pytest
from helpers import assert_same_rows, data_dir, duck_for

from spendmart.model import DIMENSIONS, RAW_SCHEMA
from spendmart.plans.gold import orphan_references, unreferenced_members, wide_view
from spendmart.plans.withdrawal import WITHOUT_FIRST_DAY_SQL, delivery_withdrawal, load_days, withdraw_day
from spendmart.sources.load_log import LoggedWarehouse


def test_rows_equal_the_loads_without_the_day(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(delivery_withdrawal(spark, folder), duck_for(folder), WITHOUT_FIRST_DAY_SQL)


def made_up_raw(spark):
    """Made-up deliveries of four days. Transaction 2 comes on all of them, with another
    state each time, and without an amount on the second; ages are missing on the third."""

    def row(day, number, state, age="30", amount="10.00"):
        return (number, f"2025-01-0{number} 10:00:00", "Male", age, "Single", state, "Gold", "employed", "Card", "1", amount, f"{day}.csv", datetime(2025, 3, day, 8))

    rows = [row(1, "1", "Ohio"), row(1, "2", "Utah"), row(2, "2", "Iowa", amount=""), row(2, "3", "Ohio")]
    rows += [row(3, "2", "Maine", age=""), row(3, "4", "Utah", age="50"), row(3, "5", "Ohio", age="41"), row(4, "2", "Texas"), row(4, "6", "Texas")]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def rows_of(warehouse):
    return sorted(tuple(r) for r in wide_view(warehouse.star()).collect())


def members_of(warehouse):
    return {(dim.table, *r) for dim in DIMENSIONS for r in warehouse.table(dim.table).collect()}


def without_days(spark, path, raw, *days):
    warehouse = LoggedWarehouse.create(spark, path)
    load_days(raw.where(~raw.landed_at.cast("date").isin(list(days))), warehouse)
    return rows_of(warehouse)


def test_days_are_withdrawn_one_after_another(spark, tmp_path):
    raw = made_up_raw(spark)
    warehouse = LoggedWarehouse.create(spark, str(tmp_path / "star"))
    load_days(raw, warehouse)
    gone = []
    for i, day in enumerate([date(2025, 3, 1), date(2025, 3, 3)]):
        before = members_of(warehouse)
        withdraw_day(warehouse, raw, day)
        gone.append(day)
        found = rows_of(warehouse)
        assert found == without_days(spark, str(tmp_path / f"without-{i}"), raw, *gone)
        new = {m[:2] for m in members_of(warehouse) - before}
        assert not new & {m[:2] for m in before}
        assert orphan_references(warehouse.star()).collect() == [] == unreferenced_members(warehouse.star()).collect()
        events = len(warehouse.events())
        withdraw_day(warehouse, raw, day)
        assert len(warehouse.events()) == events and rows_of(warehouse) == found


def test_a_stopped_withdrawal_changes_nothing_and_can_be_finished(spark, tmp_path, monkeypatch):
    raw = made_up_raw(spark)
    warehouse = LoggedWarehouse.create(spark, str(tmp_path / "star"))
    load_days(raw, warehouse)
    before = rows_of(warehouse)
    with monkeypatch.context() as stopped:
        stopped.setattr(LoggedWarehouse, "record", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw_day(warehouse, raw, date(2025, 3, 1))
    again = LoggedWarehouse(spark, warehouse.root)
    assert rows_of(again) == before
    withdraw_day(again, raw, date(2025, 3, 1))
    assert rows_of(again) == without_days(spark, str(tmp_path / "expected"), raw, date(2025, 3, 1))
