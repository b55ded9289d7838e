"""Silver by month equals silver built anew after each delivery, and months that a delivery
doesn't change keep their files."""

from datetime import datetime

import pytest
from helpers import assert_same_rows, data_dir, duck_for, normalize_rows

from spendmart.model import DEFAULT_PROFILE, RAW_SCHEMA
from spendmart.operators.cleaning import clean_without_ages, with_ages_filled, with_ages_filled_in_distinct
from spendmart.plans.silver import build_silver
from spendmart.plans.silver_months import MONTHS_REFRESHED_SQL, MonthlySilver, silver_month_refresh
from spendmart.sources.raw import typed_scan


def test_refresh_equals_silver_of_all_rows(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(silver_month_refresh(spark, folder), duck_for(folder), MONTHS_REFRESHED_SQL)


def row(day, number, date, age="30", state="Ohio"):
    """A made-up record of the given landing day in March."""
    return (number, date, "Male", age, "Single", state, "Gold", "employed", "Card", "1", "10.00", f"{day}.csv", datetime(2025, 3, day, 8))


DAYS = [
    # The second record has no age and equals the first once it is filled.
    [row(1, "1", "2025-01-05 10:00:00"), row(1, "1", "2025-01-05 10:00:00", ""), row(1, "2", "2025-02-05 10:00:00"), row(1, "3", "no date")],
    # A repeated record and a new one; the median stays.
    [row(2, "2", "2025-02-05 10:00:00"), row(2, "4", "2025-02-06 10:00:00")],
    # A new median: January's filled age changes, and the two records there differ again.
    [row(3, str(i), "2025-03-01 10:00:00", "50") for i in range(10, 20)],
]


def files(path):
    return {str(f.relative_to(path)): f.stat().st_mtime_ns for f in path.rglob("*.parquet")}


def test_each_delivery_rewrites_only_the_months_it_changes(spark, tmp_path):
    store, rows, changes = MonthlySilver(spark, str(tmp_path / "silver")), [], []
    for day in DAYS:
        rows += day
        kept = files(tmp_path / "silver" / "silver")
        report = store.add(spark.createDataFrame(day, RAW_SCHEMA)).collect()
        changed = {(r["year"], r["month"]) for r in report if r["changed"]}
        expected = build_silver(spark.createDataFrame(rows, RAW_SCHEMA))
        assert normalize_rows(map(tuple, store.silver().collect())) == normalize_rows(map(tuple, expected.collect()))
        assert sum(r["rows_after"] for r in report) == expected.count()
        unchanged = {f: t for f, t in kept.items() if not any(f.startswith(f"year={y}/month={m}/") for y, m in changed)}
        assert unchanged.items() <= files(tmp_path / "silver" / "silver").items()
        changes.append(changed)
        again = store.add(spark.createDataFrame(day, RAW_SCHEMA)).collect()
        assert not any(r["changed"] for r in again)
    assert changes == [{(2025, 1), (2025, 2), (None, None)}, {(2025, 2)}, {(2025, 1), (2025, 3)}]


def test_a_failing_delivery_leaves_silver_as_it_was(spark, tmp_path):
    store = MonthlySilver(spark, str(tmp_path / "silver"))
    store.add(spark.createDataFrame(DAYS[0], RAW_SCHEMA))
    before = files(tmp_path / "silver" / "silver")
    with pytest.raises(Exception, match="no transaction_id"):
        store.add(spark.createDataFrame([row(2, None, "2025-01-07 10:00:00")], RAW_SCHEMA))
    assert files(tmp_path / "silver" / "silver") == before


def test_the_first_delivery_is_staged_once(spark, tmp_path):
    MonthlySilver(spark, str(tmp_path / "silver")).add(spark.createDataFrame(DAYS[0], RAW_SCHEMA))
    staged = {p.name for p in (tmp_path / "silver" / "_staging").glob("*/*")}
    assert staged == {"ages", "delivered", "silver"}


def test_a_filled_age_makes_records_alike(spark):
    records = spark.createDataFrame(DAYS[0] + [row(1, "5", "2025-01-08 10:00:00", "40"), row(1, "1", "2025-01-05 10:00:00", "31")], RAW_SCHEMA)
    cleaned = clean_without_ages(typed_scan(records), DEFAULT_PROFILE).distinct()
    filled = with_ages_filled_in_distinct(cleaned, 30.0)
    assert filled.count() == 5
    assert filled.exceptAll(with_ages_filled(cleaned, 30.0)).isEmpty()
