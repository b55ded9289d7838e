"""Queries whose output is not fixed exactly: checked by their laws against
exact values computed with DuckDB over the same tables."""

import math

import pytest
from helpers import data_dir, duck_for

from spendmart.plans import approximate, gold_jobs, reports
from spendmart.plans.silver import SILVER_DEFAULT_SQL, silver_build
from spendmart.plans.sql_text import TYPED_RAW_SQL, age_band

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def con(folder):
    c = duck_for(folder)
    c.execute(f"CREATE TABLE silver AS {SILVER_DEFAULT_SQL}")
    return c


def positions(sorted_values, value):
    """1-based positions ``value`` occupies in ascending order."""
    lo = sum(1 for v in sorted_values if v < value) + 1
    hi = sum(1 for v in sorted_values if v <= value)
    return lo, hi


def test_approx_amount_quantiles_within_rank_error(spark, folder, con):
    values = sorted(r[0] for r in con.execute("SELECT amount_spent FROM silver").fetchall())
    n = len(values)
    rows = approximate.approx_amount_quantiles(spark, folder).collect()
    assert [r["p"] for r in rows] == approximate.QUANTILE_PROBABILITIES
    for r in rows:
        lo, hi = positions(values, r["amount"])
        assert lo <= hi, f"{r['amount']} is not a silver amount"
        target = r["p"] * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_approx_median_age_within_rank_error(spark, folder, con):
    ages = sorted(r[0] for r in con.execute(f"SELECT Age FROM ({TYPED_RAW_SQL}) WHERE Age IS NOT NULL").fetchall())
    n = len(ages)
    row = approximate.approx_median_age(spark, folder).first()
    assert row["present"] == n
    lo, hi = positions(ages, row["approx_median"])
    assert lo <= hi
    assert lo - 0.005 * n <= n / 2 <= hi + 0.005 * n


def test_approx_distinct_counts_within_two_percent(spark, folder, con):
    exact_ts = con.execute("SELECT count(DISTINCT transaction_date) FROM silver").fetchone()[0]
    est_ts = approximate.approx_distinct_timestamps(spark, folder).first()["estimate"]
    assert abs(est_ts - exact_ts) <= 0.02 * exact_ts
    exact_profiles = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT gender, age, {age_band('age')}, marital_status, "
        "employee_status, referral FROM silver)"
    ).fetchone()[0]
    est_profiles = approximate.approx_distinct_profiles(spark, folder).first()["estimate"]
    assert abs(est_profiles - exact_profiles) <= 0.02 * exact_profiles


def test_approx_top_states_heavy_hitters(spark, folder, con):
    counts = dict(
        con.execute("SELECT state_name, count(*) FROM silver WHERE state_name IS NOT NULL GROUP BY 1").fetchall()
    )
    n = sum(counts.values())
    got = {r["state_name"]: r["est_rows"] for r in approximate.approx_top_states(spark, folder).collect()}
    for state, c in counts.items():
        if c >= 0.05 * n:
            assert state in got
        if c < 0.04 * n:
            assert state not in got
    for state, est in got.items():
        assert abs(est - counts[state]) <= 0.005 * n


def test_stratified_sample_exact_sizes_and_rows(spark, folder, con):
    sample = approximate.stratified_sample_by_state(spark, folder)
    rows = sample.collect()
    sizes = dict(con.execute("SELECT state_name, count(*) FROM silver GROUP BY 1").fetchall())
    drawn = {}
    for r in rows:
        drawn[r["state_name"]] = drawn.get(r["state_name"], 0) + 1
    for state, m in sizes.items():
        assert drawn.get(state, 0) == math.ceil(m / 100)
    silver_rows = {}
    for r in silver_build(spark, folder).collect():
        silver_rows[tuple(r)] = silver_rows.get(tuple(r), 0) + 1
    for r in rows:
        assert tuple(r) in silver_rows
    again = sorted(map(tuple, approximate.stratified_sample_by_state(spark, folder).collect()), key=repr)
    assert again == sorted(map(tuple, rows), key=repr)


def test_surrogate_keys_laws(spark, folder, con):
    rows = gold_jobs.surrogate_keys(spark, folder).collect()
    stored = dict(con.execute("SELECT full_date, date_id FROM dim_date").fetchall())
    max_stored = max(stored.values())
    ids = [r["date_id"] for r in rows]
    dates = [r["full_date"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert len(set(dates)) == len(dates)
    for r in rows:
        if r["is_new"]:
            assert r["date_id"] > max_stored
            assert r["full_date"] not in stored
        else:
            assert stored[r["full_date"]] == r["date_id"]
    silver_dates = {d for (d,) in con.execute("SELECT DISTINCT transaction_date FROM silver").fetchall()}
    assert silver_dates <= set(dates)


def test_monthly_forecast_shape(spark, folder):
    rows = reports.monthly_spend_forecast(spark, folder).orderBy("month_end").collect()
    assert len(rows) == reports.FORECAST_MONTHS
    for a, b in zip(rows, rows[1:]):
        months = (b["month_end"].year - a["month_end"].year) * 12 + b["month_end"].month - a["month_end"].month
        assert months == 1
    for r in rows:
        assert r["lower"] <= r["forecast"] <= r["upper"]
