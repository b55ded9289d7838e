"""Hand-made raw records with the awkward cases of the cleaning and loading
rules: duplicates before and after cleaning, a half-way median, missing
tokens, band edges, a half cent, unparsable dates, null members."""

import contextlib
import io
import os
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendmart.model import DIMENSIONS, EXTENDED_PROFILE, RAW_FIELDS, RAW_SCHEMA
from spendmart.operators.histogram import equal_width_histogram
from spendmart.plans import reports, star_queries
from spendmart.plans.gold import GoldLoad, LoadRejected, wide_view
from spendmart.plans.silver import MissingAgesError, build_silver
from spendmart.session import new_work_dir
from spendmart.sources.raw import read_delivered_csv
from spendmart.sources.warehouse import Warehouse

# Made-up transactions for the test, written as a delivered CSV file.
EDGE_CSV = """Transaction_ID,Transaction_date,Gender,Age,Marital_status,State_names,Segment,Employees_status,Payment_method,Referral,Amount_spent
1,2020-01-01 00:00:00,Female,65.0,Single,Ohio,Basic,employed,Card,1.0,10.00
1,2020-01-01 00:00:00,Female,65.0,Single,Ohio,Basic,employed,Card,1.0,10.00
2,2020-01-31 23:59:59,,24.0,Married,Ohio,Missing,,Card,,20.00
2,2020-01-31 23:59:59,unknown,24.0,Married,Ohio,unknown,unknown,Card,0.0,20.00
3,2020-03-01 08:00:00,Male,,Single,Texas,Gold,employed,Wallet,1.0,30.00
4,2020-03-01 08:00:00,Male,25.0,Single,Texas,Gold,employed,Wallet,1.0,1.005
5,2020-03-15 12:00:00,Female,78.0,,new york,NA,unemployed,Other,0.0,40.00
6,2020-04-01 09:30:00,Male,79.0,Married,,Basic,unemployed,Card,0.0,50.00
7,not-a-date,Female,14.0,Single,Ohio,Gold,unemployed,Wallet,1.0,60.00
8,2020-04-02 10:00:00,Male,16.0,Single,Texas,Basic,employed,Card,1.0,
9,2020-04-30 18:00:00,Female,15.0,Single,Texas,Basic,employed,Other,0.0,5.00
"""

LANDED = datetime(2025, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def edge_raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    path = os.path.join(folder, "delivery.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    return read_delivered_csv(spark, path, landed_at=LANDED)


def raw_rows(spark, rows):
    """Made-up raw records for the test, from tuples of the eleven field texts."""
    full = [tuple(r) + ("made-up.csv", LANDED) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def loaded_star(spark, silver, base=None):
    wh = Warehouse.create(spark, new_work_dir(spark, "edge-gold"), base=base)
    GoldLoad(wh, silver).run()
    return wh


def test_edge_silver(spark, edge_raw):
    silver = build_silver(edge_raw).cache()
    assert silver.count() == 8
    total = silver.agg(F.sum("amount_spent")).first()[0]
    assert total == pytest.approx(216.005)
    by_id = {r["transaction_id"]: r for r in silver.collect()}
    assert by_id[3]["age"] == 24  # median 24.5 rounds half to even
    assert by_id[5]["segment"] is None  # the NA token is a missing segment
    assert by_id[2]["segment"] == "unknown" and by_id[2]["gender"] == "unknown"
    assert by_id[7]["transaction_date"] is None and by_id[7]["year"] is None
    assert 8 not in by_id


def test_edge_star_and_queries(spark, edge_raw):
    wh = loaded_star(spark, build_silver(edge_raw))
    counts = wh.row_counts()
    assert [counts[t] for t in ("dim_date", "dim_customer_profile", "dim_location", "dim_payment", "dim_segment")] == [
        7,
        8,
        4,
        3,
        4,
    ]
    star = wh.star()
    assert wide_view(star).agg(F.sum("amount_spent")).first()[0] == Decimal("216.01")
    q1 = [(r[0], r[1]) for r in star_queries.avg_spend_by_segment(star).collect()]
    assert q1 == [(None, Decimal("40.00")), ("Gold", Decimal("30.34")), ("Basic", Decimal("21.67")), ("unknown", Decimal("20.00"))]
    q2 = [(r[0], r[1]) for r in star_queries.top_states_by_spend(star).collect()]
    assert q2 == [("Ohio", Decimal("90.00")), (None, Decimal("50.00")), ("new york", Decimal("40.00")), ("Texas", Decimal("36.01"))]
    q3 = [(r[0], r[1]) for r in star_queries.avg_ticket_by_payment(star).collect()]
    assert q3 == [("Wallet", Decimal("30.34")), ("Card", Decimal("26.67")), ("Other", Decimal("22.50"))]
    q4 = [tuple(r) for r in star_queries.spend_by_month(star).collect()]
    assert q4 == [(2020, 1, Decimal("30.00")), (2020, 3, Decimal("71.01")), (2020, 4, Decimal("55.00")), (None, None, Decimal("60.00"))]
    q5 = [tuple(r) for r in star_queries.spend_by_referral(star).collect()]
    assert q5 == [(0, Decimal("28.75"), 4), (1, Decimal("25.25"), 4)]


def test_edge_star_under_the_extended_profile(spark, edge_raw):
    star = loaded_star(spark, build_silver(edge_raw, EXTENDED_PROFILE)).star()
    assert star.fact.count() == 7
    assert star.fact.agg(F.sum("amount_spent")).first()[0] == Decimal("156.01")
    assert [star.dimension(d.table).count() for d in DIMENSIONS] == [6, 7, 4, 3, 3]

    def spent(column):
        totals = wide_view(star).groupBy(column).agg(F.sum("amount_spent").cast("string").alias("total"))
        return {r[column]: r["total"] for r in totals.collect()}

    assert spent("state_name") == {"unknown": "50.00", "New York": "40.00", "Texas": "36.01", "Ohio": "30.00"}
    assert spent("segment") == {"unknown": "60.00", "Basic": "65.00", "Gold": "31.01"}
    assert spent("referral") == {0: "115.00", 1: "41.01"}


def test_edge_reports(spark, edge_raw):
    silver = build_silver(edge_raw)
    a5 = {r[0]: r[1] for r in reports.mean_by_segment_table(silver).collect()}
    assert a5 == pytest.approx({"unknown": 20.0, "Basic": 65 / 3, "Gold": 30.335})
    a6 = {r[0]: r[1] for r in reports.total_by_payment_table(silver).collect()}
    assert a6 == pytest.approx({"Other": 45.0, "Card": 80.0, "Wallet": 91.005})
    a7 = [(r[0], r[1]) for r in reports.monthly_resample_table(silver).collect()]
    assert [m for m, _ in a7] == [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31), date(2020, 4, 30)]
    assert [t for _, t in a7] == pytest.approx([30.0, 0.0, 71.005, 55.0])
    a8 = [(r[0], r[2]) for r in reports.mean_by_age_group_table(silver).collect()]
    assert [b for b, _ in a8] == ["15-24", "25-34", "35-44", "45-54", "55-64", "65-78"]
    means = [m for _, m in a8]
    assert means[0] == pytest.approx(55 / 3) and means[1] == pytest.approx(1.005) and means[5] == pytest.approx(25.0)
    assert means[2] is None and means[3] is None and means[4] is None


def test_rerun_adds_nothing_and_split_batches_match(spark, edge_raw):
    silver = build_silver(edge_raw).cache()
    wh = loaded_star(spark, silver)
    before = wh.row_counts()
    again = GoldLoad(wh, silver).run().rows_added()
    assert set(again.values()) == {0}
    assert wh.row_counts() == before
    # Two overlapping batches of the same silver give the same queries.
    split = Warehouse.create(spark, new_work_dir(spark, "edge-split"))
    GoldLoad(split, silver.where(F.col("transaction_id") <= 5)).run()
    first_ids = {r["date_id"]: r["full_date"] for r in split.table("dim_date").collect()}
    GoldLoad(split, silver.where(F.col("transaction_id") >= 4)).run()
    for date_id, full_date in first_ids.items():
        assert split.table("dim_date").where(F.col("date_id") == date_id).first()["full_date"] == full_date
    for query in (star_queries.avg_spend_by_segment, star_queries.spend_by_month, star_queries.spend_by_referral):
        assert query(split.star()).collect() == query(wh.star()).collect()


def test_stored_id_keeps_first_amount(spark, edge_raw):
    silver = build_silver(edge_raw)
    wh = loaded_star(spark, silver)
    changed = silver.where(F.col("transaction_id") == 9).withColumn("amount_spent", F.lit(999.0))
    GoldLoad(wh, changed).run()
    amount = wh.table("fact_customer_spending").where(F.col("transaction_id") == 9).collect()
    assert [r["amount_spent"] for r in amount] == [Decimal("5.00")]


def test_conflicting_new_id_rejects_whole_load(spark):
    raw = raw_rows(
        spark,
        [
            ("10", "2021-05-01 10:00:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "10.00"),
            ("10", "2021-05-01 10:00:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "11.00"),
        ],
    )
    wh = Warehouse.create(spark, new_work_dir(spark, "edge-conflict"))
    with pytest.raises(LoadRejected, match="two different fact rows"):
        GoldLoad(wh, build_silver(raw)).run()
    assert set(wh.row_counts().values()) == {0}


def test_too_wide_text_rejects_load(spark):
    raw = raw_rows(
        spark,
        [("11", "2021-05-01 10:00:00", "G" * 21, "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "10.00")],
    )
    wh = Warehouse.create(spark, new_work_dir(spark, "edge-wide"))
    with pytest.raises(LoadRejected, match="gender"):
        GoldLoad(wh, build_silver(raw)).run()
    assert set(wh.row_counts().values()) == {0}


def test_amount_out_of_range_rejects_load(spark):
    raw = raw_rows(
        spark,
        [("12", "2021-05-01 10:00:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "1e12")],
    )
    wh = Warehouse.create(spark, new_work_dir(spark, "edge-range"))
    with pytest.raises(LoadRejected, match="amounts"):
        GoldLoad(wh, build_silver(raw)).run()
    assert set(wh.row_counts().values()) == {0}


def test_silver_failures(spark):
    no_id = raw_rows(
        spark, [(None, "2021-05-01 10:00:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "5")]
    )
    with pytest.raises(Exception, match="no transaction_id"):
        build_silver(no_id).collect()
    no_ages = raw_rows(
        spark, [("1", "2021-05-01 10:00:00", "Male", "NA", "Single", "Ohio", "Gold", "employed", "Card", "1", "5")]
    )
    with pytest.raises(MissingAgesError):
        build_silver(no_ages)


def test_timestamp_keeps_wall_clock_under_any_zone(spark):
    raw = raw_rows(
        spark,
        [("1", "2021-03-14 02:30:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "5")],
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = build_silver(raw).first()["transaction_date"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert ts == datetime(2021, 3, 14, 2, 30)


def test_histogram_constant_and_cents(spark):
    same = spark.createDataFrame([(3.0,)] * 7, "amount_spent double")
    rows = equal_width_histogram(same, "amount_spent", 50).collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5
    assert [r["bin"] for r in rows if r["count"]] == [25]
    cents = [i / 100 for i in range(501)]
    df = spark.createDataFrame([(c,) for c in cents], "amount_spent double")
    got = [r["count"] for r in equal_width_histogram(df, "amount_spent", 50).collect()]
    want, _ = np.histogram(np.array(cents), 50)
    assert got == list(want)


def test_average_rounds_once(spark):
    fact = spark.createDataFrame(
        [(i, 1, Decimal("0.01")) for i in range(10000)] + [(10000 + i, 1, Decimal("0.00")) for i in range(10001)],
        "transaction_id bigint, segment_id bigint, amount_spent decimal(14,2)",
    )
    dim = spark.createDataFrame([(1, "Gold")], "segment_id bigint, segment string")

    class S:
        pass

    star = S()
    star.fact, star.dim_segment = fact, dim
    assert star_queries.avg_spend_by_segment(star).first()["avg_spent"] == Decimal("0.00")


def test_top_states_ties_broken_by_name(spark):
    names = [f"State {c}" for c in "KJIHGFEDCBA"]
    fact = spark.createDataFrame(
        [(i, i + 1, Decimal("10.00")) for i in range(len(names))],
        "transaction_id bigint, location_id bigint, amount_spent decimal(14,2)",
    )
    dim = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "location_id bigint, state_name string")

    class S:
        pass

    star = S()
    star.fact, star.dim_location = fact, dim
    top = [r["state_name"] for r in star_queries.top_states_by_spend(star).collect()]
    assert top == sorted(names)[:10]


def test_csv_short_long_and_quoted_rows(spark, tmp_path):
    # Made-up delivery with a short line, a long line and doubled quotes.
    header = ",".join(RAW_FIELDS)
    text = (
        header
        + "\n"
        + '1,2020-01-01 00:00:00,"Fe""male",30,Single,Ohio,Gold,employed,Card,1,10\n'
        + "2,2020-01-01 00:00:00,Male,30\n"
        + "3,2020-01-01 00:00:00,Male,30,Single,Ohio,Gold,employed,Card,1,10,extra\n"
    )
    path = tmp_path / "odd.csv"
    path.write_text(text)
    rows = {r["Transaction_ID"]: r for r in read_delivered_csv(spark, str(path), landed_at=LANDED).collect()}
    assert rows["1"]["Gender"] == 'Fe"male' and rows["1"]["_corrupt_record"] is None
    assert rows["2"]["Amount_spent"] is None
    assert rows["3"]["_corrupt_record"] is not None


def test_warehouse_tables_in_spark_sql(spark, edge_raw):
    wh = loaded_star(spark, build_silver(edge_raw))
    wh.register_views(prefix="edge_")
    total = spark.sql("SELECT sum(amount_spent) AS t FROM edge_fact_customer_spending").first()["t"]
    assert total == Decimal("216.01")
    wh.create_catalog_tables("edge_catalog")
    joined = spark.sql(
        "SELECT s.segment, count(*) AS n FROM edge_catalog.fact_customer_spending f "
        "JOIN edge_catalog.dim_segment s ON f.segment_id = s.segment_id GROUP BY s.segment"
    )
    assert sum(r["n"] for r in joined.collect()) == 8


@pytest.mark.parametrize(
    "written_before_stop",
    [[], ["dim_date"], ["dim_customer_profile", "dim_segment"], ["dim_date", "dim_customer_profile", "dim_location", "dim_payment", "dim_segment"]],
)
def test_resumed_load_equals_uninterrupted_load(spark, edge_raw, written_before_stop):
    silver = build_silver(edge_raw).cache()
    whole = loaded_star(spark, silver)
    expected = sorted(map(tuple, wide_view(whole.star()).collect()), key=repr)

    wh = Warehouse.create(spark, new_work_dir(spark, "edge-resume"))
    stopped = GoldLoad(wh, silver)
    stopped.validate()
    stopped.append_dimensions(written_before_stop)
    kept = {t: sorted(map(tuple, wh.table(t).collect()), key=repr) for t in written_before_stop}
    GoldLoad(wh, silver).run()
    assert sorted(map(tuple, wide_view(wh.star()).collect()), key=repr) == expected
    for table, rows in kept.items():
        after = set(map(tuple, wh.table(table).collect()))
        assert set(rows) <= after
        assert wh.table(table).count() == whole.table(table).count()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_non_numeric_amount_fails_the_scan(spark, ansi):
    from spendmart.sources.raw import typed_scan

    raw = raw_rows(
        spark, [("1", "2021-05-01 10:00:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "12,50")]
    )
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a double number"):
            typed_scan(raw).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_landing_fails_without_source_and_replaces_bronze(spark, tmp_path):
    from spendmart.plans.raw_profiling import SourceMissingError, land_bronze

    with pytest.raises(SourceMissingError):
        land_bronze(spark, str(tmp_path / "missing.parquet"), str(tmp_path / "bronze"))
    source = str(tmp_path / "raw")
    raw_rows(
        spark, [("1", "2021-05-01 10:00:00", "Male", " 30 ", "Single", "Ohio ", "Gold", "employed", "Card", "1", "")]
    ).write.parquet(source)
    land_bronze(spark, source, str(tmp_path / "bronze"))
    again = land_bronze(spark, source, str(tmp_path / "bronze"))
    rows = again.collect()
    assert len(rows) == 1
    assert rows[0]["Age"] == " 30 " and rows[0]["State_names"] == "Ohio " and rows[0]["Amount_spent"] == ""


def test_repeated_natural_keys_in_stored_star_resolve_to_one_member(spark, tmp_path):
    # A made-up stored star with two null location members and a profile
    # stored twice.
    from spendmart.model import GOLD_SCHEMAS

    base = str(tmp_path)
    tables = {
        "dim_date": [],
        "dim_customer_profile": [(5, "Male", 30, "25-34", "Single", "employed", 1), (9, "Male", 30, "25-34", "Single", "employed", 1)],
        "dim_location": [(3, None), (4, None), (7, "Ohio")],
        "dim_payment": [],
        "dim_segment": [],
        "fact_customer_spending": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, GOLD_SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    raw = raw_rows(
        spark,
        [
            ("21", "2021-05-01 10:00:00", "Male", "30", "Single", None, "Gold", "employed", "Card", "1", "10.00"),
            ("22", "2021-05-02 10:00:00", "Male", "30", "Single", "Ohio", "Gold", "employed", "Card", "1", "11.00"),
        ],
    )
    wh = Warehouse.create(spark, new_work_dir(spark, "edge-repeated"), base=base)
    GoldLoad(wh, build_silver(raw)).run()
    facts = {r["transaction_id"]: r for r in wh.table("fact_customer_spending").collect()}
    assert facts[21]["location_id"] == 3 and facts[22]["location_id"] == 7
    assert facts[21]["customer_profile_id"] == 5 == facts[22]["customer_profile_id"]
    assert wh.table("dim_location").count() == 3


def test_csv_landing_keeps_malformed_lines(spark, tmp_path):
    from spendmart.plans.raw_profiling import land_bronze

    # Made-up delivery: one good line and one with an extra field.
    header = ",".join(RAW_FIELDS)
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "d1.csv").write_text(
        header
        + "\n1,2020-01-01 00:00:00,Male,30,Single,Ohio,Gold,employed,Card,1,10\n"
        + "2,2020-01-01 00:00:00,Male,30,Single,Ohio,Gold,employed,Card,1,10,extra\n"
    )
    bronze = land_bronze(spark, str(landing), str(tmp_path / "bronze"), fmt="csv")
    rows = {r["Transaction_ID"]: r for r in bronze.collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"]["_corrupt_record"] is None and rows["2"]["_corrupt_record"] is not None
    assert rows["1"]["source_file"].endswith("d1.csv")


def test_load_and_queries_without_broadcast_joins(spark, edge_raw):
    """The plans used when no side is small enough to broadcast (sort-merge
    joins on the null-safe keys) give the same star and answers."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        wh = loaded_star(spark, build_silver(edge_raw))
        star = wh.star()
        plan = io_plan(star_queries.spend_by_month(star))
        assert "BroadcastHashJoin" not in plan
        q1 = [(r[0], r[1]) for r in star_queries.avg_spend_by_segment(star).collect()]
        q4 = [tuple(r) for r in star_queries.spend_by_month(star).collect()]
        total = wide_view(star).agg(F.sum("amount_spent")).first()[0]
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert q1 == [(None, Decimal("40.00")), ("Gold", Decimal("30.34")), ("Basic", Decimal("21.67")), ("unknown", Decimal("20.00"))]
    assert q4 == [(2020, 1, Decimal("30.00")), (2020, 3, Decimal("71.01")), (2020, 4, Decimal("55.00")), (None, None, Decimal("60.00"))]
    assert total == Decimal("216.01")


def io_plan(df) -> str:
    """The physical plan Spark prints for ``df``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
