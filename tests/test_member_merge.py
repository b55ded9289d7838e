"""Dimension members that name one value in several spellings become one member."""

from datetime import datetime
from decimal import Decimal

from helpers import data_dir
from pyspark.sql import functions as F

from spendmart.model import DIMENSIONS, FACT_TABLE, GOLD_SCHEMAS, GOLD_TABLES
from spendmart.plans.member_merge import merge_members
from spendmart.session import literal_table, new_work_dir
from spendmart.sources.warehouse import Star, read_star


def made_up_star(spark):
    """A small made-up star: Ohio in three spellings, two null states, one profile twice."""
    tables = {name: [] for name in GOLD_TABLES}
    tables["dim_location"] = [(1, "Ohio"), (2, " OHIO "), (3, "ohio"), (4, "Texas"), (5, None), (6, None), (7, "")]
    tables["dim_segment"] = [(1, "Caf\u00e9"), (2, "Cafe\u0301"), (3, "Gold")]
    tables["dim_payment"] = [(1, "Card")]
    tables["dim_date"] = [(1, datetime(2025, 1, 1), 2025, 1, 1, 1)]
    profiles = [{"customer_profile_id": i, "age": 30, "referral": 1, "gender": g} for i, g in ((1, "Male"), (2, "male"), (3, None))]
    tables["dim_customer_profile"] = [tuple(p.get(c) for c in GOLD_SCHEMAS["dim_customer_profile"].names) for p in profiles]
    places = {"date_id": 1, "payment_id": 1, "amount_spent": Decimal("1.50")}
    for number, (location, segment, profile) in enumerate([(2, 2, 2), (2, 3, 1), (1, None, 3), (4, 1, 2), (99, 2, 1)]):
        row = {**places, "transaction_id": number, "location_id": location, "segment_id": segment, "customer_profile_id": profile}
        tables[FACT_TABLE].append(tuple(row[c] for c in GOLD_SCHEMAS[FACT_TABLE].names))
    return Star.from_tables({name: literal_table(spark, rows, GOLD_SCHEMAS[name]) for name, rows in tables.items()})


def test_spellings_merge_into_the_most_used_member(spark):
    star, target = made_up_star(spark), new_work_dir(spark, "test-merge")
    merged = sorted(map(tuple, merge_members(spark, star, target).collect()))
    assert merged == [
        ("dim_customer_profile", 2, 1, 2),
        ("dim_location", 1, 2, 1),
        ("dim_location", 3, 2, 0),
        ("dim_location", 6, 5, 0),
        ("dim_segment", 1, 2, 1),
    ]
    after = read_star(spark, target)
    rows = after.fact.orderBy("transaction_id").select("location_id", "segment_id", "customer_profile_id").collect()
    assert list(map(tuple, rows)) == [(2, 2, 1), (2, 3, 1), (2, None, 3), (4, 2, 1), (99, 2, 1)]
    assert sorted(r[0] for r in after.dim_location.select("location_id").collect()) == [2, 4, 5, 7]


def test_merging_again_changes_nothing(spark):
    star, target = read_star(spark, data_dir("sf0.01")), new_work_dir(spark, "test-merge")
    merged = merge_members(spark, star, target)
    after = read_star(spark, target)
    totals = [F.count("*"), F.sum("amount_spent")]
    assert after.fact.agg(*totals).first() == star.fact.agg(*totals).first()
    for dim in DIMENSIONS:
        gone = merged.where(F.col("dimension") == dim.table).select(F.col("member_id").alias(dim.fact_column))
        assert after.fact.join(gone, dim.fact_column, "left_semi").isEmpty()
    assert merge_members(spark, after, new_work_dir(spark, "test-merge")).isEmpty()
