"""Silver follows the raw table, and text that is not a number, date or record
doesn't get into it. All rows and files are made up for the tests."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendmart.functions.parsing import parse_integer, parse_number, parse_timestamp, to_cents
from spendmart.model import MISSING_TOKENS, RAW_FIELDS, RAW_SCHEMA
from spendmart.plans.gold import constraint_report, orphan_references, unreferenced_members
from spendmart.plans.silver import build_silver, silver_build, silver_table
from spendmart.sources.raw import read_delivered_csv
from spendmart.sources.warehouse import Warehouse

LANDED = datetime(2025, 3, 1)


def record(number, amount="10.00", **values):
    row = dict(zip(RAW_FIELDS, [str(number), "2025-02-28 10:00:00", "Female", "34", "Single", "Ohio", "Basic", "employed", "Cash", "1", amount]))
    return (*(row | values).values(), "landing/a.csv", LANDED)


def deliver(spark, folder, records, mode="append"):
    spark.createDataFrame(records, RAW_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/spend_raw.parquet")


def ids(df):
    return {r["transaction_id"] for r in df.select("transaction_id").collect()}


def test_silver_follows_a_replaced_file(spark, tmp_path):
    deliver(spark, tmp_path / "first", [record(1)])
    deliver(spark, tmp_path / "second", [record(7), record(8)])
    raw = tmp_path / "raw" / "spend_raw.parquet"
    raw.mkdir(parents=True)
    for name, expected in (("first", {1}), ("second", {7, 8})):
        [part] = (tmp_path / name / "spend_raw.parquet").glob("part-*")
        shutil.copyfile(part, raw / "part-0.parquet")
        assert ids(silver_table(spark, str(tmp_path / "raw"))) == expected


def csv_file(tmp_path, *lines):
    path = tmp_path / "delivery.csv"
    path.write_text("\n".join([",".join(RAW_FIELDS), *lines]) + "\n")
    return str(path)


GOOD = "1,2025-02-28 10:00:00,Female,34,Single,Ohio,Basic,employed,Cash,1,10.00"


def test_a_line_with_too_many_fields_fails_silver(spark, tmp_path):
    path = csv_file(tmp_path, GOOD, GOOD.replace("Ohio", "Ohio, USA"))
    with pytest.raises(Exception, match="can't be split into its fields"):
        build_silver(read_delivered_csv(spark, path, landed_at=LANDED)).collect()


def test_a_short_line_and_quoted_commas_are_kept(spark, tmp_path):
    path = csv_file(tmp_path, GOOD.replace("Ohio", '"Ohio, ""USA"""'), "2" + GOOD[1:].rsplit(",", 1)[0])
    rows = build_silver(read_delivered_csv(spark, path, landed_at=LANDED)).collect()
    assert [(r["transaction_id"], r["state_name"]) for r in rows] == [(1, 'Ohio, "USA"')]


def test_a_quoted_line_break_stays_in_its_field(spark, tmp_path):
    path = csv_file(tmp_path, GOOD.replace("employed", '"employed,\npart time"'))
    [row] = build_silver(read_delivered_csv(spark, path, landed_at=LANDED)).collect()
    assert row["employee_status"] == "employed,\npart time"


@pytest.mark.parametrize("text", ["Infinity", "inf", "12.5d", "7f", "0x1p3", "1,204.50", "12.5\n"])
def test_text_that_is_no_number_fails(spark, text):
    with pytest.raises(Exception, match="not a double number"):
        spark.createDataFrame([(text,)], "t string").select(parse_number("t")).collect()


def test_missing_tokens_are_no_numbers(spark):
    tokens = spark.createDataFrame([(t,) for t in MISSING_TOKENS], "t string")
    assert tokens.where(parse_number("t").isNotNull() | parse_integer("t").isNotNull()).isEmpty()


def test_a_number_text_is_parsed_once(spark, capsys):
    spark.createDataFrame([("1",)], "t string").select(parse_number("t")).explain()
    assert capsys.readouterr().out.count("try_cast(t#") == 1


def test_numbers_dates_and_cents(spark):
    texts = ["12.5", "-3", "1.2345e3", ".5", "7.", "nan", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in found] == [12.5, -3.0, 1234.5, 0.5, 7.0, None, None]
    dates = spark.createDataFrame([("2021-01-01 10:00:00",), ("2021-01-01 10:00:00\n",)], "t string")
    assert [r[0] for r in dates.select(parse_timestamp("t")).collect()] == [datetime(2021, 1, 1, 10), None]
    amounts = spark.createDataFrame([(999999999999.996,), (999999999999.99,)], "a double")
    assert [str(r[0]) for r in amounts.select(to_cents("a")).collect()] == ["None", "999999999999.99"]


def test_broken_references_are_reported(spark, tmp_path):
    """One fact row points to a missing segment, one id is there twice, and one
    payment member is not used."""
    star = Warehouse.create(spark, str(tmp_path / "star"))
    star.append("dim_segment", spark.createDataFrame([(1, "Gold")], "segment_id long, segment string"))
    star.append("dim_payment", spark.createDataFrame([(5, "Cash")], "payment_id long, payment_method string"))
    fact = star.table("fact_customer_spending")
    rows = [(10, 1), (11, 2), (12, 1), (12, 1)]
    facts = spark.createDataFrame(rows, "transaction_id long, segment_id long")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in fact.schema.fields if f.name not in facts.columns]
    star.append("fact_customer_spending", facts.select("*", *missing).select(*fact.columns))
    assert [tuple(r) for r in orphan_references(star.star()).collect()] == [(11, "segment_id", 2)]
    assert [tuple(r) for r in unreferenced_members(star.star()).collect()] == [("dim_payment", 5)]
    found = {(r["table_name"], r["rule"]): r["violations"] for r in constraint_report(star.star()).collect() if r["violations"]}
    assert found == {("fact_customer_spending", "fk_segment_id"): 1, ("fact_customer_spending", "pk_duplicate"): 2}
