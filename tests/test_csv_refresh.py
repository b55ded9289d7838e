"""Delivered CSV files on their way to the star, against Python's CSV reader and DuckDB."""

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pandas as pd
from helpers import assert_same_rows, data_dir, duck_for

from spendmart.model import MISSING_TOKENS, NUMBER_PATTERN, RAW_FIELDS
from spendmart.plans.csv_refresh import csv_delivery_refresh, land_csv_files
from spendmart.plans.sql_text import FACT_ROWS_SQL

HEADER = ",".join(RAW_FIELDS)
GOOD = "1,2025-02-28 10:00:00,Female,34,Single,Ohio,Basic,employed,Cash,1,10.00"
FILES = "source_file string, landed_at timestamp_ntz, content string"


def landed(spark, tmp_path, **contents):
    files = spark.createDataFrame([(name, None, text) for name, text in contents.items()], FILES)
    bronze = land_csv_files(files, str(tmp_path)).collect()
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    return bronze, {(r["source_file"], r["record"]): r["reason"] for r in quarantine}


def test_fields_follow_the_header(spark, tmp_path):
    """Texts made up for the test: other orders, line ends and quotes."""
    turned = ",".join(reversed(RAW_FIELDS))
    bronze, quarantine = landed(
        spark,
        tmp_path,
        plain=f"{HEADER}\n{GOOD}\n\n{GOOD.replace('1,', '2,', 1)}",
        turned=f"{turned}\r\n{','.join(reversed(GOOD.replace('1,', '3,', 1).split(',')))}\r\n\r\n",
        quoted=f'"Transaction_ID"{HEADER[14:]}\n4,,"a ""b"", \x02n\r\nc","",NA,\n',
    )
    rows = {r["Transaction_ID"]: r for r in bronze}
    assert not quarantine and set(rows) == {"1", "2", "3", "4"}
    for i in "123":
        assert [rows[i][name] for name in RAW_FIELDS] == [i, *GOOD.split(",")[1:]]
    assert [rows["4"][name] for name in RAW_FIELDS] == ["4", None, 'a "b", \x02n\r\nc', "", "NA"] + [None] * 6


def test_broken_records_are_set_aside(spark, tmp_path):
    """Texts made up for the test, with every kind of flaw."""
    extra, junk, no_id = GOOD.replace("Ohio", "Ohio, USA"), GOOD.replace("10.00", '"1,204.50"'), GOOD[1:]
    open_quote = '5,"never closed\n' + GOOD
    bronze, quarantine = landed(
        spark,
        tmp_path,
        flawed="\n".join([HEADER, GOOD, extra, junk, no_id, open_quote]),
        headerless=f"{GOOD}\n{GOOD}\n",
        twice=f"{HEADER.replace('Age', 'Gender')}\n{GOOD}",
        empty="",
    )
    assert [r["Transaction_ID"] for r in bronze] == ["1"]
    assert quarantine == {
        ("flawed", extra): "more fields than the header",
        ("flawed", junk): "Amount_spent is not a number",
        ("flawed", no_id): "amount without an id",
        ("flawed", open_quote): "quote not closed",
        ("headerless", GOOD): "file without a header",
        ("twice", HEADER.replace("Age", "Gender")): "file without a header",
        ("twice", GOOD): "file without a header",
    }
    whole = {r["source_file"]: r["records"] for r in spark.read.parquet(str(tmp_path / "files_without_header")).collect()}
    assert whole == {"headerless": 2, "twice": 2, "empty": 0}


def plain_records(content):
    """The sound records of a file, by Python's CSV reader."""
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    if not rows or sorted(rows[0]) != sorted(RAW_FIELDS):
        return
    for row in rows[1:]:
        record = dict(zip(rows[0], row))
        present = {k: v for k, v in record.items() if v and v not in MISSING_TOKENS}
        numbers = [present.get(k, "0") for k in ("Transaction_ID", "Age", "Referral", "Amount_spent")]
        sound = all(re.match(NUMBER_PATTERN.replace(r"\z", r"\Z"), n) for n in numbers)
        if len(row) <= len(RAW_FIELDS) and sound and ("Transaction_ID" in present or "Amount_spent" not in present):
            yield tuple(record.get(name) for name in RAW_FIELDS)


def test_refresh_adds_the_rows_of_all_sound_records(spark):
    folder = data_dir("sf0.01")
    con = duck_for(folder)
    files = con.execute(f"SELECT source_file, content FROM read_parquet('{folder}/delivery_csv.parquet')").fetchall()
    records = pd.DataFrame([r for _, content in files for r in plain_records(content)], columns=RAW_FIELDS, dtype="string")
    con.execute("DROP VIEW spend_raw")
    con.register("records", records)
    con.execute("CREATE VIEW spend_raw AS SELECT * FROM records")
    added = f"SELECT * FROM ({FACT_ROWS_SQL}) f WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending)"
    found = csv_delivery_refresh(spark, folder)
    assert_same_rows(found, con, added)
    assert Counter(found.columns)["transaction_id"] == 1 and found.count() > 1000


def test_texts_are_split_once_for_sound_and_broken_records(spark, tmp_path):
    # A made-up file; the id of its second record is no number.
    rest = "2025-01-05 10:00:00,Male,30,Single,Ohio,Gold,employed,Card,1,10.00"
    content = "\n".join([",".join(RAW_FIELDS), f"1,{rest}", f"one,{rest}"])
    files = spark.createDataFrame([("a.csv", datetime(2025, 3, 1), content)], "source_file string, landed_at timestamp_ntz, content string")
    bronze = land_csv_files(files, str(tmp_path))
    assert [r["Transaction_ID"] for r in bronze.collect()] == ["1"]
    records = spark.read.parquet(f"{tmp_path}/_records").select("record", "reason").collect()
    assert sorted(map(tuple, records), key=str) == sorted([(None, None), (f"one,{rest}", "Transaction_ID is not a number")], key=str)
