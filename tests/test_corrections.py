from datetime import datetime

from spendmart.model import RAW_SCHEMA
from spendmart.plans.corrections import correct_star
from spendmart.session import new_work_dir
from spendmart.sources.warehouse import Warehouse


def made_up(spark, day, rows):
    """Made-up records (id, state, amount) of one file that landed on that day of March."""
    fixed = ("2025-02-01 10:00:00", "Male", "30", "Single"), ("Gold", "employed", "Card", "1")
    records = [(i, *fixed[0], state, *fixed[1], amount, f"{day}.csv", datetime(2025, 3, day)) for i, state, amount in rows]
    return spark.createDataFrame(records, RAW_SCHEMA)


def found(df):
    return {r.transaction_id: (r.state_name, str(r.amount_spent), r.outcome) for r in df.collect()}


def test_latest_versions_replace_stored_rows(spark):
    work = new_work_dir(spark, "test-corrections")
    empty = Warehouse.create(spark, f"{work}/empty").star()
    first = made_up(spark, 1, [("1", "Ohio", "1.00"), ("2", "Ohio", "2.00"), ("3", None, "3.00"), ("4", "Ohio", "4.00"), ("8", "Ohio", "8.00")])
    assert {r[2] for r in found(correct_star(spark, empty, first, f"{work}/first")).values()} == {"added"}
    star = Warehouse(spark, f"{work}/first/star").star()
    # 1 changes twice, 2 and 3 come again unchanged, 4 has two versions in one file,
    # 5 is new, one record has no id, 8 is not delivered again.
    again = made_up(spark, 2, [("1", "Texas", "1.00"), ("2", "Ohio", "2.00"), ("3", None, "3.00"), ("4", "Ohio", "5.00"), ("4", "Ohio", "6.00"), (None, "Ohio", "7.00")])
    raw = again.union(made_up(spark, 3, [("1", "Utah", "1.50"), ("5", "Texas", "5.00"), ("2", "Ohio", None)]))
    expected = {
        1: ("Utah", "1.50", "replaced"),
        2: ("Ohio", "2.00", "kept"),
        3: (None, "3.00", "kept"),
        4: ("Ohio", "4.00", "kept"),
        5: ("Texas", "5.00", "added"),
        8: ("Ohio", "8.00", "kept"),
    }
    assert found(correct_star(spark, star, raw, f"{work}/second")) == expected
    assert [(r.transaction_id, r.state_name) for r in spark.read.parquet(f"{work}/second/history").collect()] == [(1, "Ohio")]
    assert spark.read.parquet(f"{work}/second/quarantine/without_id").count() == 1
    assert spark.read.parquet(f"{work}/second/quarantine/conflicting").count() == 2
    corrected = Warehouse(spark, f"{work}/second/star").star()
    assert {r[2] for r in found(correct_star(spark, corrected, raw, f"{work}/third")).values()} == {"kept"}
