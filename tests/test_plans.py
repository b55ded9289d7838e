"""Physical plans: column pruning at the scan, no Python evaluation in the
hot paths, partial aggregation before shuffles, no single-partition step over
raw or fact rows."""

import contextlib
import io
import re

import pytest
from helpers import data_dir

from spendmart.model import PROFILES
from spendmart.plans import gold, gold_jobs, star_queries
from spendmart.plans.corrections import latest_deliveries
from spendmart.plans.silver import build_silver, raw_ages
from spendmart.sources.raw import read_spend_raw
from spendmart.sources.warehouse import Warehouse


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_star_query_reads_only_needed_fact_columns(spark, folder):
    text = formatted(star_queries.segment_avg_spend(spark, folder))
    assert "ReadSchema: struct<segment_id:bigint,amount_spent:decimal(14,2)>" in text
    assert "partial_sum" in text
    assert "EvalPython" not in text


def test_silver_plan_is_jvm_only_with_map_side_dedup(spark, folder):
    silver = build_silver(read_spend_raw(spark, folder))
    text = formatted(silver)
    assert "EvalPython" not in text
    assert "SinglePartition" not in text
    # Deduplication aggregates on the map side before its shuffle.
    assert text.count("HashAggregate") >= 2


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_cleaning_is_short_enough_to_be_compiled(spark, folder, profile):
    """The JVM only interprets methods of more than 8000 bytecodes, which takes several times as long."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            build_silver(read_spend_raw(spark, folder), profile).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", buf.getvalue())]
    assert sizes and max(sizes) < 8000


def test_fact_rows_have_no_single_partition_step(spark, folder):
    rows = gold.fact_rows(build_silver(read_spend_raw(spark, folder)))
    text = formatted(rows)
    assert "SinglePartition" not in text
    assert "EvalPython" not in text


def test_a_load_shuffles_no_fact_row_for_a_small_dimension(spark, folder, tmp_path):
    load = gold.GoldLoad(Warehouse.create(spark, str(tmp_path), base=folder), build_silver(read_spend_raw(spark, folder)))
    load.stage()
    text = formatted(load.new_facts(spark.read.parquet(f"{load.stage_root}/_fact_rows")))
    shuffles = [node for node in text.split("\n\n") if re.match(r"\(\d+\) Exchange", node)]
    assert shuffles
    for key in ("state_name", "payment_method", "segment", "gender"):
        moved = [s for s in shuffles if f"hashpartitioning({key}" in s or f"hashpartitioning(coalesce({key}" in s]
        assert not any("transaction_id" in s.split("Arguments")[0] for s in moved), moved


def test_a_load_shuffles_fact_rows_without_their_texts(spark, folder, tmp_path):
    load = gold.GoldLoad(Warehouse.create(spark, str(tmp_path), base=folder), build_silver(read_spend_raw(spark, folder)))
    load.stage()
    text = formatted(load.new_facts(spark.read.parquet(f"{load.stage_root}/_fact_rows")))
    moved = [node.split("Arguments")[0] for node in text.split("\n\n") if re.match(r"\(\d+\) Exchange", node)]
    rows = [columns for columns in moved if "transaction_id" in columns and "amount_spent" in columns]
    assert rows
    assert not any(name in columns for columns in rows for name in ("state_name", "payment_method", "gender", "age_group"))


@pytest.fixture
def no_table_is_small(spark):
    """As with large tables, Spark broadcasts nothing by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def moved_columns(df) -> list[list[str]]:
    """The columns that each shuffle of a plan moves."""
    nodes = [node for node in formatted(df).split("\n\n") if re.match(r"\(\d+\) Exchange", node)]
    return [re.findall(r"(\w+)#", node.split("Arguments")[0]) for node in nodes]


def staged_load(spark, folder, tmp_path):
    load = gold.GoldLoad(Warehouse.create(spark, str(tmp_path), base=folder), build_silver(read_spend_raw(spark, folder)))
    load.stage()
    return load.new_facts(spark.read.parquet(f"{load.stage_root}/_fact_rows"))


def test_a_large_load_shuffles_fact_rows_without_their_texts(spark, folder, tmp_path, no_table_is_small):
    rows = [columns for columns in moved_columns(staged_load(spark, folder, tmp_path)) if {"transaction_id", "amount_spent"} <= set(columns)]
    assert len(rows) == 2
    assert not any({"state_name", "payment_method", "gender", "age_group"} & set(columns) for columns in rows)


def test_a_large_load_shuffles_stored_ids_once(spark, folder, tmp_path, no_table_is_small):
    # One shuffle of the stored ids and one of the delivered ones.
    assert moved_columns(staged_load(spark, folder, tmp_path)).count(["transaction_id"]) == 2


def test_a_resumed_load_reads_silver_where_it_lies(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(gold_jobs, "new_work_dir", lambda _, name: str(tmp_path / name))
    gold_jobs.gold_load_resume(spark, folder)
    staged = [{p.name for p in load.iterdir()} for load in tmp_path.glob("gold-resume/_staging/*")]
    assert len(staged) == 2
    assert not any("_fact_rows" in names for names in staged)


def test_latest_deliveries_are_found_with_one_shuffle(spark, folder, no_table_is_small):
    assert len(moved_columns(latest_deliveries(read_spend_raw(spark, folder)))) == 1


def test_ages_are_parsed_once_per_text(spark, folder):
    text = formatted(raw_ages(read_spend_raw(spark, folder)))
    assert re.findall(r"Keys \[1\]: \[(\w+)#", text)[0] == "Age"
    assert "ReadSchema: struct<Age:string>" in text
