import uuid

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from spendmart.model import GOLD_TABLES
from spendmart.plans.catalog import described_tables, publish_star, published_star
from spendmart.plans.gold import wide_view
from spendmart.plans.star_queries import spend_by_month
from spendmart.session import new_work_dir
from spendmart.sources.warehouse import Star, read_star


def test_publishing_twice_adds_nothing_and_copies_every_row(spark):
    star, name, folder = read_star(spark, data_dir("sf0.01")), f"test_{uuid.uuid4().hex}", new_work_dir(spark, "test-catalog")
    publish_star(spark, star, name, folder)
    first = sorted(described_tables(spark, name).collect())
    publish_star(spark, star, name, folder)
    assert sorted(described_tables(spark, name).collect()) == first
    for table in GOLD_TABLES:
        stored, published = star.table(table), spark.table(f"{name}.{table}")
        assert stored.exceptAll(published).isEmpty() and published.count() == stored.count()
    found = {(r.table_name, r.column_name): r for r in first}
    assert found["dim_location", "state_name"].data_type == "varchar(100)"
    assert found["dim_customer_profile", "gender"].data_type == "varchar(20)"
    assert found["fact_customer_spending", "transaction_id"].position == 1
    assert found["dim_location", "state_name"].null_count == star.dim_location.where("state_name is null").count()


def test_text_longer_than_its_column_fails(spark):
    star = read_star(spark, data_dir("sf0.001"))
    tables = {table: star.table(table) for table in GOLD_TABLES}
    tables["dim_segment"] = star.dim_segment.withColumn("segment", F.repeat(F.lit("x"), 51))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|length"):
        publish_star(spark, Star.from_tables(tables), f"test_{uuid.uuid4().hex}", new_work_dir(spark, "test-catalog"))


def test_queries_by_date_shuffle_no_fact_row(spark):
    star, name = read_star(spark, data_dir("sf0.01")), f"test_{uuid.uuid4().hex}"
    publish_star(spark, star, name, new_work_dir(spark, "test-catalog"))
    published, limit = published_star(spark, name), "spark.sql.autoBroadcastJoinThreshold"

    def shuffles(df):
        return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]

    def rows(df):
        return sorted(df.collect(), key=str)

    before = spark.conf.get(limit)
    try:
        # The test's dates would fit in a broadcast; those of a large star don't.
        spark.conf.set(limit, -1)
        assert not any("date_id" in line for line in shuffles(spend_by_month(published)))
        assert any("date_id" in line for line in shuffles(spend_by_month(star)))
        with_dates = published.fact.join(published.dim_date, "date_id", "left")
        assert not shuffles(with_dates)
    finally:
        spark.conf.set(limit, before)
    assert not shuffles(wide_view(published))
    assert rows(spend_by_month(published)) == rows(spend_by_month(star))
    assert wide_view(published).exceptAll(wide_view(star)).isEmpty()
