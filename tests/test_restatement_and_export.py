from datetime import date, datetime
from decimal import Decimal

import pytest
from helpers import assert_same_rows, data_dir, duck_for
from pyspark.sql import functions as F

from spendmart.model import RAW_FIELDS, RAW_SCHEMA
from spendmart.plans.export import ANONYMISED_SQL, LEAST_ROWS, PERSONAL, anonymised_export, write_anonymised
from spendmart.plans.restatement import RESTATED_MONTHS_SQL, monthly_spend_restatement, restated_months
from spendmart.sources.warehouse import Star, read_star


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_months(spark, scale):
    assert_same_rows(monthly_spend_restatement(spark, data_dir(scale)), duck_for(data_dir(scale)), RESTATED_MONTHS_SQL)


def test_a_month_grows_with_each_delivery(spark):
    """Made-up deliveries: an id counts once, with the date and amount of its first file."""

    def delivered(i, ts, amount, name, landed):
        values = {"Transaction_ID": i, "Transaction_date": ts, "Amount_spent": amount}
        return tuple(values.get(c) for c in RAW_FIELDS) + (name, landed)

    january, march = datetime(2031, 1, 20), datetime(2031, 3, 2)
    raw = spark.createDataFrame(
        [
            delivered("-1", "2031-01-05 10:00:00", "2.50", "a", january),
            delivered("-1", None, "1.00", "a", january),
            delivered("-2", "2031-01-06 10:00:00", None, "a", january),
            delivered("-1", "2031-02-05 10:00:00", "9.00", "b", march),
            delivered("-2", "2031-01-06 10:00:00", "4.00", "b", march),
            delivered("-3", "not a date", "4.00", "b", march),
        ],
        RAW_SCHEMA,
    )
    found = restated_months(read_star(spark, data_dir("sf0.001")), raw).where("month_start >= '2031-01-01'")
    assert sorted(found.collect(), key=str) == sorted(
        [
            (date(2031, 1, 1), None, 0, None),
            (date(2031, 1, 1), date(2031, 1, 31), 1, Decimal("2.50")),
            (date(2031, 1, 1), date(2031, 3, 31), 2, Decimal("6.50")),
        ],
        key=str,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_export_equals_its_sql_and_hides_everyone(spark, scale):
    export = anonymised_export(spark, data_dir(scale))
    assert_same_rows(export, duck_for(data_dir(scale)), ANONYMISED_SQL)
    assert export.groupBy(*PERSONAL).count().where(F.col("count") < LEAST_ROWS).isEmpty()


def test_too_few_rows_are_withheld(spark, tmp_path):
    star = read_star(spark, data_dir("sf0.001"))
    few = Star(star.fact.limit(LEAST_ROWS - 1), star.dim_date, star.dim_customer_profile, star.dim_location, star.dim_payment, star.dim_segment)
    assert write_anonymised(few, str(tmp_path)) == LEAST_ROWS - 1
    assert spark.read.parquet(f"{tmp_path}/export").isEmpty()
