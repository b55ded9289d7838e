"""Transactions for sharing outside, without anyone standing out by their attributes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.model import DIMENSIONS
from spendmart.operators.dimensions import null_safe_condition
from spendmart.session import new_work_dir
from spendmart.sources.warehouse import Star, read_star

log = logging.getLogger("spendmart.export")

#: Blanked from the last to the first.
PERSONAL = ["year", "state_name", "age_group", "gender", "marital_status", "employee_status", "referral"]
SHARED_AS_IS = ["segment", "payment_method", "amount_spent"]
LEAST_ROWS = 10


def blanking_rounds(groups: DataFrame, least: int = LEAST_ROWS) -> DataFrame:
    """``groups`` (the personal attributes and their number of ``rows``) with the round
    in which each can be exported as ``blanked``; null if it has to be withheld.

    Round k blanks the last k attributes and takes the groups left over from earlier
    rounds whose other attributes are then on ``least`` rows. There are at most as many
    groups as combinations of years, states and the other categories, however many rows."""
    out = groups.withColumn("blanked", F.lit(None).cast("int"))
    for k in range(len(PERSONAL) + 1):
        alike = Window.partitionBy(*PERSONAL[: len(PERSONAL) - k] or [F.lit(0)])
        left = F.sum(F.when(F.col("blanked").isNull(), F.col("rows"))).over(alike)
        out = out.withColumn("left", left).withColumn("blanked", F.coalesce("blanked", F.when(F.col("left") >= least, F.lit(k)))).drop("left")
    return out


def write_anonymised(star: Star, folder: str, least: int = LEAST_ROWS) -> int:
    """Write the star's transactions to ``<folder>/export``, without ids and with personal
    attributes blanked until ``least`` rows share each combination. Returns how many
    rows had to be withheld."""
    rows = star.fact
    for dim in DIMENSIONS:
        wanted = [a for a in dim.attributes if a in PERSONAL + SHARED_AS_IS]
        rows = rows.join(star.dimension(dim.table).select(dim.id_column, *wanted), dim.fact_column, "left")
    rows = rows.select(*PERSONAL, *SHARED_AS_IS)
    groups = blanking_rounds(rows.groupBy(*PERSONAL).agg(F.count(F.lit(1)).alias("rows")), least)
    groups.write.mode("overwrite").parquet(f"{folder}/groups")
    groups = rows.sparkSession.read.schema(groups.schema).parquet(f"{folder}/groups")

    exported = rows.alias("r").join(groups.where("blanked is not null").alias("g"), null_safe_condition("r", "g", PERSONAL))
    shown = [F.when(F.col("g.blanked") < len(PERSONAL) - i, F.col(f"r.{c}")).alias(c) for i, c in enumerate(PERSONAL)]
    exported.select(*shown, *SHARED_AS_IS, "blanked").write.mode("overwrite").parquet(f"{folder}/export")
    withheld = groups.where("blanked is null").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    log.info("withheld %d rows from the export", withheld)
    return withheld


def anonymised_export(spark: SparkSession, folder: str) -> DataFrame:
    """The stored star's transactions as exported."""
    work = new_work_dir(spark, "export")
    write_anonymised(read_star(spark, folder), work)
    return spark.read.parquet(f"{work}/export")


def _round_sql(k: int) -> str:
    """What round ``k`` adds to the rows left by the one before."""
    alike = ", ".join(PERSONAL[: len(PERSONAL) - k]) or "1"
    left = f"count(*) FILTER (WHERE blanked IS NULL) OVER (PARTITION BY {alike})"
    return f"after{k} AS (SELECT * REPLACE (coalesce(blanked, CASE WHEN {left} >= {LEAST_ROWS} THEN {k} END) AS blanked) FROM {f'after{k - 1}' if k else 'before'})"


ANONYMISED_SQL = f"""
WITH before AS (
  SELECT {', '.join(PERSONAL + SHARED_AS_IS)}, NULL::INTEGER AS blanked
  FROM fact_customer_spending LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_customer_profile USING (customer_profile_id)
  LEFT JOIN dim_location USING (location_id) LEFT JOIN dim_payment USING (payment_id) LEFT JOIN dim_segment USING (segment_id)),
{', '.join(_round_sql(k) for k in range(len(PERSONAL) + 1))}
SELECT {', '.join(f'CASE WHEN blanked < {len(PERSONAL) - i} THEN {c} END AS {c}' for i, c in enumerate(PERSONAL))},
       {', '.join(SHARED_AS_IS)}, blanked
FROM after{len(PERSONAL)} WHERE blanked IS NOT NULL
"""
