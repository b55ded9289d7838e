"""Business queries over the gold star.

Each query joins the fact to one or two dimensions and aggregates. The fact is
first aggregated by its foreign key (partial aggregation on the map side, so
only one small row per key and task is shuffled); the per-key totals are then
joined to the dimension and regrouped by the dimension's text. Small
dimensions are broadcast by Spark's size check; the date dimension, which
grows with the fact, is joined by key after both sides are partitioned on it.

Averages are ``round(sum / count, 2)`` on exact decimals with halves away from
zero: rounding an already rounded decimal average would round twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.plans.sql_text import avg_cents
from spendmart.session import new_work_dir
from spendmart.sources.warehouse import Star, read_star


def _avg_cents(total: str = "total", n: str = "amount_rows"):
    """Exact mean rounded to cents, halves away from zero; null without amounts.

    The operands are narrowed so the quotient keeps 15 decimals before the
    final rounding (Spark would otherwise cut it to 6 and round twice)."""
    quotient = F.col(total).cast("decimal(24,2)") / F.col(n).cast("decimal(12,0)")
    return F.when(F.col(n) > 0, F.round(quotient, 2)).cast("decimal(14,2)")


def _per_key(fact: DataFrame, key: str) -> DataFrame:
    """Fact measures per foreign key: amount total, amount count, row count."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("amount_spent").alias("total"),
        F.count("amount_spent").alias("amount_rows"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def _regroup(per_key: DataFrame, dim: DataFrame, key: str, by) -> DataFrame:
    """Join per-key measures to a dimension and sum them per dimension text."""
    joined = per_key.join(dim.select(key, *by), key, "inner")
    return joined.groupBy(*by).agg(
        F.sum("total").alias("total"),
        F.sum("amount_rows").alias("amount_rows"),
        F.sum("fact_rows").alias("fact_rows"),
    )


def avg_spend_by_segment(star: Star) -> DataFrame:
    """Average spend per segment text, highest first (nulls first), ties by segment."""
    g = _regroup(_per_key(star.fact, "segment_id"), star.dim_segment, "segment_id", ["segment"])
    out = g.select("segment", _avg_cents().alias("avg_spent"))
    return out.orderBy(F.desc_nulls_first("avg_spent"), F.asc_nulls_last("segment"))


def top_states_by_spend(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest total spend, ranked from 1.

    Ties are broken by state text, nulls last; the top-k keeps only ``k``
    rows per partition before the final ordering."""
    g = _regroup(_per_key(star.fact, "location_id"), star.dim_location, "location_id", ["state_name"])
    totals = g.select("state_name", F.col("total").cast("decimal(38,2)").alias("total_spent"))
    order = [F.desc_nulls_first("total_spent"), F.asc_nulls_last("state_name")]
    top = totals.orderBy(*order).limit(k)
    # The window runs over the k kept rows only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.orderBy("rank")


def avg_ticket_by_payment(star: Star) -> DataFrame:
    """Average ticket per payment method text, highest first."""
    g = _regroup(_per_key(star.fact, "payment_id"), star.dim_payment, "payment_id", ["payment_method"])
    out = g.select("payment_method", _avg_cents().alias("avg_ticket"))
    return out.orderBy(F.desc_nulls_first("avg_ticket"), F.asc_nulls_last("payment_method"))


def spend_by_month(star: Star) -> DataFrame:
    """Total spend per calendar year and month; months without rows absent."""
    g = _regroup(_per_key(star.fact, "date_id"), star.dim_date, "date_id", ["year", "month"])
    out = g.select("year", "month", F.col("total").cast("decimal(38,2)").alias("total_spent"))
    return out.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def spend_by_referral(star: Star) -> DataFrame:
    """Average spend and transactions per referral flag."""
    g = _regroup(
        _per_key(star.fact, "customer_profile_id"),
        star.dim_customer_profile,
        "customer_profile_id",
        ["referral"],
    )
    out = g.select("referral", _avg_cents().alias("avg_spent"), F.col("fact_rows").alias("total_transactions"))
    return out.orderBy(F.asc_nulls_last("referral"))


def spend_by_state_month(star: Star) -> DataFrame:
    """Total spend and transactions per state and calendar month.

    The fact is aggregated per (location, date) pair first; the pairs are
    joined to the small location dimension (broadcast) and, by date id, to
    the date dimension."""
    fact = star.fact.where(F.col("location_id").isNotNull() & F.col("date_id").isNotNull())
    pairs = fact.groupBy("location_id", "date_id").agg(
        F.sum("amount_spent").alias("total"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    with_state = pairs.join(star.dim_location.select("location_id", "state_name"), "location_id")
    with_month = with_state.join(star.dim_date.select("date_id", "year", "month"), "date_id")
    g = with_month.groupBy("state_name", "year", "month").agg(
        F.sum("total").cast("decimal(38,2)").alias("total_spent"),
        F.sum("fact_rows").alias("transactions"),
    )
    return g


def spend_by_segment_payment(star: Star) -> DataFrame:
    """Spend measures per (segment, payment method) text pair."""
    fact = star.fact.where(F.col("segment_id").isNotNull() & F.col("payment_id").isNotNull())
    pairs = fact.groupBy("segment_id", "payment_id").agg(
        F.sum("amount_spent").alias("total"),
        F.count("amount_spent").alias("amount_rows"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    joined = pairs.join(star.dim_segment.select("segment_id", "segment"), "segment_id").join(
        star.dim_payment.select("payment_id", "payment_method"), "payment_id"
    )
    g = joined.groupBy("segment", "payment_method").agg(
        F.sum("total").alias("total"),
        F.sum("amount_rows").alias("amount_rows"),
        F.sum("fact_rows").alias("fact_rows"),
    )
    return g.select(
        "segment",
        "payment_method",
        F.col("total").cast("decimal(38,2)").alias("total_spent"),
        _avg_cents().alias("avg_spent"),
        F.col("fact_rows").alias("transactions"),
    )


def spend_by_age_group_referral(star: Star) -> DataFrame:
    """Average spend and transactions per stored age band and referral flag."""
    g = _regroup(
        _per_key(star.fact, "customer_profile_id"),
        star.dim_customer_profile,
        "customer_profile_id",
        ["age_group", "referral"],
    )
    return g.select(
        "age_group", "referral", _avg_cents().alias("avg_spent"), F.col("fact_rows").alias("transactions")
    )


def spend_by_quarter(star: Star) -> DataFrame:
    """Total spend and transactions per calendar year and quarter."""
    g = _regroup(_per_key(star.fact, "date_id"), star.dim_date, "date_id", ["year", "quarter"])
    return g.select(
        "year",
        "quarter",
        F.col("total").cast("decimal(38,2)").alias("total_spent"),
        F.col("fact_rows").alias("transactions"),
    )


def yearly_growth(star: Star) -> DataFrame:
    """Total spend per year with the change against the previous calendar
    year in percent (null without a previous year or with a zero total)."""
    g = _regroup(_per_key(star.fact, "date_id"), star.dim_date, "date_id", ["year"])
    years = g.where(F.col("year").isNotNull()).select(
        "year", F.col("total").cast("decimal(38,2)").alias("total_spent")
    )
    previous = years.select(
        (F.col("year") + 1).alias("year"), F.col("total_spent").alias("previous_total")
    )
    joined = years.join(previous, "year", "left")
    # Narrowed operands keep 14 decimals in the quotient before rounding.
    current, prev = F.col("total_spent").cast("decimal(20,2)"), F.col("previous_total").cast("decimal(20,2)")
    growth = F.when(
        prev.isNotNull() & (prev != 0),
        F.round((current - prev) * F.lit(100) / prev, 2),
    ).cast("decimal(20,2)")
    return joined.select("year", "total_spent", "previous_total", growth.alias("growth_pct")).orderBy("year")


def profile_attribute_measures(star: Star) -> DataFrame:
    """Spend measures per value of gender, marital status, employment status
    and age band."""
    per_profile = _per_key(star.fact, "customer_profile_id").join(
        star.dim_customer_profile, "customer_profile_id"
    )
    attributes = ["gender", "marital_status", "employee_status", "age_group"]
    long = per_profile.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                    for a in attributes
                ]
            )
        ).alias("av"),
        "total",
        "amount_rows",
        "fact_rows",
    ).select("av.attribute", "av.value", "total", "amount_rows", "fact_rows")
    g = long.groupBy("attribute", "value").agg(
        F.sum("total").alias("total"),
        F.sum("amount_rows").alias("amount_rows"),
        F.sum("fact_rows").alias("transactions"),
    )
    return g.select(
        "attribute",
        "value",
        "transactions",
        F.col("total").cast("decimal(38,2)").alias("total_spent"),
        _avg_cents().alias("avg_spent"),
    )


def referral_difference(star: Star, z: float = 1.96) -> DataFrame:
    """Difference in mean amount between referred (1) and other (0)
    customers with a normal confidence interval (Welch standard error)."""
    joined = star.fact.where(F.col("amount_spent").isNotNull()).join(
        star.dim_customer_profile.select("customer_profile_id", "referral"), "customer_profile_id"
    )
    amount = F.col("amount_spent").cast("double")
    g = joined.where(F.col("referral").isin(0, 1)).agg(
        *[
            agg
            for r in (0, 1)
            for agg in (
                F.count_if(F.col("referral") == r).alias(f"n{r}"),
                F.avg(F.when(F.col("referral") == r, amount)).alias(f"mean{r}"),
                F.var_samp(F.when(F.col("referral") == r, amount)).alias(f"v{r}"),
            )
        ]
    )
    diff = F.col("mean1") - F.col("mean0")
    half = F.lit(z) * F.sqrt(F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0"))
    enough = (F.col("n0") >= 2) & (F.col("n1") >= 2)
    return g.select(
        "n0",
        "n1",
        "mean0",
        "mean1",
        diff.alias("diff"),
        F.when(enough, diff - half).alias("ci_low"),
        F.when(enough, diff + half).alias("ci_high"),
    )


# Jobs over a stored star folder.


def segment_avg_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Average spend per transaction for each segment of the stored star, highest first."""
    return avg_spend_by_segment(read_star(spark, star_folder))


def top_states(spark: SparkSession, star_folder: str) -> DataFrame:
    """The ten states with the highest total spend in the stored star, ranked."""
    return top_states_by_spend(read_star(spark, star_folder))


def payment_avg_ticket(spark: SparkSession, star_folder: str) -> DataFrame:
    """Average ticket per payment method in the stored star, highest first."""
    return avg_ticket_by_payment(read_star(spark, star_folder))


def monthly_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Total spend per calendar year and month in the stored star, in date order."""
    return spend_by_month(read_star(spark, star_folder))


def referral_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Average spend and transaction count with and without referral."""
    return spend_by_referral(read_star(spark, star_folder))


def state_month_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Total spend and transactions per state and calendar month."""
    return spend_by_state_month(read_star(spark, star_folder))


def segment_payment_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Spend measures per segment and payment method pair."""
    return spend_by_segment_payment(read_star(spark, star_folder))


def age_group_referral_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Average spend and transactions per age band and referral flag."""
    return spend_by_age_group_referral(read_star(spark, star_folder))


def quarterly_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Total spend and transactions per calendar year and quarter."""
    return spend_by_quarter(read_star(spark, star_folder))


def yearly_spend_growth(spark: SparkSession, star_folder: str) -> DataFrame:
    """Total spend per year with the change against the previous year, in percent."""
    return yearly_growth(read_star(spark, star_folder))


def profile_attribute_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Spend measures per value of gender, marital status, employment status and age band."""
    return profile_attribute_measures(read_star(spark, star_folder))


def referral_uplift(spark: SparkSession, star_folder: str) -> DataFrame:
    """Difference in mean spend of referred and other customers with a 95% interval."""
    return referral_difference(read_star(spark, star_folder))


CUBE_COLUMNS = ("year", "state_name", "segment", "payment_method")


def spend_by_every_level(star: Star) -> DataFrame:
    """Transactions and spend for every subset of year, state, segment and payment
    method. ``level`` names the subset, which tells a null value from a total.

    Fact rows are summed per combination first, so only those sums are expanded
    into the 16 levels."""
    dims = [(star.dim_date, "date_id"), (star.dim_location, "location_id"), (star.dim_segment, "segment_id"), (star.dim_payment, "payment_id")]
    rows = star.fact
    for (dim, key), column in zip(dims, CUBE_COLUMNS):
        rows = rows.join(dim.select(key, column), key, "left")
    sums = rows.groupBy(*CUBE_COLUMNS).agg(F.count("*").alias("n"), F.sum("amount_spent").alias("total"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    cube = sums.cube(*CUBE_COLUMNS).agg(
        level.alias("level"), F.sum("n").alias("transactions"), F.sum("total").cast("decimal(38,2)").alias("total_spent")
    )
    # Without fact rows there is no total either.
    return cube.where("transactions is not null").select("level", *CUBE_COLUMNS, "transactions", "total_spent")


def spend_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The spend cube of the stored star, written as one table for a dashboard."""
    path = f"{new_work_dir(spark, 'spend-cube')}/cube"
    cube = spend_by_every_level(read_star(spark, folder))
    cube.write.parquet(path)
    return spark.read.schema(cube.schema).parquet(path)


# DuckDB SQL stating what the star queries return.

AVG_SPEND_BY_SEGMENT_SQL = f"""
SELECT segment, {avg_cents('total', 'n')} AS avg_spent
FROM (SELECT s.segment, sum(f.amount_spent) AS total, count(f.amount_spent) AS n
      FROM fact_customer_spending f JOIN dim_segment s ON f.segment_id = s.segment_id
      GROUP BY s.segment) g
"""

TOP_STATES_BY_SPEND_SQL = """
SELECT state_name, total_spent, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT state_name, CAST(total AS DECIMAL(38,2)) AS total_spent,
         row_number() OVER (ORDER BY total DESC NULLS FIRST, state_name ASC NULLS LAST) AS rnk
  FROM (SELECT l.state_name, sum(f.amount_spent) AS total
        FROM fact_customer_spending f JOIN dim_location l ON f.location_id = l.location_id
        GROUP BY l.state_name) g) r
WHERE rnk <= 10
"""

AVG_TICKET_BY_PAYMENT_SQL = f"""
SELECT payment_method, {avg_cents('total', 'n')} AS avg_ticket
FROM (SELECT p.payment_method, sum(f.amount_spent) AS total, count(f.amount_spent) AS n
      FROM fact_customer_spending f JOIN dim_payment p ON f.payment_id = p.payment_id
      GROUP BY p.payment_method) g
"""

SPEND_BY_MONTH_SQL = """
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(sum(f.amount_spent) AS DECIMAL(38,2)) AS total_spent
FROM fact_customer_spending f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month
"""

SPEND_BY_REFERRAL_SQL = f"""
SELECT referral, {avg_cents('total', 'n')} AS avg_spent, total_transactions
FROM (SELECT CAST(c.referral AS INTEGER) AS referral, sum(f.amount_spent) AS total, count(f.amount_spent) AS n,
             CAST(count(*) AS BIGINT) AS total_transactions
      FROM fact_customer_spending f JOIN dim_customer_profile c ON f.customer_profile_id = c.customer_profile_id
      GROUP BY c.referral) g
"""

SPEND_BY_STATE_MONTH_SQL = """
SELECT l.state_name, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(sum(f.amount_spent) AS DECIMAL(38,2)) AS total_spent, CAST(count(*) AS BIGINT) AS transactions
FROM fact_customer_spending f
JOIN dim_location l ON f.location_id = l.location_id
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY l.state_name, d.year, d.month
"""

SPEND_BY_SEGMENT_PAYMENT_SQL = f"""
SELECT segment, payment_method, CAST(total AS DECIMAL(38,2)) AS total_spent, {avg_cents('total', 'n')} AS avg_spent,
       transactions
FROM (SELECT s.segment, p.payment_method, sum(f.amount_spent) AS total, count(f.amount_spent) AS n,
             CAST(count(*) AS BIGINT) AS transactions
      FROM fact_customer_spending f
      JOIN dim_segment s ON f.segment_id = s.segment_id
      JOIN dim_payment p ON f.payment_id = p.payment_id
      GROUP BY s.segment, p.payment_method) g
"""

SPEND_BY_AGE_GROUP_REFERRAL_SQL = f"""
SELECT age_group, referral, {avg_cents('total', 'n')} AS avg_spent, transactions
FROM (SELECT c.age_group, CAST(c.referral AS INTEGER) AS referral, sum(f.amount_spent) AS total,
             count(f.amount_spent) AS n, CAST(count(*) AS BIGINT) AS transactions
      FROM fact_customer_spending f JOIN dim_customer_profile c ON f.customer_profile_id = c.customer_profile_id
      GROUP BY c.age_group, c.referral) g
"""

SPEND_BY_QUARTER_SQL = """
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.quarter AS INTEGER) AS quarter,
       CAST(sum(f.amount_spent) AS DECIMAL(38,2)) AS total_spent, CAST(count(*) AS BIGINT) AS transactions
FROM fact_customer_spending f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.quarter
"""

YEARLY_GROWTH_SQL = """
WITH y AS (
  SELECT CAST(d.year AS INTEGER) AS year, sum(f.amount_spent) AS total
  FROM fact_customer_spending f JOIN dim_date d ON f.date_id = d.date_id
  WHERE d.year IS NOT NULL GROUP BY d.year)
SELECT cur.year, CAST(cur.total AS DECIMAL(38,2)) AS total_spent, CAST(prev.total AS DECIMAL(38,2)) AS previous_total,
       CASE WHEN prev.total IS NOT NULL AND prev.total <> 0
            THEN CAST(round(CAST(cur.total - prev.total AS DECIMAL(38,2)) * 100 / CAST(prev.total AS DECIMAL(38,10)), 2)
                      AS DECIMAL(20,2)) END AS growth_pct
FROM y cur LEFT JOIN y prev ON prev.year = cur.year - 1
"""

PROFILE_ATTRIBUTE_MEASURES_SQL = f"""
WITH j AS (
  SELECT c.gender, c.marital_status, c.employee_status, c.age_group, f.amount_spent
  FROM fact_customer_spending f JOIN dim_customer_profile c ON f.customer_profile_id = c.customer_profile_id),
long AS (
  SELECT 'gender' AS attribute, gender AS value, amount_spent FROM j
  UNION ALL SELECT 'marital_status', marital_status, amount_spent FROM j
  UNION ALL SELECT 'employee_status', employee_status, amount_spent FROM j
  UNION ALL SELECT 'age_group', age_group, amount_spent FROM j)
SELECT attribute, value, transactions, CAST(total AS DECIMAL(38,2)) AS total_spent, {avg_cents('total', 'n')} AS avg_spent
FROM (SELECT attribute, value, CAST(count(*) AS BIGINT) AS transactions, sum(amount_spent) AS total,
             count(amount_spent) AS n
      FROM long GROUP BY attribute, value) g
"""

REFERRAL_DIFFERENCE_SQL = """
WITH j AS (
  SELECT c.referral, CAST(f.amount_spent AS DOUBLE) AS a
  FROM fact_customer_spending f JOIN dim_customer_profile c ON f.customer_profile_id = c.customer_profile_id
  WHERE f.amount_spent IS NOT NULL AND c.referral IN (0, 1)),
g AS (
  SELECT count(*) FILTER (WHERE referral = 0) AS n0, count(*) FILTER (WHERE referral = 1) AS n1,
         avg(a) FILTER (WHERE referral = 0) AS mean0, avg(a) FILTER (WHERE referral = 1) AS mean1,
         var_samp(a) FILTER (WHERE referral = 0) AS v0, var_samp(a) FILTER (WHERE referral = 1) AS v1
  FROM j)
SELECT CAST(n0 AS BIGINT) AS n0, CAST(n1 AS BIGINT) AS n1, mean0, mean1, mean1 - mean0 AS diff,
       CASE WHEN n0 >= 2 AND n1 >= 2 THEN (mean1 - mean0) - 1.96 * sqrt(v1 / n1 + v0 / n0) END AS ci_low,
       CASE WHEN n0 >= 2 AND n1 >= 2 THEN (mean1 - mean0) + 1.96 * sqrt(v1 / n1 + v0 / n0) END AS ci_high
FROM g
"""


# Further views of the star: mix, per-year ranking and seasonal growth.


def segment_share_by_month(star: Star) -> DataFrame:
    """Each segment's share of the month's total spend, in percent (rounded
    to two places, halves away from zero). Months are the (year, month) of
    the referenced date; the null-date member forms (null, null)."""
    fact = star.fact.where(F.col("date_id").isNotNull() & F.col("segment_id").isNotNull())
    pairs = fact.groupBy("date_id", "segment_id").agg(F.sum("amount_spent").alias("total"))
    joined = pairs.join(star.dim_date.select("date_id", "year", "month"), "date_id").join(
        star.dim_segment.select("segment_id", "segment"), "segment_id"
    )
    cells = joined.groupBy("year", "month", "segment").agg(F.sum("total").alias("total"))
    # One window partition per month: bounded by the number of segments.
    month = Window.partitionBy("year", "month")
    month_total = F.sum("total").over(month)
    share = F.when(
        month_total != 0,
        F.round(F.col("total").cast("decimal(24,2)") * F.lit(100) / month_total.cast("decimal(24,2)"), 2),
    ).cast("decimal(10,2)")
    return cells.select(
        "year", "month", "segment", F.col("total").cast("decimal(38,2)").alias("total_spent"), share.alias("share_pct")
    )


def top_states_per_year(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest total spend in each calendar year,
    ranked from 1 (ties by state text, nulls last). Years with a null date
    are left out."""
    fact = star.fact.where(F.col("date_id").isNotNull() & F.col("location_id").isNotNull())
    pairs = fact.groupBy("date_id", "location_id").agg(F.sum("amount_spent").alias("total"))
    joined = pairs.join(star.dim_date.select("date_id", "year"), "date_id").join(
        star.dim_location.select("location_id", "state_name"), "location_id"
    )
    totals = joined.where(F.col("year").isNotNull()).groupBy("year", "state_name").agg(F.sum("total").alias("total"))
    # Ranked per year: each window partition holds one year's states.
    per_year = Window.partitionBy("year").orderBy(F.desc_nulls_first("total"), F.asc_nulls_last("state_name"))
    ranked = totals.withColumn("rank", F.row_number().over(per_year).cast("int")).where(F.col("rank") <= k)
    return ranked.select("year", "rank", "state_name", F.col("total").cast("decimal(38,2)").alias("total_spent"))


def same_month_growth(star: Star) -> DataFrame:
    """Total spend per (year, month) with the same month of the previous
    year and the change in percent (null without that month or with a zero
    total there)."""
    g = spend_by_month(star).where(F.col("year").isNotNull())
    prev = g.select(
        (F.col("year") + 1).alias("year"), "month", F.col("total_spent").alias("previous_year_total")
    )
    joined = g.join(prev, ["year", "month"], "left")
    current, before = F.col("total_spent").cast("decimal(20,2)"), F.col("previous_year_total").cast("decimal(20,2)")
    growth = F.when(before.isNotNull() & (before != 0), F.round((current - before) * F.lit(100) / before, 2))
    return joined.select(
        "year", "month", "total_spent", "previous_year_total", growth.cast("decimal(20,2)").alias("growth_pct")
    )


def segment_month_share(spark: SparkSession, star_folder: str) -> DataFrame:
    """Each segment's share of the month's spend in the stored star."""
    return segment_share_by_month(read_star(spark, star_folder))


def state_rank_by_year(spark: SparkSession, star_folder: str) -> DataFrame:
    """The five states with the highest spend in each calendar year."""
    return top_states_per_year(read_star(spark, star_folder))


def monthly_yoy_growth(spark: SparkSession, star_folder: str) -> DataFrame:
    """Spend per month against the same month of the previous year, in percent."""
    return same_month_growth(read_star(spark, star_folder))


SEGMENT_SHARE_BY_MONTH_SQL = """
WITH cells AS (
  SELECT d.year, d.month, s.segment, sum(f.amount_spent) AS total
  FROM fact_customer_spending f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_segment s ON f.segment_id = s.segment_id
  GROUP BY d.year, d.month, s.segment)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, segment,
       CAST(total AS DECIMAL(38,2)) AS total_spent,
       CASE WHEN sum(total) OVER (PARTITION BY year, month) <> 0
            THEN CAST(round(CAST(total AS DECIMAL(24,2)) * 100
                            / CAST(sum(total) OVER (PARTITION BY year, month) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
       END AS share_pct
FROM cells
"""

TOP_STATES_PER_YEAR_SQL = """
SELECT year, CAST(rnk AS INTEGER) AS rank, state_name, CAST(total AS DECIMAL(38,2)) AS total_spent FROM (
  SELECT year, state_name, total,
         row_number() OVER (PARTITION BY year ORDER BY total DESC NULLS FIRST, state_name ASC NULLS LAST) AS rnk
  FROM (SELECT CAST(d.year AS INTEGER) AS year, l.state_name, sum(f.amount_spent) AS total
        FROM fact_customer_spending f
        JOIN dim_date d ON f.date_id = d.date_id
        JOIN dim_location l ON f.location_id = l.location_id
        WHERE d.year IS NOT NULL
        GROUP BY d.year, l.state_name) t) r
WHERE rnk <= 5
"""

SAME_MONTH_GROWTH_SQL = f"""
WITH m AS ({SPEND_BY_MONTH_SQL}), g AS (SELECT * FROM m WHERE year IS NOT NULL)
SELECT cur.year, cur.month, cur.total_spent, prev.total_spent AS previous_year_total,
       CASE WHEN prev.total_spent IS NOT NULL AND prev.total_spent <> 0
            THEN CAST(round(CAST(cur.total_spent - prev.total_spent AS DECIMAL(38,2)) * 100
                            / CAST(prev.total_spent AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END AS growth_pct
FROM g cur LEFT JOIN g prev ON prev.year = cur.year - 1 AND prev.month = cur.month
"""


def spend_by_weekday_hour(star: Star) -> DataFrame:
    """Total spend and transactions per ISO weekday (1 = Monday) and hour of
    the transaction time, the data of a weekly spending heat map. Rows with
    a null date are left out."""
    per_date = star.fact.where(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.sum("amount_spent").alias("total"), F.count(F.lit(1)).alias("n")
    )
    dated = per_date.join(star.dim_date.select("date_id", "full_date"), "date_id").where(
        F.col("full_date").isNotNull()
    )
    keyed = dated.select(
        (F.weekday("full_date") + 1).cast("int").alias("weekday"),
        F.hour("full_date").cast("int").alias("hour"),
        "total",
        "n",
    )
    return keyed.groupBy("weekday", "hour").agg(
        F.sum("total").cast("decimal(38,2)").alias("total_spent"), F.sum("n").cast("bigint").alias("transactions")
    )


def weekday_hour_spend(spark: SparkSession, star_folder: str) -> DataFrame:
    """Spend and transactions per ISO weekday and hour of the transaction time."""
    return spend_by_weekday_hour(read_star(spark, star_folder))


SPEND_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(d.full_date) AS INTEGER) AS weekday, CAST(hour(d.full_date) AS INTEGER) AS hour,
       CAST(sum(f.amount_spent) AS DECIMAL(38,2)) AS total_spent, CAST(count(*) AS BIGINT) AS transactions
FROM fact_customer_spending f JOIN dim_date d ON f.date_id = d.date_id
WHERE d.full_date IS NOT NULL
GROUP BY 1, 2
"""


def profiles_first_seen(star: Star) -> DataFrame:
    """Customer profiles by the calendar month of their first dated fact row,
    with the running total of profiles seen so far. Profiles whose fact rows
    all lack a date are left out."""
    pairs = star.fact.where(F.col("customer_profile_id").isNotNull() & F.col("date_id").isNotNull()).select(
        "customer_profile_id", "date_id"
    )
    dated = pairs.join(star.dim_date.select("date_id", "full_date"), "date_id").where(F.col("full_date").isNotNull())
    first = dated.groupBy("customer_profile_id").agg(F.min("full_date").alias("first_seen"))
    per_month = first.groupBy(
        F.year("first_seen").alias("year"), F.month("first_seen").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_profiles"))
    # The running total runs over one row per month.
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "year",
        "month",
        "new_profiles",
        F.sum("new_profiles").over(running).cast("bigint").alias("profiles_so_far"),
    )


def new_profiles_by_month(spark: SparkSession, star_folder: str) -> DataFrame:
    """Customer profiles first seen per month in the stored star, with the running total."""
    return profiles_first_seen(read_star(spark, star_folder))


PROFILES_FIRST_SEEN_SQL = """
WITH first AS (
  SELECT f.customer_profile_id, min(d.full_date) AS first_seen
  FROM fact_customer_spending f JOIN dim_date d ON f.date_id = d.date_id
  WHERE f.customer_profile_id IS NOT NULL AND d.full_date IS NOT NULL
  GROUP BY f.customer_profile_id),
m AS (SELECT CAST(year(first_seen) AS INTEGER) AS year, CAST(month(first_seen) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS new_profiles FROM first GROUP BY 1, 2)
SELECT year, month, new_profiles,
       CAST(sum(new_profiles) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS profiles_so_far
FROM m
"""


def payment_share_by_state(star: Star) -> DataFrame:
    """Each payment method's share of the state's total spend, in percent
    (rounded to two places, halves away from zero); state and payment texts
    compared exactly, null members forming their own groups."""
    fact = star.fact.where(F.col("location_id").isNotNull() & F.col("payment_id").isNotNull())
    pairs = fact.groupBy("location_id", "payment_id").agg(F.sum("amount_spent").alias("total"))
    joined = pairs.join(star.dim_location.select("location_id", "state_name"), "location_id").join(
        star.dim_payment.select("payment_id", "payment_method"), "payment_id"
    )
    cells = joined.groupBy("state_name", "payment_method").agg(F.sum("total").alias("total"))
    # One window partition per state: bounded by the number of payment methods.
    state_total = F.sum("total").over(Window.partitionBy("state_name"))
    share = F.when(
        state_total != 0,
        F.round(F.col("total").cast("decimal(24,2)") * F.lit(100) / state_total.cast("decimal(24,2)"), 2),
    ).cast("decimal(10,2)")
    return cells.select(
        "state_name", "payment_method", F.col("total").cast("decimal(38,2)").alias("total_spent"), share.alias("share_pct")
    )


def payment_mix_by_state(spark: SparkSession, star_folder: str) -> DataFrame:
    """Each payment method's share of spend within each state of the stored star."""
    return payment_share_by_state(read_star(spark, star_folder))


PAYMENT_SHARE_BY_STATE_SQL = """
WITH cells AS (
  SELECT l.state_name, p.payment_method, sum(f.amount_spent) AS total
  FROM fact_customer_spending f
  JOIN dim_location l ON f.location_id = l.location_id
  JOIN dim_payment p ON f.payment_id = p.payment_id
  GROUP BY l.state_name, p.payment_method)
SELECT state_name, payment_method, CAST(total AS DECIMAL(38,2)) AS total_spent,
       CASE WHEN sum(total) OVER (PARTITION BY state_name) <> 0
            THEN CAST(round(CAST(total AS DECIMAL(24,2)) * 100
                            / CAST(sum(total) OVER (PARTITION BY state_name) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
       END AS share_pct
FROM cells
"""

SPEND_BY_EVERY_LEVEL_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(d.year) = 0 THEN 'year' END, CASE WHEN grouping(l.state_name) = 0 THEN 'state_name' END,
                 CASE WHEN grouping(s.segment) = 0 THEN 'segment' END,
                 CASE WHEN grouping(p.payment_method) = 0 THEN 'payment_method' END) AS level,
       d.year, l.state_name, s.segment, p.payment_method,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(f.amount_spent) AS DECIMAL(38,2)) AS total_spent
FROM fact_customer_spending f
LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_location l USING (location_id)
LEFT JOIN dim_segment s USING (segment_id) LEFT JOIN dim_payment p USING (payment_id)
GROUP BY CUBE (d.year, l.state_name, s.segment, p.payment_method)
"""
