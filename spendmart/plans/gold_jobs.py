"""Gold jobs over a folder holding the raw table and a stored star.

Loads never write into that folder: each run creates a warehouse in the
session's work folder that reads the stored star in place and receives the
appended rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.bands import age_group
from spendmart.model import DIM_DATE, DIMENSIONS, EXTENDED_PROFILE, GOLD_TABLES, TEXT_WIDTHS
from spendmart.operators.dimensions import new_members_with_ids
from spendmart.plans import star_queries
from spendmart.plans.gold import (
    GoldLoad,
    conflicting_ids,
    constraint_report,
    date_members,
    fact_rows,
    members,
    members_with_rows,
    orphan_references,
    profile_members,
    reloaded_transactions,
    unreferenced_members,
    wide_view,
)
from spendmart.plans.raw_profiling import bronze_land
from spendmart.plans.silver import run_silver, silver_table
from spendmart.plans.sql_text import (
    FACT_ROWS_SQL,
    LOADED_WIDE_SQL,
    SILVER_EXTENDED_ROWS_SQL,
    SILVER_ROWS_SQL,
    WIDE_VIEW_SQL,
    age_band,
    avg_cents,
    fact_rows_sql,
    over_silver,
)
from spendmart.session import literal_table, new_work_dir
from spendmart.sources.warehouse import Warehouse, read_star


def _silver_with_bands(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder).withColumn("age_group", age_group("age"))


def fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows a load would write from silver (natural attributes, cents)."""
    return fact_rows(silver_table(spark, folder))


def dim_date_members(spark: SparkSession, folder: str) -> DataFrame:
    """One date member per distinct silver timestamp, with calendar parts."""
    return date_members(silver_table(spark, folder), "transaction_date")


def dim_customer_profile_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer profiles in silver."""
    return profile_members(_silver_with_bands(spark, folder))


def dim_location_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver state names (null included) with their silver row counts."""
    return members_with_rows(silver_table(spark, folder), "state_name")


def dim_payment_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver payment methods (null included) with their silver row counts."""
    return members_with_rows(silver_table(spark, folder), "payment_method")


def dim_segment_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver segments (null included) with their silver row counts."""
    return members_with_rows(silver_table(spark, folder), "segment")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The stored date dimension extended with silver's new timestamps; new
    members get unique ids above every stored id."""
    stored = read_star(spark, folder).dim_date
    candidates = date_members(silver_table(spark, folder), "transaction_date")
    fresh = new_members_with_ids(candidates, stored, DIM_DATE)
    path = f"{new_work_dir(spark, 'date-keys')}/new_members"
    fresh.write.parquet(path)
    fresh = spark.read.schema(fresh.schema).parquet(path)
    return stored.select("date_id", "full_date", F.lit(False).alias("is_new")).unionByName(
        fresh.select("date_id", "full_date", F.lit(True).alias("is_new"))
    )


def dimension_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Append unseen members to each stored dimension (stored rows untouched)
    and report how many were added and the rows after."""
    wh = Warehouse.create(spark, new_work_dir(spark, "dims"), base=folder)
    rows = fact_rows(silver_table(spark, folder))
    report = []
    for dim in DIMENSIONS:
        stored = wh.table(dim.table)
        before = stored.count()
        staged = f"{wh.root}/_staging/{dim.table}"
        new_members_with_ids(members(rows, dim), stored, dim).write.mode("overwrite").parquet(staged)
        fresh = spark.read.parquet(staged)
        wh.append(dim.table, fresh)
        added = fresh.count()
        report.append((dim.table, added, before + added))
    return literal_table(spark, report, "dimension string, new_members bigint, rows_after bigint")


def _load_into(spark: SparkSession, folder: str, base: str | None, profile=None) -> Warehouse:
    wh = Warehouse.create(spark, new_work_dir(spark, "gold"), base=base)
    silver = silver_table(spark, folder, profile) if profile else silver_table(spark, folder)
    GoldLoad(wh, silver, stored=True).run()
    return wh


def gold_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver into an empty star; fact rows read back through the dimensions."""
    return wide_view(_load_into(spark, folder, None).star())


def gold_initial_load_extended(spark: SparkSession, folder: str) -> DataFrame:
    """As the initial load, from silver under the extended cleaning profile."""
    return wide_view(_load_into(spark, folder, None, EXTENDED_PROFILE).star())


def gold_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only load of silver into the stored star; every fact row after
    the load, read back through the dimensions."""
    return wide_view(_load_into(spark, folder, folder).star())


def gold_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load twice with the same silver; the second run adds nothing."""
    wh = _load_into(spark, folder, folder)
    second = GoldLoad(wh, silver_table(spark, folder), stored=True).run().rows_added()
    after = wh.row_counts()
    rows = [(name, int(second[name]), int(after[name])) for name in GOLD_TABLES]
    return literal_table(spark, rows, "table_name string, rows_added bigint, rows_after bigint")


def gold_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after some of its table writes, then run again to the end.

    The first attempt appends only the date and location members before it
    stops; the second attempt stages what is still missing and finishes."""
    wh = Warehouse.create(spark, new_work_dir(spark, "gold-resume"), base=folder)
    silver = silver_table(spark, folder)
    interrupted = GoldLoad(wh, silver, stored=True)
    interrupted.validate()
    interrupted.append_dimensions(["dim_date", "dim_location"])
    GoldLoad(wh, silver, stored=True).run()
    return wide_view(wh.star())


def reloaded_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming transactions already stored (skipped by a load), with amounts."""
    rows = fact_rows(silver_table(spark, folder))
    return reloaded_transactions(rows, read_star(spark, folder).fact)


def conflicting_ids_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on several silver rows, and whether their fact rows still differ."""
    return conflicting_ids(silver_table(spark, folder))


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Violating rows per table and rule of the stored star, zero counts included."""
    return constraint_report(read_star(spark, folder))


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact references that point to no dimension row."""
    return orphan_references(read_star(spark, folder))


def unused_dim_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dimension members that no fact row references."""
    return unreferenced_members(read_star(spark, folder))


def star_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fact row with the natural attributes of its five dimensions."""
    return wide_view(read_star(spark, folder))


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver, incremental gold load, then the five business queries
    over the refreshed star, as one result."""
    bronze = bronze_land(spark, folder)
    silver = run_silver(spark, bronze, f"{new_work_dir(spark, 'refresh')}/silver")
    wh = Warehouse.create(spark, new_work_dir(spark, "refresh-gold"), base=folder)
    GoldLoad(wh, silver, stored=True).run()
    star = wh.star()
    q1 = star_queries.avg_spend_by_segment(star).select(
        F.lit("q1").alias("query"), F.col("segment").alias("group1"), F.lit(None).cast("int").alias("group2"),
        F.col("avg_spent").alias("measure"), F.lit(None).cast("bigint").alias("transactions"),
    )
    q2 = star_queries.top_states_by_spend(star).select(
        F.lit("q2"), "state_name", F.lit(None).cast("int"), "total_spent", F.lit(None).cast("bigint"),
    )
    q3 = star_queries.avg_ticket_by_payment(star).select(
        F.lit("q3"), "payment_method", F.lit(None).cast("int"), "avg_ticket", F.lit(None).cast("bigint"),
    )
    q4 = star_queries.spend_by_month(star).select(
        F.lit("q4"), F.col("year").cast("string"), "month", "total_spent", F.lit(None).cast("bigint"),
    )
    q5 = star_queries.spend_by_referral(star).select(
        F.lit("q5"), F.col("referral").cast("string"), F.lit(None).cast("int"), "avg_spent", "total_transactions",
    )
    out = q1
    for q in (q2, q3, q4, q5):
        out = out.union(q)
    return out.select(
        "query", "group1", "group2", F.col("measure").cast("decimal(38,2)").alias("measure"), "transactions"
    )


# DuckDB SQL stating what the gold jobs return.

FACT_BUILD_SQL = FACT_ROWS_SQL

DATE_MEMBERS_SQL = over_silver(
    """
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(dayofmonth(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT transaction_date AS full_date FROM silver) d
"""
)

PROFILE_MEMBERS_SQL = over_silver(
    f"""
SELECT DISTINCT gender, CAST(age AS INTEGER) AS age, {age_band('age')} AS age_group, marital_status,
       employee_status, CAST(referral AS INTEGER) AS referral
FROM silver
"""
)


def _members_with_rows_sql(column: str) -> str:
    return over_silver(f"SELECT {column}, CAST(count(*) AS BIGINT) AS rows FROM silver GROUP BY {column}")


LOCATION_MEMBERS_SQL = _members_with_rows_sql("state_name")
PAYMENT_MEMBERS_SQL = _members_with_rows_sql("payment_method")
SEGMENT_MEMBERS_SQL = _members_with_rows_sql("segment")

# Members not stored yet, per dimension (natural keys compared with nulls equal).
_NEW_MEMBER_COUNTS_SQL = f"""
WITH fr AS ({FACT_ROWS_SQL}),
nd AS (SELECT count(*) AS n FROM (SELECT DISTINCT full_date FROM fr) c
       WHERE NOT EXISTS (SELECT 1 FROM dim_date s WHERE s.full_date IS NOT DISTINCT FROM c.full_date)),
np AS (SELECT count(*) AS n FROM (SELECT DISTINCT gender, age, age_group, marital_status, employee_status, referral
                                  FROM fr) c
       WHERE NOT EXISTS (SELECT 1 FROM dim_customer_profile s
                         WHERE s.gender IS NOT DISTINCT FROM c.gender AND s.age IS NOT DISTINCT FROM c.age
                           AND s.age_group IS NOT DISTINCT FROM c.age_group
                           AND s.marital_status IS NOT DISTINCT FROM c.marital_status
                           AND s.employee_status IS NOT DISTINCT FROM c.employee_status
                           AND s.referral IS NOT DISTINCT FROM c.referral)),
nl AS (SELECT count(*) AS n FROM (SELECT DISTINCT state_name FROM fr) c
       WHERE NOT EXISTS (SELECT 1 FROM dim_location s WHERE s.state_name IS NOT DISTINCT FROM c.state_name)),
npay AS (SELECT count(*) AS n FROM (SELECT DISTINCT payment_method FROM fr) c
       WHERE NOT EXISTS (SELECT 1 FROM dim_payment s WHERE s.payment_method IS NOT DISTINCT FROM c.payment_method)),
nseg AS (SELECT count(*) AS n FROM (SELECT DISTINCT segment FROM fr) c
       WHERE NOT EXISTS (SELECT 1 FROM dim_segment s WHERE s.segment IS NOT DISTINCT FROM c.segment)),
nf AS (SELECT count(*) AS n FROM fr WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending))
SELECT 'dim_date' AS dimension, (SELECT n FROM nd) AS new_members, (SELECT count(*) FROM dim_date) AS stored
UNION ALL SELECT 'dim_customer_profile', (SELECT n FROM np), (SELECT count(*) FROM dim_customer_profile)
UNION ALL SELECT 'dim_location', (SELECT n FROM nl), (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'dim_payment', (SELECT n FROM npay), (SELECT count(*) FROM dim_payment)
UNION ALL SELECT 'dim_segment', (SELECT n FROM nseg), (SELECT count(*) FROM dim_segment)
UNION ALL SELECT 'fact_customer_spending', (SELECT n FROM nf), (SELECT count(*) FROM fact_customer_spending)
"""

DIMENSION_INSERT_NEW_SQL = f"""
SELECT dimension, CAST(new_members AS BIGINT) AS new_members, CAST(stored + new_members AS BIGINT) AS rows_after
FROM ({_NEW_MEMBER_COUNTS_SQL}) c WHERE dimension <> 'fact_customer_spending'
"""

LOAD_RERUN_SQL = f"""
SELECT dimension AS table_name, CAST(0 AS BIGINT) AS rows_added, CAST(stored + new_members AS BIGINT) AS rows_after
FROM ({_NEW_MEMBER_COUNTS_SQL}) c
"""

INITIAL_LOAD_SQL = FACT_ROWS_SQL
INITIAL_LOAD_EXTENDED_SQL = fact_rows_sql(SILVER_EXTENDED_ROWS_SQL)
INCREMENTAL_LOAD_SQL = LOADED_WIDE_SQL
STAR_WIDE_VIEW_SQL = WIDE_VIEW_SQL

RELOADED_IDS_SQL = f"""
SELECT DISTINCT fr.transaction_id, fr.amount_spent AS incoming_amount, f.amount_spent AS stored_amount,
       fr.amount_spent <> f.amount_spent AS changed
FROM ({FACT_ROWS_SQL}) fr JOIN fact_customer_spending f ON fr.transaction_id = f.transaction_id
"""

CONFLICTING_IDS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
sc AS (SELECT transaction_id, count(*) AS silver_rows FROM silver GROUP BY transaction_id HAVING count(*) > 1),
fc AS (SELECT transaction_id, count(*) AS fact_rows FROM ({fact_rows_sql('SELECT * FROM silver')}) fr
       GROUP BY transaction_id)
SELECT sc.transaction_id, CAST(silver_rows AS BIGINT) AS silver_rows, CAST(coalesce(fact_rows, 0) AS BIGINT) AS fact_rows,
       fact_rows > 1 AS conflict
FROM sc LEFT JOIN fc USING (transaction_id)
"""


def _shared_sql(table: str, column: str) -> str:
    return (
        f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1) g"
    )


def _constraint_rows() -> list[str]:
    ids = {d.table: d.id_column for d in DIMENSIONS}
    ids["fact_customer_spending"] = "transaction_id"
    rows = []
    for table in GOLD_TABLES:
        pk = ids[table]
        rows.append(f"SELECT '{table}', 'pk_null', (SELECT count(*) FROM {table} WHERE {pk} IS NULL)")
        rows.append(f"SELECT '{table}', 'pk_duplicate', ({_shared_sql(table, pk)})")
    for table, column in [
        ("dim_date", "full_date"),
        ("dim_location", "state_name"),
        ("dim_payment", "payment_method"),
        ("dim_segment", "segment"),
    ]:
        rows.append(f"SELECT '{table}', 'unique_natural_key', ({_shared_sql(table, column)})")
    for d in DIMENSIONS:
        rows.append(
            f"SELECT 'fact_customer_spending', 'fk_{d.fact_column}', (SELECT count(*) FROM fact_customer_spending f "
            f"WHERE f.{d.fact_column} IS NOT NULL AND f.{d.fact_column} NOT IN (SELECT {d.id_column} FROM {d.table} "
            f"WHERE {d.id_column} IS NOT NULL))"
        )
    rows.append(
        "SELECT 'fact_customer_spending', 'amount_range', "
        "(SELECT count(*) FROM fact_customer_spending WHERE abs(amount_spent) >= 1000000000000)"
    )
    for table, column, width in TEXT_WIDTHS:
        rows.append(f"SELECT '{table}', 'length_{column}', (SELECT count(*) FROM {table} WHERE length({column}) > {width})")
    return rows


CONSTRAINT_CHECKS_SQL = (
    "SELECT col0 AS table_name, col1 AS rule, CAST(col2 AS BIGINT) AS violations FROM ("
    + " UNION ALL ".join(_constraint_rows())
    + ") t(col0, col1, col2)"
)

ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(
    f"SELECT transaction_id, '{d.fact_column}' AS column_name, {d.fact_column} AS value FROM fact_customer_spending "
    f"WHERE {d.fact_column} IS NOT NULL AND {d.fact_column} NOT IN (SELECT {d.id_column} FROM {d.table} "
    f"WHERE {d.id_column} IS NOT NULL)"
    for d in DIMENSIONS
)

UNUSED_DIM_MEMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{d.table}' AS dimension, {d.id_column} AS member_id FROM {d.table} "
    f"WHERE {d.id_column} NOT IN (SELECT {d.fact_column} FROM fact_customer_spending "
    f"WHERE {d.fact_column} IS NOT NULL)"
    for d in DIMENSIONS
)


def _refreshed_group_sql(dim_table: str, fk: str, attrs: str) -> str:
    """Fact rows of the star after the load, with the natural attributes
    ``attrs`` of one dimension: stored rows joined to it, plus new rows."""
    return f"""
SELECT {', '.join('d.' + a.strip() for a in attrs.split(','))}, f.amount_spent
FROM fact_customer_spending f JOIN {dim_table} d ON f.{fk} = d.{fk}
UNION ALL
SELECT {attrs}, amount_spent FROM ({FACT_ROWS_SQL}) fr
WHERE fr.transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending)
"""


END_TO_END_REFRESH_SQL = f"""
SELECT 'q1' AS query, segment AS group1, CAST(NULL AS INTEGER) AS group2,
       CAST({avg_cents('sum(amount_spent)', 'count(amount_spent)')} AS DECIMAL(38,2)) AS measure,
       CAST(NULL AS BIGINT) AS transactions
FROM ({_refreshed_group_sql('dim_segment', 'segment_id', 'segment')}) g GROUP BY segment
UNION ALL
SELECT 'q2', state_name, NULL, CAST(total AS DECIMAL(38,2)), NULL FROM (
  SELECT state_name, total, row_number() OVER (ORDER BY total DESC NULLS FIRST, state_name ASC NULLS LAST) AS rnk
  FROM (SELECT state_name, sum(amount_spent) AS total
        FROM ({_refreshed_group_sql('dim_location', 'location_id', 'state_name')}) g GROUP BY state_name) t) r
WHERE rnk <= 10
UNION ALL
SELECT 'q3', payment_method, NULL, CAST({avg_cents('sum(amount_spent)', 'count(amount_spent)')} AS DECIMAL(38,2)), NULL
FROM ({_refreshed_group_sql('dim_payment', 'payment_id', 'payment_method')}) g GROUP BY payment_method
UNION ALL
SELECT 'q4', CAST(year AS VARCHAR), CAST(month AS INTEGER), CAST(sum(amount_spent) AS DECIMAL(38,2)), NULL
FROM (SELECT d.year, d.month, f.amount_spent FROM fact_customer_spending f JOIN dim_date d ON f.date_id = d.date_id
      UNION ALL
      SELECT year(full_date), month(full_date), amount_spent FROM ({FACT_ROWS_SQL}) fr
      WHERE fr.transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending)) g
GROUP BY year, month
UNION ALL
SELECT 'q5', CAST(referral AS VARCHAR), NULL, CAST({avg_cents('sum(amount_spent)', 'count(amount_spent)')} AS DECIMAL(38,2)),
       CAST(count(*) AS BIGINT)
FROM ({_refreshed_group_sql('dim_customer_profile', 'customer_profile_id', 'referral')}) g GROUP BY referral
"""
