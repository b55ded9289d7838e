"""Building blocks of the DuckDB SQL that states what the jobs return. The
SQL runs over the same Parquet tables registered as views under their table
names; tests compare each job with it."""

from __future__ import annotations

from spendmart.model import AGE_BAND_EDGES, AGE_BAND_LABELS, MISSING_TOKENS, RAW_FIELDS, WHITESPACE_CLASS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in ["", *MISSING_TOKENS])
_TS_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def present(col: str) -> str:
    """The field's text, null when missing."""
    return f"(CASE WHEN {col} IS NULL OR {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


def missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


def parsed_ts(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{_TS_SHAPE}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"


def cents(col: str) -> str:
    """A double amount rounded to cents, judged on 15 significant digits."""
    return f"CAST(ROUND(CAST(printf('%.14e', {col}) AS DECIMAL(38,16)), 2) AS DECIMAL(14,2))"


def avg_cents(total: str, n: str) -> str:
    """Exact mean of a cents total over ``n`` amounts, halves away from zero."""
    c = f"CAST(({total}) * 100 AS HUGEINT)"
    q = f"(CASE WHEN {c} >= 0 THEN (2 * {c} + ({n})) // (2 * ({n})) ELSE -((2 * (-{c}) + ({n})) // (2 * ({n}))) END)"
    return f"(CASE WHEN ({n}) > 0 THEN CAST(CAST({q} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(14,2)) END)"


def normalized(col: str) -> str:
    ws = WHITESPACE_CLASS
    inner = f"regexp_replace(regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g'), '{ws}+', ' ', 'g')"
    return f"NULLIF({inner}, '')"


def title_cased(col: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({col}), ' '), "
        f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"
    )


def age_band(col: str) -> str:
    whens = " ".join(
        f"WHEN {col} >= {lo} AND {col} < {hi} THEN '{label}'"
        for lo, hi, label in zip(AGE_BAND_EDGES[:-1], AGE_BAND_EDGES[1:], AGE_BAND_LABELS)
    )
    return f"(CASE {whens} END)"


TYPED_RAW_SQL = "SELECT " + ", ".join(
    f"CAST({present(c)} AS BIGINT) AS {c}"
    if c == "Transaction_ID"
    else f"CAST({present(c)} AS DOUBLE) AS {c}"
    if c in ("Age", "Referral", "Amount_spent")
    else f"{present(c)} AS {c}"
    for c in RAW_FIELDS
) + " FROM spend_raw"

_SILVER_FINAL = """
SELECT transaction_id, transaction_date, gender, CAST(round_even(age, 0) AS BIGINT) AS age,
       marital_status, state_name, segment, employee_status, payment_method,
       CAST(trunc(referral) AS BIGINT) AS referral, amount_spent,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(dayofmonth(transaction_date) AS INTEGER) AS day, CAST(quarter(transaction_date) AS INTEGER) AS quarter
FROM cleaned
"""

SILVER_ROWS_SQL = f"""
WITH typed AS ({TYPED_RAW_SQL}),
med AS (SELECT median(Age) AS m FROM typed),
cleaned AS (
  SELECT DISTINCT
    Transaction_ID AS transaction_id,
    {parsed_ts('Transaction_date')} AS transaction_date,
    coalesce(Gender, 'unknown') AS gender,
    coalesce(Age, (SELECT m FROM med)) AS age,
    Marital_status AS marital_status,
    State_names AS state_name,
    CASE WHEN Segment = 'Missing' THEN 'unknown' ELSE Segment END AS segment,
    coalesce(Employees_status, 'unknown') AS employee_status,
    Payment_method AS payment_method,
    coalesce(Referral, 0) AS referral,
    Amount_spent AS amount_spent
  FROM typed
  WHERE Amount_spent IS NOT NULL
)
{_SILVER_FINAL}
"""

SILVER_EXTENDED_ROWS_SQL = f"""
WITH typed AS ({TYPED_RAW_SQL}),
med AS (SELECT median(Age) AS m FROM typed),
norm AS (
  SELECT
    Transaction_ID AS transaction_id,
    {parsed_ts('Transaction_date')} AS transaction_date,
    {normalized('Gender')} AS gender,
    Age AS age,
    {normalized('Marital_status')} AS marital_status,
    {title_cased(normalized('State_names'))} AS state_name,
    {normalized('Segment')} AS segment,
    {normalized('Employees_status')} AS employee_status,
    {normalized('Payment_method')} AS payment_method,
    Referral AS referral,
    Amount_spent AS amount_spent
  FROM typed
),
cleaned AS (
  SELECT DISTINCT
    transaction_id, transaction_date,
    coalesce(gender, 'unknown') AS gender,
    coalesce(age, (SELECT m FROM med)) AS age,
    coalesce(marital_status, 'unknown') AS marital_status,
    coalesce(state_name, 'unknown') AS state_name,
    coalesce(CASE WHEN segment = 'Missing' THEN 'unknown' ELSE segment END, 'unknown') AS segment,
    coalesce(employee_status, 'unknown') AS employee_status,
    payment_method,
    coalesce(referral, 0) AS referral,
    amount_spent
  FROM norm
  WHERE transaction_date IS NOT NULL AND amount_spent IS NOT NULL
)
{_SILVER_FINAL}
"""


def fact_rows_sql(silver_sql: str) -> str:
    return f"""
SELECT DISTINCT transaction_id, transaction_date AS full_date, gender, CAST(age AS INTEGER) AS age,
       {age_band('age')} AS age_group, marital_status, employee_status, CAST(referral AS INTEGER) AS referral,
       state_name, payment_method, segment, {cents('amount_spent')} AS amount_spent
FROM ({silver_sql}) s
"""


FACT_ROWS_SQL = fact_rows_sql(SILVER_ROWS_SQL)


def over_silver(select: str, silver_sql: str = SILVER_ROWS_SQL) -> str:
    """Wrap a query over a ``silver`` relation."""
    return f"WITH silver AS ({silver_sql}) {select}"


WIDE_VIEW_SQL = """
SELECT f.transaction_id, d.full_date, c.gender, c.age, c.age_group, c.marital_status, c.employee_status,
       c.referral, l.state_name, p.payment_method, s.segment, f.amount_spent
FROM fact_customer_spending f
LEFT JOIN dim_date d ON f.date_id = d.date_id
LEFT JOIN dim_customer_profile c ON f.customer_profile_id = c.customer_profile_id
LEFT JOIN dim_location l ON f.location_id = l.location_id
LEFT JOIN dim_payment p ON f.payment_id = p.payment_id
LEFT JOIN dim_segment s ON f.segment_id = s.segment_id
"""

# Fact rows after an incremental load of default silver into the stored star.
LOADED_WIDE_SQL = f"""
SELECT * FROM ({WIDE_VIEW_SQL}) stored
UNION ALL
SELECT * FROM ({FACT_ROWS_SQL}) fr
WHERE fr.transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending)
"""


def ordered_load_sql(unit: str) -> str:
    """Fact rows after loading the raw rows unit by unit into the stored star
    (``unit`` is an expression over spend_raw, e.g. the delivering file or the
    landing day), in arrival order. Each unit is cleaned alone (its own
    median age); the earliest unit holding a transaction id wins."""
    typed = TYPED_RAW_SQL.replace(" FROM spend_raw", f", {unit} AS unit, landed_at FROM spend_raw")
    return f"""
WITH typed AS ({typed}),
units AS (SELECT unit, min(landed_at) AS first_landed FROM typed GROUP BY unit),
med AS (SELECT unit, median(Age) AS m FROM typed GROUP BY unit),
cleaned AS (
  SELECT DISTINCT
    t.unit,
    Transaction_ID AS transaction_id,
    {parsed_ts('Transaction_date')} AS transaction_date,
    coalesce(Gender, 'unknown') AS gender,
    coalesce(Age, med.m) AS age,
    Marital_status AS marital_status,
    State_names AS state_name,
    CASE WHEN Segment = 'Missing' THEN 'unknown' ELSE Segment END AS segment,
    coalesce(Employees_status, 'unknown') AS employee_status,
    Payment_method AS payment_method,
    coalesce(Referral, 0) AS referral,
    Amount_spent AS amount_spent
  FROM typed t JOIN med USING (unit)
  WHERE Amount_spent IS NOT NULL
),
silver AS (
  SELECT unit, transaction_id, transaction_date, gender, CAST(round_even(age, 0) AS BIGINT) AS age, marital_status,
         state_name, segment, employee_status, payment_method, CAST(trunc(referral) AS BIGINT) AS referral, amount_spent
  FROM cleaned
),
fr AS (
  SELECT DISTINCT unit, transaction_id, transaction_date AS full_date, gender, CAST(age AS INTEGER) AS age,
         {age_band('age')} AS age_group, marital_status, employee_status, CAST(referral AS INTEGER) AS referral,
         state_name, payment_method, segment, {cents('amount_spent')} AS amount_spent
  FROM silver
),
ranked AS (
  SELECT fr.*, dense_rank() OVER (PARTITION BY transaction_id ORDER BY units.first_landed, fr.unit) AS arrival
  FROM fr JOIN units USING (unit)
)
SELECT * FROM ({WIDE_VIEW_SQL}) stored
UNION ALL
SELECT transaction_id, full_date, gender, age, age_group, marital_status, employee_status, referral, state_name,
       payment_method, segment, amount_spent
FROM ranked
WHERE arrival = 1 AND transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending)
"""
