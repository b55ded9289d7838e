"""Data model of the consumer-spending mart: raw record layout, silver layout,
cleaning profiles, age bands and the gold star schema.

Everything here is declarative data; the operators in the other modules take
these definitions as parameters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(14,2)": T.DecimalType(14, 2),
    "decimal(38,2)": T.DecimalType(38, 2),
}


def schema_of(ddl: str) -> T.StructType:
    """StructType from a ``name type, name type`` list (nullable columns)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, dtype = part.strip().split(None, 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()], True))
    return T.StructType(fields)


# Delivered CSV column names, in file order.
RAW_FIELDS = [
    "Transaction_ID",
    "Transaction_date",
    "Gender",
    "Age",
    "Marital_status",
    "State_names",
    "Segment",
    "Employees_status",
    "Payment_method",
    "Referral",
    "Amount_spent",
]

# Lineage columns carried next to the delivered fields.
LINEAGE_FIELDS = ["source_file", "landed_at"]

# Raw records: every delivered field is text; lineage is the delivering file
# and its arrival time.
RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# Delivered name -> silver name.
SILVER_NAMES = {
    "Transaction_ID": "transaction_id",
    "Transaction_date": "transaction_date",
    "Gender": "gender",
    "Age": "age",
    "Marital_status": "marital_status",
    "State_names": "state_name",
    "Segment": "segment",
    "Employees_status": "employee_status",
    "Payment_method": "payment_method",
    "Referral": "referral",
    "Amount_spent": "amount_spent",
}

# Raw fields parsed to numbers by the typed scan.
INTEGER_FIELDS = ["Transaction_ID"]
DECIMAL_FIELDS = ["Age", "Referral", "Amount_spent"]

# Texts read as a missing value (besides null and empty text), compared
# exactly: the default missing-value markers of the pandas CSV reader.
MISSING_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# White space for text cleaning: the Unicode White_Space characters (tab,
# line feed, vertical tab, form feed, carriage return, next line and every
# space or separator character), written so Java and RE2 regexes agree.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# The only accepted transaction-date shape: YYYY-MM-DD HH:MM:SS.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Shapes of number texts: an integer, and a decimal with or without exponent.
INTEGER_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"

# Age bands: left-closed edges and their labels; ages outside [15, 79) get none.
AGE_BAND_EDGES = [15, 25, 35, 45, 55, 65, 79]
AGE_BAND_LABELS = ["15-24", "25-34", "35-44", "45-54", "55-64", "65-78"]

SILVER_COLUMNS = [
    ("transaction_id", "bigint"),
    ("transaction_date", "timestamp_ntz"),
    ("gender", "string"),
    ("age", "bigint"),
    ("marital_status", "string"),
    ("state_name", "string"),
    ("segment", "string"),
    ("employee_status", "string"),
    ("payment_method", "string"),
    ("referral", "bigint"),
    ("amount_spent", "double"),
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("quarter", "int"),
]
SILVER_SCHEMA = schema_of(
    ", ".join(f"{name} {dtype}" for name, dtype in SILVER_COLUMNS)
)


@dataclass(frozen=True)
class CleaningProfile:
    """Rules that turn raw records into silver rows.

    ``default`` follows the production cleaning code; ``extended`` adds the
    documented text normalisation, extra ``unknown`` fills and the removal of
    rows without a valid date.
    """

    name: str
    normalize_columns: tuple[str, ...] = ()
    title_case_columns: tuple[str, ...] = ()
    sentinel_replacements: dict = field(default_factory=dict)
    unknown_fill_columns: tuple[str, ...] = ()
    zero_fill_columns: tuple[str, ...] = ()
    drop_missing_dates: bool = False


DEFAULT_PROFILE = CleaningProfile(
    name="default",
    sentinel_replacements={"segment": ("Missing", "unknown")},
    unknown_fill_columns=("gender", "employee_status"),
    zero_fill_columns=("referral",),
)

EXTENDED_PROFILE = CleaningProfile(
    name="extended",
    normalize_columns=(
        "gender",
        "marital_status",
        "state_name",
        "segment",
        "employee_status",
        "payment_method",
    ),
    title_case_columns=("state_name",),
    sentinel_replacements={"segment": ("Missing", "unknown")},
    unknown_fill_columns=(
        "gender",
        "employee_status",
        "marital_status",
        "state_name",
        "segment",
    ),
    zero_fill_columns=("referral",),
    drop_missing_dates=True,
)

PROFILES = {p.name: p for p in (DEFAULT_PROFILE, EXTENDED_PROFILE)}


@dataclass(frozen=True)
class Dimension:
    """A gold dimension: its table, surrogate id and natural key."""

    table: str
    id_column: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    fact_column: str
    # Column of the silver/fact-build row the natural key is read from,
    # when it is named differently there.
    source_names: dict = field(default_factory=dict)
    # Whether it has about as many members as the fact has rows; others fit into memory.
    grows_with_fact: bool = False

    @property
    def columns(self) -> list[str]:
        return [self.id_column, *self.attributes]


DIM_DATE = Dimension(
    table="dim_date",
    id_column="date_id",
    natural_key=("full_date",),
    attributes=("full_date", "year", "month", "day", "quarter"),
    fact_column="date_id",
    grows_with_fact=True,
)
DIM_CUSTOMER_PROFILE = Dimension(
    table="dim_customer_profile",
    id_column="customer_profile_id",
    natural_key=("gender", "age", "age_group", "marital_status", "employee_status", "referral"),
    attributes=("gender", "age", "age_group", "marital_status", "employee_status", "referral"),
    fact_column="customer_profile_id",
)
DIM_LOCATION = Dimension(
    table="dim_location",
    id_column="location_id",
    natural_key=("state_name",),
    attributes=("state_name",),
    fact_column="location_id",
)
DIM_PAYMENT = Dimension(
    table="dim_payment",
    id_column="payment_id",
    natural_key=("payment_method",),
    attributes=("payment_method",),
    fact_column="payment_id",
)
DIM_SEGMENT = Dimension(
    table="dim_segment",
    id_column="segment_id",
    natural_key=("segment",),
    attributes=("segment",),
    fact_column="segment_id",
)

DIMENSIONS = [DIM_DATE, DIM_CUSTOMER_PROFILE, DIM_LOCATION, DIM_PAYMENT, DIM_SEGMENT]
FACT_TABLE = "fact_customer_spending"
GOLD_TABLES = [d.table for d in DIMENSIONS] + [FACT_TABLE]

GOLD_SCHEMAS = {
    "dim_date": schema_of(
        "date_id bigint, full_date timestamp_ntz, year int, month int, day int, quarter int"
    ),
    "dim_customer_profile": schema_of(
        "customer_profile_id bigint, gender string, age int, age_group string, "
        "marital_status string, employee_status string, referral int"
    ),
    "dim_location": schema_of("location_id bigint, state_name string"),
    "dim_payment": schema_of("payment_id bigint, payment_method string"),
    "dim_segment": schema_of("segment_id bigint, segment string"),
    "fact_customer_spending": schema_of(
        "transaction_id bigint, date_id bigint, customer_profile_id bigint, "
        "location_id bigint, payment_id bigint, segment_id bigint, amount_spent decimal(14,2)"
    ),
}

# Declared text widths of the gold star, in characters: (table, column, width).
TEXT_WIDTHS = [
    ("dim_customer_profile", "gender", 20),
    ("dim_customer_profile", "age_group", 20),
    ("dim_customer_profile", "marital_status", 20),
    ("dim_customer_profile", "employee_status", 50),
    ("dim_location", "state_name", 100),
    ("dim_payment", "payment_method", 50),
    ("dim_segment", "segment", 50),
]

# The fact amount is NUMERIC(14,2): absolute values must stay below 10^12.
AMOUNT_LIMIT = 10**12

# Columns of a fact row with its natural attributes resolved (fact build and
# read-back through the dimensions).
FACT_ROW_COLUMNS = [
    ("transaction_id", "bigint"),
    ("full_date", "timestamp_ntz"),
    ("gender", "string"),
    ("age", "int"),
    ("age_group", "string"),
    ("marital_status", "string"),
    ("employee_status", "string"),
    ("referral", "int"),
    ("state_name", "string"),
    ("payment_method", "string"),
    ("segment", "string"),
    ("amount_spent", "decimal(14,2)"),
]
FACT_ROW_NAMES = [name for name, _ in FACT_ROW_COLUMNS]
