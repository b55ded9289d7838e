"""Shared test helpers: table folders, DuckDB views over them, a local
session and row comparison with a float tolerance."""

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb

from spendmart.model import GOLD_TABLES
from spendmart.session import build_session

TABLES = ["spend_raw", *GOLD_TABLES]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_session(app_name: str = "spendmart-tests"):
    session = build_session(
        app_name=app_name,
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendmart-tests-"))
    return session


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v.to_integral_value() else v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, date):
        return ("t", datetime(v.year, v.month, v.day))
    return ("s", v)


def _sort_key(row):
    return repr(tuple((k, float(f"{v:.6g}")) if k == "f" and v == v else (k, v) for k, v in row))


def normalize_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, con, sql, float_tol=1e-6):
    got = normalize_rows([tuple(r) for r in spark_df.collect()])
    want = normalize_rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = []
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if a[0] == "f" and b[0] in ("f", "d") or a[0] == "d" and b[0] == "f":
                x, y = float(a[1]), float(b[1])
                if abs(x - y) > float_tol * max(1.0, abs(x), abs(y)):
                    mismatches.append((g, w))
                    break
            elif a != b and not (a[0] == "d" and b[0] == "d" and Decimal(a[1]) == Decimal(b[1])):
                mismatches.append((g, w))
                break
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
