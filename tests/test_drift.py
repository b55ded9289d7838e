"""Drift between deliveries against the distances worked out from all single values."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from spendmart.model import MISSING_TOKENS, RAW_FIELDS, RAW_SCHEMA
from spendmart.plans.drift import NUMBER_COLUMNS, TEXT_COLUMNS, add_profiles, delivery_drift, drift_between_deliveries
from spendmart.sources.raw import read_spend_raw


def exact_distance(column, values, earlier):
    if not values or not earlier:
        return None
    if column in NUMBER_COLUMNS:
        a, b = np.sort(np.array(values, float)), np.sort(np.array(earlier, float))
        x = np.concatenate([a, b])
        return float(np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max())
    a, b = Counter(values), Counter(earlier)
    return sum(abs(a[v] / len(values) - b[v] / len(earlier)) for v in a | b) / 2


def exact_drift(raw):
    """(file, column) -> rows, missing shares of both sides, distance."""
    rows = raw.toPandas().sort_values(["landed_at", "source_file"], kind="stable")
    out, earlier = {}, {c: [] for c in NUMBER_COLUMNS + TEXT_COLUMNS}
    for _, part in rows.groupby(["landed_at", "source_file"], sort=True):
        for column, before in earlier.items():
            fields = [None if v is None or v == "" or v in MISSING_TOKENS else v for v in part[column]]
            there, there_before = [v for v in fields if v is not None], [v for v in before if v is not None]
            share = 1 - len(there_before) / len(before) if before else None
            found = len(fields), 1 - len(there) / len(fields), share, exact_distance(column, there, there_before)
            out[part["source_file"].iloc[0], column] = found
            before += fields
    return out


def assert_close(found, expected, most):
    got = {(r.source_file, r.column_name): (r.rows, r.missing_share, r.earlier_missing_share, r.distance) for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, (rows, missing, earlier, distance) in expected.items():
        assert got[key][0] == rows
        assert got[key][1:3] == (pytest.approx(missing), earlier if earlier is None else pytest.approx(earlier)), key
        assert got[key][3] == (distance if distance is None else pytest.approx(distance, abs=most)), key


def dealt(spark, files):
    """The raw rows dealt to as many made-up deliveries, one a day."""
    raw = read_spend_raw(spark, data_dir("sf0.01"))
    place = (F.crc32(F.concat_ws("|", *RAW_FIELDS)) % files).cast("int")
    landed = F.lit(datetime(2025, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(place)
    return raw.withColumn("source_file", F.format_string("day-%d", place)).withColumn("landed_at", landed)


def test_distances_equal_those_of_all_values(spark, tmp_path):
    raw = dealt(spark, 6)
    assert_close(drift_between_deliveries(add_profiles(raw, str(tmp_path))), exact_drift(raw), 0.01)


def test_the_stored_deliveries_can_be_compared(spark):
    assert_close(delivery_drift(spark, data_dir("sf0.001")), exact_drift(read_spend_raw(spark, data_dir("sf0.001"))), 0.01)


def made_up(spark, name, day, rows):
    """Rows of a made-up delivery from (state, amount) pairs."""
    fields = [{"State_names": state, "Amount_spent": amount, "Age": "30"} for state, amount in rows]
    table = [tuple(f.get(c) for c in RAW_FIELDS) + (name, datetime(2025, 1, day)) for f in fields]
    return spark.createDataFrame(table, RAW_SCHEMA)


def test_new_deliveries_join_the_stored_profiles(spark, tmp_path):
    files = [
        made_up(spark, "b", 1, [("Ohio", "1"), ("Ohio", "2"), (None, "3"), ("Texas", "4")]),
        made_up(spark, "a", 2, [("Ohio", None), ("", None)]),
        made_up(spark, "c", 2, [("Maine", "100"), ("ohio", "200"), ("Maine", "4")]),
    ]
    for file in files:
        profiles = add_profiles(file, str(tmp_path))
    again = add_profiles(files[0].union(files[1]), str(tmp_path))
    assert again.count() == profiles.count()
    found = drift_between_deliveries(again)
    assert_close(found, exact_drift(files[0].union(files[1]).union(files[2])), 0.002)
    of_last = {r.column_name: r.distance for r in found.where("source_file = 'c'").collect()}
    assert of_last["State_names"] == 1 and of_last["Amount_spent"] == pytest.approx(0.75, abs=0.002) and of_last["Gender"] is None


def test_a_shifted_delivery_stands_out(spark, tmp_path):
    raw, last = dealt(spark, 6), "day-5"
    dearer = F.when(F.col("source_file") == last, F.expr("cast(try_cast(Amount_spent as double) * 1.5 as string)")).otherwise(F.col("Amount_spent"))
    drift = drift_between_deliveries(add_profiles(raw.withColumn("Amount_spent", dearer), str(tmp_path))).where("column_name = 'Amount_spent'")
    distances = {r.source_file: r.distance for r in drift.collect() if r.distance is not None}
    assert distances.pop(last) > 2 * max(distances.values())


def test_no_deliveries(spark, tmp_path):
    assert drift_between_deliveries(add_profiles(spark.createDataFrame([], RAW_SCHEMA), str(tmp_path))).isEmpty()
