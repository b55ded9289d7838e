"""Laws of the column functions and operators, checked on generated values
against plain Python or NumPy versions of the same rule."""

import math
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmart.functions.bands import age_group
from spendmart.functions.parsing import parse_timestamp, to_cents
from spendmart.functions.text import normalize_text
from spendmart.model import AGE_BAND_EDGES, AGE_BAND_LABELS
from spendmart.operators.dimensions import assign_ids
from spendmart.operators.histogram import equal_width_histogram
from spendmart.operators.quantiles import exact_median, exact_quantiles

# Letters, an apostrophe, a tab, a space and a no-break space (U+00A0).
TEXT = st.text(alphabet=st.sampled_from(list("aAbBéÉ -'\t\u00a0xyzNORTH")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_normalize_is_idempotent_and_ignores_outer_spaces(spark, texts):
    df = spark.createDataFrame([(t, "  " + t + " \t") for t in texts], "t string, padded string")
    once = normalize_text("t", title=True)
    rows = df.select(
        once.alias("a"),
        normalize_text(once, title=True).alias("b"),
        normalize_text("padded", title=True).alias("c"),
    ).collect()
    for r in rows:
        assert r["a"] == r["b"] == r["c"]
        assert r["a"] is None or (r["a"] == r["a"].strip() and "  " not in r["a"])


def _formatted(ts: datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2030, 12, 31)), max_size=40),
    st.lists(st.text(alphabet=st.sampled_from(list("0123456789-: T/")), max_size=22), max_size=40),
)
def test_parsed_timestamps_format_back_to_their_text(spark, stamps, junk):
    texts = [_formatted(s.replace(microsecond=0)) for s in stamps] + junk
    if not texts:
        return
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_timestamp("t").alias("p")).collect():
        if r["p"] is not None:
            assert _formatted(r["p"]) == r["t"]
    valid = {_formatted(s.replace(microsecond=0)) for s in stamps}
    parsed = {r["t"] for r in df.select("t", parse_timestamp("t").alias("p")).collect() if r["p"] is not None}
    assert valid <= parsed


def test_invalid_calendar_texts_do_not_parse(spark):
    texts = ["2021-02-30 10:00:00", "2021-13-01 00:00:00", "2021-01-01 24:00:00", "2021-01-01 10:60:00",
             "2021-01-01T10:00:00", "2021-01-01", "01/02/2021 10:00", "2021-1-01 10:00:00", " 2021-01-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert all(r["p"] is None for r in df.select(parse_timestamp("t").alias("p")).collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False), min_size=1, max_size=60))
def test_cents_round_half_away_from_zero(spark, amounts):
    values = [float(a) for a in amounts]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["c"] for r in df.select(to_cents("x").alias("c")).collect()]
    want = [Decimal(f"{v:.14e}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


def test_age_bands_match_left_closed_bins(spark):
    ages = list(range(0, 100))
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    got = [r["g"] for r in df.orderBy("age").select(age_group("age").alias("g")).collect()]
    for age, label in zip(ages, got):
        want = None
        for lo, hi, name in zip(AGE_BAND_EDGES[:-1], AGE_BAND_EDGES[1:], AGE_BAND_LABELS):
            if lo <= age < hi:
                want = name
        assert label == want


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e7, max_value=1e7, allow_nan=False),
            st.sampled_from([0.0, -0.0, 1.5, 1.5, 2.25, -3.0, 1e-300, 25_000_000.0]),
        ),
        min_size=1,
        max_size=300,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    n, got = exact_quantiles(df, "x", probs)
    assert n == len(values)
    want = np.quantile(np.array(values), probs, method="linear")
    for g, w in zip(got, want):
        assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12)
    _, median = exact_median(df, "x")
    assert math.isclose(median, float(np.median(values)), rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=2, max_size=300))
def test_histogram_counts_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = equal_width_histogram(df, "x", 50).collect()
    counts, edges = np.histogram(np.array(values), 50)
    assert [r["count"] for r in rows] == list(counts)
    assert sum(r["count"] for r in rows) == len(values)


def test_histogram_of_prices_in_cents(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-50, 5000), 2) for _ in range(5000)] + [0.0] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["count"] for r in equal_width_histogram(df, "x", 50).collect()]
    want, _ = np.histogram(np.array(values), 50)
    assert got == list(want)


def test_timestamps_sequence_parse(spark):
    start = datetime(2020, 2, 28, 23, 59, 59)
    texts = [_formatted(start + timedelta(seconds=i * 3607)) for i in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r["p"] for r in df.select(parse_timestamp("t").alias("p")).collect()]
    assert parsed == [start + timedelta(seconds=i * 3607) for i in range(500)]
    assert df.select(F.count(parse_timestamp("t"))).first()[0] == 500


def test_surrogate_ids_unique_and_independent_of_partitioning(spark):
    rng = random.Random(11)
    names = [None, "", " Ohio", "Ohio", "OHIO"] + [f"state {rng.randrange(10**6)}" for _ in range(2000)]
    members = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "state_name string")
    first = {r["state_name"]: r["location_id"] for r in assign_ids(members, ["state_name"], "location_id", 100, 16).collect()}
    shuffled = members.repartition(7).sortWithinPartitions(F.rand(3))
    second = {r["state_name"]: r["location_id"] for r in assign_ids(shuffled, ["state_name"], "location_id", 100, 16).collect()}
    assert first == second
    assert len(set(first.values())) == len(first)
    assert min(first.values()) >= 100


def test_stratified_sample_exact_with_a_hot_stratum(spark):
    from spendmart.operators.sampling import stratified_sample

    # Made-up rows: one stratum holds most rows, some rows repeat exactly.
    rows = [("hot", i % 50) for i in range(30000)] + [("small", i) for i in range(7)] + [(None, 1)] * 150
    df = spark.createDataFrame(rows, "stratum string, v int")
    for width in (6.0, 0.001):
        sample = stratified_sample(df, "stratum", 0.01, seed=5, width=width).collect()
        sizes = {}
        for r in sample:
            sizes[r["stratum"]] = sizes.get(r["stratum"], 0) + 1
        assert sizes == {"hot": 300, "small": 1, None: 2}
        source = {}
        for r in rows:
            source[r] = source.get(r, 0) + 1
        drawn = {}
        for r in sample:
            drawn[tuple(r)] = drawn.get(tuple(r), 0) + 1
        assert all(drawn[k] <= source[k] for k in drawn)


def test_exact_quantiles_with_a_value_in_a_third_of_rows(spark):
    rng = random.Random(3)
    values = [42.0] * 5000 + [rng.uniform(-1000, 1000) for _ in range(10000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.05, 0.3, 0.5, 0.7, 0.95]
    _, got = exact_quantiles(df, "x", probs)
    want = np.quantile(np.array(values), probs, method="linear")
    for g, w in zip(got, want):
        assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12)
