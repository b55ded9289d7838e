"""Effects on spend against a least-squares fit to the single transactions."""

import numpy as np
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from spendmart.plans.drivers import ATTRIBUTES, attribute_effects, spend_drivers
from spendmart.sources.warehouse import Star, read_star


def transactions(star):
    rows = star.fact.where("amount_spent is not null")
    for dim, key in ((star.dim_segment, "segment_id"), (star.dim_payment, "payment_id"), (star.dim_location, "location_id"), (star.dim_customer_profile, "customer_profile_id")):
        rows = rows.join(dim, key)
    texts = [F.coalesce(F.col(a).cast("string"), F.lit("￿")).alias(a) for a in ATTRIBUTES]
    return rows.select(*texts, F.col("amount_spent").cast("double").alias("amount")).toPandas()


def test_effects_equal_a_fit_to_single_transactions(spark):
    rows = transactions(read_star(spark, data_dir("sf0.001")))
    columns, names = [np.ones(len(rows))], [None]
    for a in ATTRIBUTES:
        counts = rows[a].value_counts()
        usual = min(counts[counts == counts.max()].index)
        for value in counts.index.drop(usual):
            columns.append((rows[a] == value).to_numpy(float))
            names.append((a, value))
    design = np.stack(columns, axis=1)
    assert np.linalg.matrix_rank(design) == design.shape[1]
    expected = dict(zip(names, np.linalg.lstsq(design, rows["amount"].to_numpy(), rcond=None)[0]))
    found = {(r.attribute, "￿" if r.value is None else r.value): r for r in spend_drivers(spark, data_dir("sf0.001")).collect()}
    assert len(found) == sum(rows[a].nunique() for a in ATTRIBUTES)
    for (a, value), r in found.items():
        same = rows.loc[rows[a] == value, "amount"]
        assert (r.transactions, r.mean_amount) == (len(same), pytest.approx(same.mean()))
        assert r.effect == pytest.approx(expected.get((a, value), 0.0), abs=1e-6)


def test_values_that_only_occur_together_have_no_effect_of_their_own(spark):
    star = read_star(spark, data_dir("sf0.001"))
    # Made up: each payment method has the id of the segment, so one follows from the other.
    fact = star.fact.withColumn("segment_id", F.col("payment_id"))
    segments = star.dim_payment.select(F.col("payment_id").alias("segment_id"), F.col("payment_method").alias("segment"))
    found = attribute_effects(Star(fact, star.dim_date, star.dim_customer_profile, star.dim_location, star.dim_payment, segments)).toPandas()
    tied = found[found["attribute"].isin(["segment", "payment_method"])]
    assert (tied["effect"].isna().sum(), (tied["effect"] == 0).sum()) == (len(tied) - 2, 2)
    assert found[found["attribute"] == "gender"]["effect"].notna().all()


def test_no_transactions(spark):
    star = read_star(spark, data_dir("sf0.001"))
    star.fact = star.fact.limit(0)
    assert attribute_effects(star).isEmpty()
