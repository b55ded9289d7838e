"""What goes with higher spend when everything else is equal.

A linear model gives each transaction a constant plus one effect for each of its
attributes' values. Its least-squares fit needs only how often each two values occur
together and the spend of each value. Spark adds these up; they are as many as there
are pairs of categories, however many transactions there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.model import DIM_CUSTOMER_PROFILE, DIM_LOCATION, DIM_PAYMENT, DIM_SEGMENT
from spendmart.session import literal_table
from spendmart.sources.warehouse import Star, read_star

ATTRIBUTES = ["segment", "payment_method", "state_name", "age_group", "gender", "marital_status", "employee_status", "referral"]
DRIVER_SCHEMA = "attribute string, value string, transactions bigint, mean_amount double, effect double"


def pair_counts(star: Star) -> DataFrame:
    """Transactions ``n`` and their ``total`` spend for each two values (attribute, value and
    other_attribute, other_value) that occur together, each value with itself included.
    Only transactions with an amount and all four references count."""
    dims = (DIM_SEGMENT, DIM_PAYMENT, DIM_LOCATION, DIM_CUSTOMER_PROFILE)
    rows = star.fact.where("amount_spent is not null").groupBy(*[d.fact_column for d in dims])
    rows = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("amount_spent").alias("total"))
    for dim in dims:
        rows = rows.join(star.dimension(dim.table).select(dim.id_column, *[a for a in dim.attributes if a in ATTRIBUTES]), dim.fact_column)
    alike = rows.groupBy(*ATTRIBUTES).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def values(prefix: str = "") -> Column:
        return F.array(*[F.struct(F.lit(a).alias(f"{prefix}attribute"), F.col(a).cast("string").alias(f"{prefix}value")) for a in ATTRIBUTES])

    one = alike.select("n", "total", values("other_").alias("others"), F.inline(values()))
    both = one.select("n", "total", "attribute", "value", F.inline("others"))
    return both.groupBy("attribute", "value", "other_attribute", "other_value").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def effects(together: np.ndarray, totals: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Effect of each value against the ``usual`` one of its attribute, given as its place;
    NaN where the transactions don't determine it. ``together`` counts each two values."""
    counts = np.diag(together)
    everything = counts[usual == usual[0]].sum()
    mean = totals[usual == usual[0]].sum() / everything
    # The constant is a value that all transactions have. All are scaled to length one.
    joint = np.block([[np.array([[everything]]), counts[None, :]], [counts[:, None], together]])
    scale = 1 / np.sqrt(np.diag(joint))
    sizes, directions = np.linalg.eigh(joint * scale[:, None] * scale)
    known = sizes > 1e-10 * len(sizes)
    above = np.concatenate([[0.0], totals - counts * mean]) * scale
    found = scale * (directions[:, known] @ (directions[:, known].T @ above / sizes[known]))
    free = scale[:, None] * directions[:, ~known]
    places = np.arange(len(counts)) + 1
    open_ended = np.abs(free[places] - free[usual + 1]).max(axis=1, initial=0) > 1e-6 * np.maximum(scale[places], scale[usual + 1])
    return np.where(open_ended, np.nan, found[places] - found[usual + 1])


def attribute_effects(star: Star) -> DataFrame:
    """Each value of the eight attributes with its transactions, their mean amount and its
    ``effect``: the expected difference from the attribute's most frequent value (ties: the
    first in order, null last) if all other attributes are equal. It is null if the
    transactions don't determine it, as for two values that only occur together."""
    pairs = pair_counts(star).collect()
    own = {(r.attribute, r.value): r for r in pairs if (r.attribute, r.value) == (r.other_attribute, r.other_value)}
    listed = sorted(own, key=lambda v: (ATTRIBUTES.index(v[0]), -own[v].n, v[1] is None, v[1] or ""))
    if not listed:
        return literal_table(star.fact.sparkSession, [], DRIVER_SCHEMA)
    place = {value: i for i, value in enumerate(listed)}
    first = {attribute: i for i, (attribute, _) in reversed(list(enumerate(listed)))}
    together = np.zeros((len(listed), len(listed)))
    for r in pairs:
        together[place[r.attribute, r.value], place[r.other_attribute, r.other_value]] = r.n
    totals = np.array([float(own[v].total) for v in listed])
    found = effects(together, totals, np.array([first[a] for a, _ in listed]))
    rows = [(*v, own[v].n, float(own[v].total) / own[v].n, None if np.isnan(e) else float(e)) for v, e in zip(listed, found)]
    return literal_table(star.fact.sparkSession, rows, DRIVER_SCHEMA)


def spend_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of all attributes on spend in the stored star."""
    return attribute_effects(read_star(spark, folder))
