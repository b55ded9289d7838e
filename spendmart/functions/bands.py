"""Age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.model import AGE_BAND_EDGES, AGE_BAND_LABELS
from spendmart.session import literal_table


def age_group(age: Column | str) -> Column:
    """Band label of an age with left-closed edges; null outside every band."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for lower, upper, label in zip(AGE_BAND_EDGES[:-1], AGE_BAND_EDGES[1:], AGE_BAND_LABELS):
        cond = (a >= F.lit(lower)) & (a < F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def band_positions(spark):
    """One row per band: ``age_group`` label and its 1-based ``position``."""
    return literal_table(
        spark, [(label, i + 1) for i, label in enumerate(AGE_BAND_LABELS)], "age_group string, position int"
    )
