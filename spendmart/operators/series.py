"""Monthly series: gap-filled month spine, trailing averages, linear trend
and a trend forecast. The series has one row per calendar month, so the
windows here run over a table bounded by the number of months covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_totals(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Sum of ``value`` per calendar month of ``ts`` (rows without ``ts`` ignored)."""
    dated = df.where(F.col(ts).isNotNull())
    return dated.groupBy(F.trunc(F.to_date(ts), "month").alias("month_start")).agg(
        F.sum(value).alias("total")
    )


def fill_months(totals: DataFrame, zero=0.0) -> DataFrame:
    """Every month from the first to the last ``month_start`` of ``totals``,
    with ``total`` (``zero`` for a month without rows) and ``month_end``.

    The spine is built from month starts, so a series starting on a 29th or
    31st cannot drift."""
    bounds = totals.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = spine.join(totals, "month_start", "left")
    return filled.select(
        "month_start",
        F.last_day("month_start").alias("month_end"),
        F.coalesce(F.col("total"), F.lit(zero)).alias("total"),
    )


def month_index(series: DataFrame) -> DataFrame:
    """Add ``x``: months since the first month of the series (0, 1, 2, ...)."""
    months = F.year("month_start") * 12 + F.month("month_start")
    # One window over the whole series: one row per calendar month.
    first = F.min(months).over(Window.partitionBy())
    return series.withColumn("x", (months - first).cast("bigint"))


def trailing_mean(series: DataFrame, order: str, value: str, width: int) -> DataFrame:
    """Mean of ``value`` over each row and the ``width - 1`` rows before it."""
    w = Window.orderBy(order).rowsBetween(-(width - 1), Window.currentRow)
    return series.withColumn(f"moving_avg_{width}", F.avg(value).over(w))


def linear_fit(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Least-squares line through (x, y): one row with ``months`` (points),
    ``slope``, ``intercept`` and ``r_squared`` (null with fewer than two
    points or a constant ``y``). Uses the OLS identity
    ``1 - SSR / SST = Sxy^2 / (Sxx * Syy)`` on centred sums."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    s = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xd).alias("sx"),
        F.sum(yd).alias("sy"),
        F.sum(xd * xd).alias("sxx"),
        F.sum(xd * yd).alias("sxy"),
        F.sum(yd * yd).alias("syy"),
    )
    n = F.col("n")
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / n
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / n
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / n
    slope = F.when((n >= 2) & (sxx_c != 0), sxy_c / sxx_c)
    intercept = F.when(n >= 1, (F.col("sy") - F.coalesce(slope, F.lit(0.0)) * F.col("sx")) / n)
    r_squared = F.when((n >= 2) & (syy_c > 0) & (sxx_c != 0), sxy_c * sxy_c / (sxx_c * syy_c))
    return s.select(
        n.cast("bigint").alias("months"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.least(r_squared, F.lit(1.0)).alias("r_squared"),
    )


def trend_forecast(points: DataFrame, horizon: int, z: float = 1.96) -> DataFrame:
    """Forecast the next ``horizon`` months of a monthly series from its
    least-squares trend, with a normal prediction band.

    ``points`` has ``month_start``, ``x`` and ``y``. Returns ``month_end``,
    ``forecast``, ``lower`` and ``upper``; the band uses the residual
    standard error and widens with the distance from the observed months.
    """
    xd, yd = F.col("x").cast("double"), F.col("y").cast("double")
    s = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xd).alias("mx"),
        F.avg(yd).alias("my"),
        F.sum(xd * xd).alias("sxx"),
        F.sum(xd * yd).alias("sxy"),
        F.sum(yd * yd).alias("syy"),
        F.max("x").alias("last_x"),
        F.max("month_start").alias("last_month"),
    )
    n = F.col("n")
    sxx_c = F.col("sxx") - n * F.col("mx") * F.col("mx")
    sxy_c = F.col("sxy") - n * F.col("mx") * F.col("my")
    syy_c = F.col("syy") - n * F.col("my") * F.col("my")
    fit = s.select(
        "n",
        "mx",
        "last_x",
        "last_month",
        sxx_c.alias("sxx_c"),
        F.when(sxx_c != 0, sxy_c / sxx_c).otherwise(F.lit(0.0)).alias("slope"),
        "my",
        syy_c.alias("syy_c"),
        sxy_c.alias("sxy_c"),
    ).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    residual_var = F.when(
        F.col("n") > 2,
        F.greatest(F.col("syy_c") - F.col("slope") * F.col("sxy_c"), F.lit(0.0)) / (F.col("n") - 2),
    )
    ahead = fit.select(
        "*",
        residual_var.alias("s2"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    x0 = F.col("last_x") + F.col("step")
    point = F.col("intercept") + F.col("slope") * x0
    spread = F.sqrt(
        F.col("s2")
        * (1 + 1 / F.col("n") + F.when(F.col("sxx_c") > 0, (x0 - F.col("mx")) ** 2 / F.col("sxx_c")).otherwise(0.0))
    )
    month = F.add_months("last_month", F.col("step"))
    return ahead.select(
        F.last_day(month).alias("month_end"),
        point.alias("forecast"),
        (point - F.lit(z) * spread).alias("lower"),
        (point + F.lit(z) * spread).alias("upper"),
    )
