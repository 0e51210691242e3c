"""Least-squares lines per group: fitted in one aggregation, as known at each time, or kept up to date.

A stored line is kept up to date through its moments: the number of points, their means, and the
sums of squares and products about the means.  Moments of separate sets of points merge exactly,
so new points are added without reading the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MOMENTS = ("n", "mean_x", "mean_y", "sxx", "sxy", "min_x", "max_x")


def fit_lines(df: DataFrame, keys: Sequence[str], y: str, x: str, min_n: int = 2) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` for every group.

    Returns ``keys``, ``n`` (rows of the group), ``intercept`` and ``slope``.  The line is
    not identified, and both coefficients are NULL, when the group has fewer than
    ``min_n`` rows or all its ``x`` are equal.  ``regr_*`` are ordinary aggregates, so
    every group is fitted in the same pass with map-side partial aggregation.
    """
    fitted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_a"),
        F.regr_slope(F.col(y), F.col(x)).alias("_b"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
    )
    ok = (F.col("n") >= min_n) & (F.col("_xmin") < F.col("_xmax"))
    return fitted.select(
        *keys,
        "n",
        F.when(ok, F.col("_a")).alias("intercept"),
        F.when(ok, F.col("_b")).alias("slope"),
    )


def running_lines(df: DataFrame, keys: Sequence[str], time: str, y: str, x: str, min_n: int = 2) -> DataFrame:
    """The line of :func:`fit_lines` as it was known at each ``time``: over all rows up to then.

    Returns ``keys``, ``time``, ``n``, ``intercept`` and ``slope``, one row for each time that a
    group has.  The aggregates only grow along a group, so its rows are read once.
    """
    so_far = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = df.select(
        *keys, time,
        F.count(F.lit(1)).over(so_far).alias("n"),
        F.regr_intercept(F.col(y), F.col(x)).over(so_far).alias("_a"),
        F.regr_slope(F.col(y), F.col(x)).over(so_far).alias("_b"),
        (F.min(x).over(so_far) < F.max(x).over(so_far)).alias("_varied"),
    ).dropDuplicates([*keys, time])
    ok = (F.col("n") >= min_n) & F.col("_varied")
    return known.select(*keys, time, "n", F.when(ok, F.col("_a")).alias("intercept"), F.when(ok, F.col("_b")).alias("slope"))


def line_moments(df: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """What is to be stored of the points of each group, so that its line can take in more of them.

    Points with a missing ``x`` or ``y`` are left out.
    """
    points = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    n = F.count(F.lit(1))
    return points.groupBy(*keys).agg(
        n.alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(x) * n).alias("sxx"),
        (F.covar_pop(x, y) * n).alias("sxy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )


def merge_moments(stored: DataFrame, added: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The moments of the points behind ``stored`` and ``added`` together."""
    both = stored.select(*keys, F.struct(*_MOMENTS).alias("_s")).join(added.select(*keys, F.struct(*_MOMENTS).alias("_a")), list(keys), "full")
    s, a = F.col("_s"), F.col("_a")
    n = s["n"] + a["n"]
    dx, dy = a["mean_x"] - s["mean_x"], a["mean_y"] - s["mean_y"]
    apart = s["n"] * a["n"] / n
    merged = F.struct(
        n.alias("n"),
        (s["mean_x"] + dx * a["n"] / n).alias("mean_x"),
        (s["mean_y"] + dy * a["n"] / n).alias("mean_y"),
        (s["sxx"] + a["sxx"] + dx * dx * apart).alias("sxx"),
        (s["sxy"] + a["sxy"] + dx * dy * apart).alias("sxy"),
        F.least(s["min_x"], a["min_x"]).alias("min_x"),
        F.greatest(s["max_x"], a["max_x"]).alias("max_x"),
    )
    return both.select(*keys, F.when(s.isNull(), a).when(a.isNull(), s).otherwise(merged).alias("_m")).select(*keys, "_m.*")


def lines_from_moments(moments: DataFrame, keys: Sequence[str], min_n: int = 2) -> DataFrame:
    """The lines through the points behind ``moments``, with the columns and rules of :func:`fit_lines`."""
    ok = (F.col("n") >= min_n) & (F.col("min_x") < F.col("max_x"))
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return moments.select(*keys, "n", (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"), slope.alias("slope"))
