"""Log returns and trailing-window realised volatility.

A sliding frame makes Spark re-aggregate every frame from scratch, so the cost of a
window of ``w`` rows grows with ``w`` for every row.  ``add_rolling_vol`` instead
keeps running sums (one pass, which Spark updates incrementally) and takes each
window as the difference between the running sums at the current row and ``w``
rows earlier (an offset ``lag``, also constant per row).  Any number of windows then
costs the same one sort of each series.  Values are centred on the series mean
before summing, which keeps the subtraction accurate to about 1e-12 relative.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions.numbers import SQRT_TRADING_DAYS


def log_return(close: Column, previous: Column) -> Column:
    """ln(close / previous), NULL when either is NULL or not positive."""
    return F.when((close > 0) & (previous > 0), F.log(close / previous))


def add_rolling_vol(df: DataFrame, value: str, by: Sequence[str], order: str, windows: Mapping[str, int]) -> DataFrame:
    """Add annualised sample deviations, in percent, of ``value`` over trailing rows.

    ``windows`` maps an output column to its length ``w``: the current row and the
    ``w - 1`` rows before it, ordered by ``order`` within ``by``.  A value is NULL
    unless all ``w`` values of its frame are present, so for log returns, whose first
    value is always missing, it first appears on the ``w + 1``-th price.  Equal values
    deviate by exactly 0.
    """
    for name, w in windows.items():
        if w < 2:
            raise ValueError(f"window {name} needs at least two values")
    ordered = Window.partitionBy(*by).orderBy(order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    centred = F.col(value) - F.avg(value).over(Window.partitionBy(*by))
    sums = df.withColumn("_x", centred).withColumns({
        "_n": F.count("_x").over(running),
        "_s1": F.coalesce(F.sum("_x").over(running), F.lit(0.0)),
        "_s2": F.coalesce(F.sum(F.col("_x") * F.col("_x")).over(running), F.lit(0.0)),
        "_new": (F.col(value) != F.lag(value).over(ordered)).cast("int"),
    }).withColumn("_turns", F.coalesce(F.sum("_new").over(running), F.lit(0)))
    cols = {}
    for name, w in windows.items():
        # Before row w + 1 there is nothing to subtract: the frame starts at the first row.
        n = F.col("_n") - F.coalesce(F.lag("_n", w).over(ordered), F.lit(0))
        s1 = F.col("_s1") - F.coalesce(F.lag("_s1", w).over(ordered), F.lit(0.0))
        s2 = F.col("_s2") - F.coalesce(F.lag("_s2", w).over(ordered), F.lit(0.0))
        var = F.greatest((s2 - s1 * s1 / w) / (w - 1), F.lit(0.0))
        # Differences of running sums leave a small rest where all values are equal.
        turns = F.col("_turns") - F.coalesce(F.lag("_turns", w - 1).over(ordered), F.lit(0))
        var = F.when(turns == 0, 0.0).otherwise(var)
        cols[name] = F.when(n == w, F.sqrt(var) * SQRT_TRADING_DAYS * 100.0)
    return sums.withColumns(cols).drop("_x", "_n", "_s1", "_s2", "_new", "_turns")
