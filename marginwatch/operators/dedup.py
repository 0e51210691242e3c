"""Keep one row per group by a total order, and top-k per group.

``first_by`` and ``last_by`` are hash aggregates of ``min``/``max`` over a struct whose
leading fields are the order columns.  Spark combines them map-side before the shuffle,
so a hot key that holds a large share of the rows is reduced to one row per map task
before it is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _packed(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None) -> Column:
    payload = cols if cols is not None else [c for c in df.columns if c not in keys]
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*[F.col(c) for c in payload]).alias("_v"))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (ascending, NULLs first)."""
    agg = F.min(_packed(df, keys, order, cols)).alias("_p")
    return df.groupBy(*keys).agg(agg).select(*keys, "_p._v.*")


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``."""
    agg = F.max(_packed(df, keys, order, cols)).alias("_p")
    return df.groupBy(*keys).agg(agg).select(*keys, "_p._v.*")


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``keys`` in ``order``, numbered 1..k in ``rank_col``.

    A filtered ``row_number`` lets Spark insert a partial group limit before the
    shuffle, so at most ``k`` rows per key leave each map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
