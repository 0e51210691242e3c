"""As-of joins: match each left row with the right row nearest in time on the same key.

Spark has no public as-of join, so it is composed from a union and a running window:
both sides are tagged and unioned, partitioned by the key and ordered by time, and
``last(struct, ignorenulls=True)`` over a running frame carries the newest right row
forward to every left row.  Right rows sort before left rows of the same time, so
equal times match.  The right values travel inside one struct, which is what lets a
NULL value be carried instead of skipped.

Cost: one shuffle on the key and one sort per direction; each key's series is read
once, in order, so the work is linear in the rows of a key.  The right side must be
unique per (key, time); callers deduplicate it first.

A key whose series is too long for one task is cut into stretches of time (``stretch``).
Each is matched on its own, and a left row without a match there takes the nearest right
row of the stretches before it, of which each hands on a single one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEFT, _RIGHT = 1, 0


def _tagged_union(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
                  right_cols: Sequence[str], match_col: str) -> DataFrame:
    lstruct = F.struct(*[F.col(c) for c in left.columns])
    rstruct = F.struct(F.col(right_on).alias(match_col), *[F.col(c) for c in right_cols])
    ltype = left.select(lstruct.alias("s")).schema["s"].dataType
    rtype = right.select(rstruct.alias("s")).schema["s"].dataType
    lside = left.select(
        *[F.col(k) for k in by],
        F.col(left_on).alias("_t"),
        F.lit(_LEFT).alias("_side"),
        lstruct.alias("_l"),
        F.lit(None).cast(rtype).alias("_r"),
    )
    clean_right = right.where(F.col(right_on).isNotNull())
    for k in by:
        clean_right = clean_right.where(F.col(k).isNotNull())
    rside = clean_right.select(
        *[F.col(k) for k in by],
        F.col(right_on).alias("_t"),
        F.lit(_RIGHT).alias("_side"),
        F.lit(None).cast(ltype).alias("_l"),
        rstruct.alias("_r"),
    )
    return lside.unionByName(rside)


def _carry(by: Sequence[str], forward: bool) -> Column:
    order = [F.col("_t").desc() if forward else F.col("_t").asc(), F.col("_side").asc()]
    frame = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.when(F.col("_t").isNotNull(), F.last("_r", ignorenulls=True).over(frame))


def _carry_over_stretches(u: DataFrame, by: Sequence[str], forward: bool) -> DataFrame:
    """``u`` with the carried right row in ``_m``, each ``_stretch`` of a key in a task of its own."""
    keys = [*by, "_stretch"]
    time = F.when(F.col("_side") == _RIGHT, F.col("_t"))
    outermost = F.min_by("_r", time) if forward else F.max_by("_r", time)
    order = F.col("_stretch").desc() if forward else F.col("_stretch").asc()
    earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    edges = u.where(F.col("_t").isNotNull()).groupBy(*keys).agg(outermost.alias("_edge"))
    edges = edges.select(*keys, F.last("_edge", ignorenulls=True).over(earlier).alias("_before"))
    carried = u.withColumn("_m", _carry(keys, forward)).join(edges, keys, "left")
    return carried.withColumn("_m", F.coalesce("_m", "_before"))


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
              right_cols: Sequence[str], match_col: str = "matched_time", direction: str = "backward",
              how: str = "inner", stretch: Callable[[Column], Column] | None = None) -> DataFrame:
    """Attach to each left row the right row with the latest time <= the left time.

    ``direction='forward'`` takes the earliest right time >= the left time instead.
    The result has every left column, ``match_col`` (the matched right time) and
    ``right_cols``.  ``how='inner'`` drops left rows without a match; ``'left'`` keeps
    them with NULLs.  There is no tolerance on the distance.

    ``stretch`` maps a time to the stretch it lies in, never falling as time goes on, such as
    ``F.year``; the rows of one key are then spread over a task for each stretch.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"unknown direction {direction!r}")
    if how not in ("inner", "left"):
        raise ValueError(f"unknown join type {how!r}")
    u = _tagged_union(left, right, by, left_on, right_on, right_cols, match_col)
    forward = direction == "forward"
    if stretch is None:
        m = u.withColumn("_m", _carry(by, forward))
    else:
        m = _carry_over_stretches(u.withColumn("_stretch", stretch(F.col("_t"))), by, forward)
    m = m.where(F.col("_side") == _LEFT)
    if how == "inner":
        m = m.where(F.col("_m").isNotNull())
    return m.select("_l.*", *[F.col("_m").getField(c).alias(c) for c in [match_col, *right_cols]])


def asof_nearest(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
                 right_cols: Sequence[str], match_col: str = "matched_time", how: str = "inner") -> DataFrame:
    """Attach the right row nearest in time, before or after; a tie takes the later time.

    Times must be dates.  Both directions are taken in one pass over the tagged union,
    so the key is shuffled once; each direction adds one sort.
    """
    u = _tagged_union(left, right, by, left_on, right_on, right_cols, match_col)
    u = u.withColumn("_b", _carry(by, False)).withColumn("_f", _carry(by, True)).where(F.col("_side") == _LEFT)
    back_gap = F.datediff(F.col("_t"), F.col("_b").getField(match_col))
    fwd_gap = F.datediff(F.col("_f").getField(match_col), F.col("_t"))
    pick = (
        F.when(F.col("_b").isNull(), F.col("_f"))
        .when(F.col("_f").isNull(), F.col("_b"))
        .when(fwd_gap <= back_gap, F.col("_f"))
        .otherwise(F.col("_b"))
    )
    m = u.withColumn("_m", pick)
    if how == "inner":
        m = m.where(F.col("_m").isNotNull())
    return m.select("_l.*", *[F.col("_m").getField(c).alias(c) for c in [match_col, *right_cols]])
