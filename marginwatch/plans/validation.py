"""How well margins and the refitted model held up on days and notices they had not seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions import round_half_away
from marginwatch.operators import asof_join, running_lines
from marginwatch.plans.prices import attach_lot_multiplier
from marginwatch.plans.refit import MIN_EVENTS

# Moves, margins, gaps and ratios this close to each other, relative to their size, count as equal.
TOLERANCE = 1e-9
# Spans of trading days over which surges of margins are looked for.
SURGE_SPANS = (1, 5, 20, 60)


def margin_coverage(margin_var: DataFrame, markets: DataFrame) -> DataFrame:
    """Per contract, how often the margin held overnight covered the next price move of one lot.

    Days without a flat close are passed over.  A day is compared with the one before it and
    that day's margin, so a margin that takes effect on the day of the move comes too late.
    Days without a lot multiplier or a positive margin are not tested.
    """
    contract = Window.partitionBy("market", "tier")
    by_date = contract.orderBy("date")
    priced = attach_lot_multiplier(margin_var.where(F.col("flat_close").isNotNull()), markets)
    moved = priced.select(
        "market", "tier", "date",
        (F.abs(F.col("flat_close") - F.lag("flat_close").over(by_date)) * F.col("lot")).alias("move"),
        F.lag("initial_margin").over(by_date).alias("margin"),
    )
    tested = moved.where((F.col("margin") > 0) & F.col("move").isNotNull()).withColumn("ratio", F.col("move") / F.col("margin"))
    tested = tested.withColumn("worst_ratio", F.max("ratio").over(contract))
    days, breaches = F.count(F.lit(1)), F.count(F.when(F.col("ratio") > 1 + TOLERANCE, True))
    return tested.groupBy("market", "tier").agg(
        days.alias("tested_days"),
        breaches.alias("breaches"),
        (1 - breaches / days).alias("coverage"),
        F.max("worst_ratio").alias("worst_ratio"),
        F.min(F.when(F.col("ratio") >= F.col("worst_ratio") * (1 - TOLERANCE), F.col("date"))).alias("worst_date"),
    )


def margin_surges(margin_var: DataFrame, spans: Sequence[int] = SURGE_SPANS) -> DataFrame:
    """Per contract and span, the sharpest rise of its margin and of its VaR, in percent, with their dates.

    A span counts the trading days that have both a positive margin and a positive 60-day VaR.
    If a value never rose, its greatest change is given, and of equal changes the earliest.
    """
    by_date = Window.partitionBy("market", "tier").orderBy("date")
    days = margin_var.where("initial_margin > 0 and var_60 > 0")
    changes = {f"{c}_{s}": (F.col(c) / F.lag(c, s).over(by_date) - 1) * 100 for s in spans for c in ("initial_margin", "var_60")}

    def greatest(c: str, s: int) -> Column:
        change = F.struct(F.col(f"{c}_{s}").alias("rise"), (-F.unix_date("date")).alias("day"))
        return F.max(F.when(F.col(f"initial_margin_{s}").isNotNull(), change))

    # All spans of a contract in one group: its days are in order already, so they are not sorted anew for each span.
    by_span = F.array(*[F.struct(F.lit(s).alias("span"), greatest("initial_margin", s).alias("margin"), greatest("var_60", s).alias("var")) for s in spans])
    found = days.withColumns(changes).groupBy("market", "tier").agg(by_span.alias("_spans")).select("market", "tier", F.inline("_spans")).where("margin is not null")
    columns = [column for c in ("margin", "var") for column in (F.col(f"{c}.rise").alias(f"{c}_rise"), F.date_from_unix_date(-F.col(f"{c}.day")).alias(f"{c}_date"))]
    return found.select("market", "tier", "span", *columns)


def backtest_margin_model(training: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """Forecast each notice of ``training`` from the same contract's notices of earlier days.

    ``training`` is the refit's training set.  ``predicted_margin`` comes from the line through
    the earlier notices, NULL when they are fewer than ``min_events`` or all at one daily VaR;
    ``previous_margin`` is the forecast of no change.  The lines are running aggregates over
    a range of days, so a contract's whole history is fitted in one pass.
    """
    contract = Window.partitionBy("market", "tier")
    earlier = contract.orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    first_of_day = F.row_number().over(Window.partitionBy("market", "tier", "_day").orderBy("source_file", "line_no")) == 1
    events = training.withColumn("_day", F.unix_date("eff_date"))
    events = events.withColumn("_standing", F.when(first_of_day, F.col("initial_margin")))
    x, y = F.col("var_daily"), F.col("initial_margin")
    known = events.select(
        "source_file", "line_no", "market", "tier", "eff_date", "initial_margin", "var_daily",
        F.count(F.lit(1)).over(earlier).alias("n_train"),
        F.last("_standing", ignorenulls=True).over(earlier).alias("previous_margin"),
        F.regr_intercept(y, x).over(earlier).alias("_a"),
        F.regr_slope(y, x).over(earlier).alias("_b"),
        (F.min(x).over(earlier) < F.max(x).over(earlier)).alias("_varied"),
    )
    fitted = (F.col("n_train") >= min_events) & F.col("_varied")
    return known.select(
        "source_file", "line_no", "market", "tier", "eff_date", "n_train", "initial_margin", "previous_margin",
        F.when(fitted, F.col("_a") + F.col("_b") * x).alias("predicted_margin"),
    )


def gap_before_changes(margin_var: DataFrame, dedup: DataFrame, training: DataFrame, series: DataFrame, horizon: int = 30,
                       min_events: int = MIN_EVENTS) -> DataFrame:
    """Per market and band of the gap between margin and model, how often a raise or a cut came next.

    The model of a day is the contract's line through the notices of ``training`` that were in
    effect by then, at the day's VaR in ``series``.  Gaps are in percent of the margin, in bands
    of ten from -100 to 90 that also take what lies beyond.  The next change is the first notice
    within ``horizon`` days whose margin differs from the day's; days on which that
    span is not over yet are left out.
    """
    contract = ["market", "tier"]
    last = margin_var.agg(F.date_sub(F.max("date"), horizon).alias("_last"))
    days = margin_var.where("initial_margin > 0").select(*contract, "date", "initial_margin")
    days = days.join(F.broadcast(last), F.col("date") <= F.col("_last")).drop("_last")

    lines = running_lines(training, contract, "eff_date", "initial_margin", "var_daily", min_events)
    known = asof_join(days, lines, contract, "date", "eff_date", ["intercept", "slope"], match_col="fitted_on")
    known = known.join(series.select("market", "date", "var_daily"), ["market", "date"])
    gap = (1 - (F.col("intercept") + F.col("slope") * F.col("var_daily")) / F.col("initial_margin")) * 100
    band = F.greatest(F.lit(-100), F.least(F.lit(90), F.floor((gap + TOLERANCE) / 10) * 10)).cast("int")
    known = known.where(gap.isNotNull()).withColumns({"band": band, "_next_day": F.date_add("date", 1)})

    # Of notices that repeat a margin only the first is a change, so the next one always differs.
    margin = round_half_away("initial_margin")
    notices = dedup.select(*contract, "eff_date", margin.alias("new_margin")).where("new_margin is not null")
    before = F.lag("new_margin").over(Window.partitionBy(*contract).orderBy("eff_date"))
    changes = notices.withColumn("_before", before).where("_before is null or _before != new_margin")
    judged = asof_join(known, changes, contract, "_next_day", "eff_date", ["new_margin"], match_col="changed_on", direction="forward", how="left")
    new = F.when(F.col("changed_on") <= F.date_add("date", horizon), F.col("new_margin"))
    return judged.groupBy("market", "band").agg(
        F.count(F.lit(1)).alias("tested_days"),
        F.count_if(new > F.col("initial_margin")).alias("raises"),
        F.count_if(new < F.col("initial_margin")).alias("cuts"),
    )
