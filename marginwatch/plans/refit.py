"""Per-contract refit of margin against daily VaR at a chosen volatility window.

The refit works on the aligned price calendar, where a day without an index close
counts as missing; it trains on first-published notices that parse, matched to the
last earlier-or-same day whose daily VaR exists, and fits one line per contract.
Every contract is fitted in the same plan: choosing a contract is a filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions import SQRT_TRADING_DAYS, contract_code
from marginwatch.operators import asof_join, fit_lines, log_return
from marginwatch.plans.notices import valid_events
from marginwatch.plans.prices import custom_window_vol

DEFAULT_WINDOW = 60
# Windows the report opens with: its presets and the start value of a custom one.
REPORT_WINDOWS = (60, 90, 120)
# Fewest events for which a contract line is fitted.
MIN_EVENTS = 3
# Windows the report offers: 5 to 750 rows in steps of 5.
SWEEP_WINDOWS = tuple(range(5, 751, 5))
# Markets that one task of the sweep takes, on average.
MARKETS_A_TASK = 50


def _lots(markets: DataFrame) -> DataFrame:
    return markets.where(F.col("lot").isNotNull()).select("market", "lot")


def refit_series(prices: DataFrame, markets: DataFrame, w: int = DEFAULT_WINDOW) -> DataFrame:
    """Per market date: ``rv_win`` on the aligned calendar and unrounded daily VaR.

    Markets without a lot multiplier give no rows.
    """
    vol = custom_window_vol(prices.select("market", "date", "gsci_close", "flat_close"), w)
    rows = vol.join(_lots(markets), "market")
    var_daily = F.col("flat_close") * F.col("lot") * F.col("rv_win") / 100.0 / SQRT_TRADING_DAYS
    return rows.select("market", "date", "flat_close", "lot", "rv_win", var_daily.alias("var_daily"))


def asof_last_valid_var(events: DataFrame, series: DataFrame) -> DataFrame:
    """Each valid event with the last day on or before it whose daily VaR exists.

    Missing values are removed before matching, so an event falls back to the last
    day with a value; events without one are dropped.  Candidates depend on the
    market only, so the match is keyed by market.
    """
    cand = series.where(F.col("var_daily").isNotNull()).select("market", "date", "var_daily")
    ev = events.select("source_file", "line_no", "market", "tier", "eff_date", "initial_margin")
    m = asof_join(ev, cand, ["market"], "eff_date", "date", ["var_daily"], match_col="matched_date")
    return m.select("source_file", "line_no", "market", "tier", "eff_date", "matched_date", "initial_margin", "var_daily")


def fit_contract_models(training: DataFrame, events: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """One line per contract with at least one valid event; NULL below ``min_events``."""
    fits = fit_lines(training, ["market", "tier"], "initial_margin", "var_daily", min_n=min_events)
    contracts = events.select("market", "tier").distinct()
    return contracts.join(fits, ["market", "tier"], "left").select(
        "market", "tier", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "intercept", "slope"
    )


def fit_summary(prices: DataFrame, markets: DataFrame, first_published: DataFrame, windows: Sequence[int]) -> DataFrame:
    """The line that ``refit_model`` fits for every contract and each of a few ``windows`` (5 to 750 rows).

    Contracts without a line keep a row per window; see ``refit_window_sweep`` for many windows.
    """
    if not windows or any(not 5 <= w <= 750 for w in windows):
        raise ValueError("windows are 5 to 750 rows")
    events = valid_events(first_published)
    fits = [
        fit_contract_models(asof_last_valid_var(events, refit_series(prices, markets, w)), events).withColumn("win", F.lit(w))
        for w in sorted(set(windows))
    ]
    return reduce(DataFrame.unionByName, fits).select(
        "market", "tier", contract_code("market", "tier").alias("contract"), "win", "n", "intercept", "slope"
    )


def refit_model(prices: DataFrame, markets: DataFrame, first_published: DataFrame, w: int = DEFAULT_WINDOW) -> DataFrame:
    """Contract lines refitted at window ``w`` and applied to every price date.

    ``first_published`` are the first-published notices (see
    ``notices.first_published_notice``); every contract with a kept line has some.
    One row per such contract and per price date of its market: ``rv_win``,
    ``var_daily`` and ``model_margin`` (NULL without a fit).  Markets without a lot
    multiplier give no rows.
    """
    series = refit_series(prices, markets, w)
    events = valid_events(first_published)
    fits = fit_contract_models(asof_last_valid_var(events, series), events)
    contracts = first_published.select("market", "tier").distinct()
    rows = series.join(contracts, "market").join(fits.drop("n"), ["market", "tier"], "left")
    model = F.col("intercept") + F.col("slope") * F.col("var_daily")
    return rows.select("market", "tier", "date", "rv_win", "var_daily", model.alias("model_margin"))


def score_contract_model(refit: DataFrame) -> DataFrame:
    """The refitted model margin per contract and price date."""
    return refit.select("market", "tier", "date", "model_margin")


def overlay_refit(margin_var: DataFrame, scores: DataFrame) -> DataFrame:
    """``margin_var`` rows with the refitted model margin in place of the stored one."""
    base = margin_var.drop("model_margin") if "model_margin" in margin_var.columns else margin_var
    return base.join(scores.select("market", "tier", "date", "model_margin"), ["market", "tier", "date"], "left")


def refit_window_sweep(prices: DataFrame, markets: DataFrame, first_published: DataFrame,
                       windows: Sequence[int] = SWEEP_WINDOWS, min_events: int = MIN_EVENTS) -> DataFrame:
    """Contract lines for every window of ``windows`` in one plan.

    Instead of one rolling window per candidate size, each market's returns get
    running sums (centred on the market's mean return for precision) and a running
    count of consecutive present returns.  A day's volatility for window ``w`` exists
    when that run is at least ``w`` and is the difference of two running sums.  The
    as-of match takes, for each event and window, the last day whose run reaches
    ``w``: one running ``last`` per window over the events and days of a market.
    Only matched (event, window) pairs are then priced, so the work is linear in
    days times windows for the match and in events times windows for the rest.  They
    are priced from the days of their market, held as one array, and fitted where they
    arise: the pairs, by far the most rows, are neither shuffled nor sorted.  The number of
    tasks grows with the markets, so that the memory of a task does not.
    """
    tasks = max(int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-markets.count() // MARKETS_A_TASK))
    events = valid_events(first_published).select("market", "tier", "eff_date", "initial_margin")
    order = Window.partitionBy("market").orderBy("date")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = prices.select("market", "date", "gsci_close", "flat_close").join(_lots(markets), "market").repartition(tasks, "market")
    base = base.withColumn("_r", log_return(F.col("gsci_close"), F.lag("gsci_close").over(order)))
    base = base.withColumn("idx", F.row_number().over(order)).withColumn("_rc", F.col("_r") - F.avg("_r").over(Window.partitionBy("market")))
    base = base.select(
        "market", "date", "idx", "flat_close", "lot",
        F.coalesce(F.sum("_rc").over(running), F.lit(0.0)).alias("s1"),
        F.coalesce(F.sum(F.col("_rc") * F.col("_rc")).over(running), F.lit(0.0)).alias("s2"),
        (F.col("idx") - F.max(F.when(F.col("_r").isNull(), F.col("idx"))).over(running)).alias("run"),
    )
    reach = F.when(F.col("flat_close").isNotNull(), F.col("run")).otherwise(F.lit(0))
    days = base.select("market", F.col("date").alias("_t"), F.lit(0).alias("_side"), F.col("idx"), reach.alias("_reach"),
                       F.lit(None).cast("int").alias("tier"), F.lit(None).cast("double").alias("initial_margin"))
    evs = events.select("market", F.col("eff_date").alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast("int").alias("idx"),
                        F.lit(None).cast("long").alias("_reach"), "tier", "initial_margin")
    u = days.unionByName(evs).repartition(tasks, "market")
    frame = Window.partitionBy("market").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matches = F.array(*[
        F.struct(F.lit(w).alias("win"), F.last(F.when(F.col("_reach") >= w, F.col("idx")), ignorenulls=True).over(frame).alias("at"))
        for w in windows
    ])
    matched = u.select("market", "_side", "tier", "initial_margin", matches.alias("_m")).where(F.col("_side") == 1)
    by_market = base.groupBy("market").agg(F.sort_array(F.collect_list(F.struct("idx", "flat_close", "lot", "s1", "s2"))).alias("_days"))

    def ends(match: Column) -> Column:
        day = match["at"] - 1
        return F.struct(match["win"].alias("win"), F.col("_days")[day].alias("end"), F.col("_days")[day - match["win"]].alias("start"))

    found = F.filter("_m", lambda match: match["at"] > match["win"])
    priced = matched.join(by_market, "market").select("market", "tier", "initial_margin", F.inline(F.transform(found, ends)))
    priced = priced.select("market", "tier", "initial_margin", "win", "end.flat_close", "end.lot", "end.s1", "end.s2", F.col("start.s1").alias("b1"), F.col("start.s2").alias("b2"))
    d1 = F.col("s1") - F.col("b1")
    d2 = F.col("s2") - F.col("b2")
    var = F.greatest((d2 - d1 * d1 / F.col("win")) / (F.col("win") - 1), F.lit(0.0))
    rv = F.sqrt(var) * SQRT_TRADING_DAYS * 100.0
    training = priced.select("market", "tier", "win", "initial_margin",
                             (F.col("flat_close") * F.col("lot") * rv / 100.0 / SQRT_TRADING_DAYS).alias("var_daily"))
    fits = fit_lines(training, ["market", "tier", "win"], "initial_margin", "var_daily", min_n=min_events)
    grid = events.select("market", "tier").distinct().select("market", "tier", F.explode(F.array(*[F.lit(w) for w in windows])).alias("win"))
    return grid.join(fits, ["market", "tier", "win"], "left").select(
        "market", "tier", "win", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "intercept", "slope"
    )
