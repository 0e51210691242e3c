"""Margin in force per contract day, VaR per lot, and the blended market model.

``margin_var`` repeats each price row for every contract tier of its market and finds
the notice in force by an as-of join on (market, tier).  The market model regresses
notice margins on daily VaR per market for two windows, pooling tiers, and scores
every row with the mean of the two predictions.  Both models are fitted on all history
and applied to the past as well: in-sample figures, not a backtest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions import SQRT_TRADING_DAYS, round_half_away, round_half_even
from marginwatch.operators import asof_join, fit_lines
from marginwatch.plans.prices import attach_lot_multiplier, daily_var, with_lot_values
from marginwatch.sources.schemas import VOL_WINDOWS

# Volatility windows of the market model.
MODEL_WINDOWS = (60, 120)


def expand_contracts(prices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each price row once per contract tier of its market (inner join on market).

    The contract list has a few rows per market and is broadcast; left to the planner,
    the prices would be shuffled before the list's size is known.
    """
    return prices.join(F.broadcast(contracts.select("market", "tier", "contract")), "market")


def asof_margin_in_force(expanded: DataFrame, dedup: DataFrame) -> DataFrame:
    """For each contract day, the latest notice effective on or before that day.

    Days before a contract's first notice are dropped.  A notice with a non-numeric
    rate gives a NULL margin; an earlier numeric rate is not used instead.
    """
    notices = dedup.select("market", "tier", "eff_date", "initial_margin")
    return asof_join(expanded, notices, ["market", "tier"], "date", "eff_date", ["initial_margin"], match_col="eff_date")


def build_margin_var(prices: DataFrame, dedup: DataFrame, markets: DataFrame,
                     windows: Sequence[int] = VOL_WINDOWS) -> DataFrame:
    """Margin in force and VaR per lot for every contract and price date."""
    contracts = dedup.select("market", "tier", "contract").distinct()
    in_force = asof_margin_in_force(expand_contracts(prices, contracts), dedup)
    rows = with_lot_values(attach_lot_multiplier(in_force, markets), windows)
    return rows.select(
        "market", "tier", "date", "contract", "gsci_close", "flat_close",
        *[f"rv_{w}" for w in windows],
        round_half_away("initial_margin").alias("initial_margin"),
        "nominal_value",
        *[f"var_{w}" for w in windows],
    )


def with_daily_var(margin_var: DataFrame, windows: Sequence[int] = MODEL_WINDOWS) -> DataFrame:
    """Daily VaR for the model windows, unrounded (scoring) and rounded (training)."""
    cols = {}
    for w in windows:
        cols[f"var_daily_{w}"] = daily_var(F.col(f"var_{w}"))
        cols[f"var_daily_{w}_r"] = round_half_away(daily_var(F.col(f"var_{w}")))
    return margin_var.withColumns(cols)


def asof_event_var(dedup: DataFrame, margin_var: DataFrame) -> DataFrame:
    """Training set of the market model.

    Each deduplicated notice takes the margin_var row of its contract with the latest
    date on or before its effective date.  Only after matching are rows kept that
    matched, have a positive rounded margin and both VaRs; an event never falls back
    to an earlier row.  Daily VaR is rounded half away from zero.

    ``margin_var`` may also be rows per market, without a tier, as VaR is the same for all
    contracts of a market; then fewer rows are moved.  A contract has no margin before its
    first notice, so earlier days don't match.
    """
    by = [k for k in ("market", "tier") if k in margin_var.columns]
    events = dedup.select(
        "market", "tier", F.col("eff_date").alias("event_date"),
        F.round("initial_margin", 0).alias("initial_margin"),
        F.min("eff_date").over(Window.partitionBy("market", "tier")).alias("_first"),
    )
    rows = margin_var.select(*by, "date", "var_60", "var_120")
    m = asof_join(events, rows, by, "event_date", "date", ["var_60", "var_120"], match_col="matched_date")
    m = m.where(F.col("matched_date") >= F.col("_first"))
    m = m.where((F.col("initial_margin") > 0) & F.col("var_60").isNotNull() & F.col("var_120").isNotNull())
    return m.select(
        "market", "tier", "event_date", "matched_date", "initial_margin",
        F.round(F.col("var_60") / SQRT_TRADING_DAYS, 0).alias("var_daily_60"),
        F.round(F.col("var_120") / SQRT_TRADING_DAYS, 0).alias("var_daily_120"),
    )


def fit_market_models(training: DataFrame, windows: Sequence[int] = MODEL_WINDOWS) -> DataFrame:
    """One least-squares line per market and window, pooling tiers."""
    pairs = F.array(*[F.struct(F.lit(w).alias("win"), F.col(f"var_daily_{w}").alias("x")) for w in windows])
    long = training.select("market", "initial_margin", F.inline(pairs))
    return fit_lines(long, ["market", "win"], "initial_margin", "x").select("market", "win", "n", "intercept", "slope")


def _coefficients(models: DataFrame, windows: Sequence[int]) -> DataFrame:
    aggs = []
    for w in windows:
        aggs.append(F.max(F.when(F.col("win") == w, F.col("intercept"))).alias(f"a{w}"))
        aggs.append(F.max(F.when(F.col("win") == w, F.col("slope"))).alias(f"b{w}"))
    return models.groupBy("market").agg(*aggs)


def score_blended_model(margin_var: DataFrame, models: DataFrame) -> DataFrame:
    """Mean of the market's 60- and 120-window predictions for every margin_var row.

    ``raw_model_margin`` is unrounded; ``model_margin`` rounds it half to even.  NULL
    when a model, a coefficient or either VaR is missing; not floored at zero.  The
    coefficient table has one row per market and is broadcast, so the rows of
    ``margin_var`` stay where they are.
    """
    coef = _coefficients(models, MODEL_WINDOWS)
    rows = margin_var.join(F.broadcast(coef), "market", "left")
    p60 = F.col("a60") + F.col("b60") * (F.col("var_60") / SQRT_TRADING_DAYS)
    p120 = F.col("a120") + F.col("b120") * (F.col("var_120") / SQRT_TRADING_DAYS)
    raw = (p60 + p120) / 2.0
    scored = rows.withColumn("raw_model_margin", raw).drop(*coef.columns[1:])
    return scored.withColumn("model_margin", round_half_even("raw_model_margin"))


def attach_model_margin(margin_var: DataFrame, scores: DataFrame) -> DataFrame:
    """Replace ``model_margin`` of ``margin_var`` by ``scores`` matched on (date, market, contract)."""
    s = scores.select("date", "market", "contract", "model_margin")
    base = margin_var.drop("model_margin") if "model_margin" in margin_var.columns else margin_var
    return base.join(s, ["date", "market", "contract"], "left")


def build_model_margin(margin_var: DataFrame, dedup: DataFrame) -> DataFrame:
    """``margin_var`` with the blended market model margin on every row.

    Training, fitting and scoring compose one plan; the score is a projection over
    ``margin_var`` joined to a one-row-per-market coefficient table.
    """
    models = fit_market_models(asof_event_var(dedup, margin_var))
    scored = score_blended_model(margin_var, models)
    return scored.drop("raw_model_margin")


def margin_var_with_model(prices: DataFrame, dedup: DataFrame, markets: DataFrame) -> DataFrame:
    """``build_model_margin`` of ``build_margin_var``, for a margin_var that is not stored in between.

    The models are trained on the prices of each market, not on a second computation of margin_var.
    """
    per_market = with_lot_values(attach_lot_multiplier(prices, markets), MODEL_WINDOWS)
    models = fit_market_models(asof_event_var(dedup, per_market))
    return score_blended_model(build_margin_var(prices, dedup, markets), models).drop("raw_model_margin")
