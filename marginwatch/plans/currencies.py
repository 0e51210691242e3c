"""Margins, lot values and VaR in one currency.

An exchange charges margins in the currency of its notices, while the vendor's prices may be in
another.  Daily exchange rates are few, so they are spread over the days on which they hold, and
every lookup is a plain join on currency and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions import trim_ws
from marginwatch.operators import asof_join, first_by
from marginwatch.plans.notices import type_notices

# The currency that rates are quoted in; it has no rates of its own.
BASE = "USD"


def currency_code(text: Column | str) -> Column:
    """A trimmed currency code; a blank one is NULL."""
    return F.nullif(trim_ws(text), F.lit(""))


def notice_currencies(scanning: DataFrame) -> DataFrame:
    """The currency of every notice: the first one that a published line of it has."""
    lines = type_notices(scanning, strict=False, carry=["currency"]).withColumn("currency", currency_code("currency"))
    return first_by(lines.where("currency is not null"), ["market", "tier", "eff_date"], ["source_file", "line_no"], ["currency"])


def rates_by_day(fx_rates: DataFrame, last: dt.date) -> DataFrame:
    """currency, date and rate for every day up to ``last`` on which a rate is known, the latest one before it.

    Rates that are missing, not finite or not above zero are passed over.
    """
    sound = fx_rates.where("usd_rate > 0 and usd_rate < double('infinity')")
    daily = sound.groupBy(currency_code("currency").alias("currency"), "rate_date").agg(F.max("usd_rate").alias("rate"))
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date")), 1), F.greatest("rate_date", F.lit(last)))
    spans = daily.withColumn("until", until)
    return spans.select("currency", F.explode(F.sequence("rate_date", "until")).alias("date"), "rate")


def convert_margin_var(margin_var: DataFrame, scanning: DataFrame, dedup: DataFrame, markets: DataFrame, instruments: DataFrame,
                       fx_rates: DataFrame, target: str = BASE) -> DataFrame:
    """``margin_var`` with its margins, lot values and VaR converted to ``target``.

    Margins are in the currency of the notice in force, the rest in that of the market's flat
    symbol.  A value is NULL if its currency or a rate for the day is not known, and unchanged
    if it is in ``target`` already.  ``same_currency`` tells whether both currencies are equal.
    """
    notices = dedup.select("market", "tier", "eff_date").join(notice_currencies(scanning), ["market", "tier", "eff_date"], "left")
    columns = ["market", "tier", "date", "initial_margin", "nominal_value", "var_60", "var_120"]
    rows = asof_join(margin_var.select(columns), notices.withColumnRenamed("currency", "margin_currency"), ["market", "tier"], "date", "eff_date",
                     ["margin_currency"], match_col="eff_date", how="left")
    quoted = markets.select("market", F.col("flat_symbol").alias("symbol")).join(instruments, "symbol").select("market", currency_code("currency").alias("price_currency"))
    rows = rows.join(quoted, "market", "left").withColumn("target_currency", F.lit(target))

    last = margin_var.agg(F.max("date")).first()[0]
    rates = rates_by_day(fx_rates, last)
    for side in ("margin", "price", "target"):
        named = rates.select(F.col("currency").alias(f"{side}_currency"), "date", F.col("rate").alias(f"{side}_rate"))
        rows = rows.join(named, [f"{side}_currency", "date"], "left")
        rows = rows.withColumn(f"{side}_rate", F.when(F.col(f"{side}_currency") == BASE, 1.0).otherwise(F.col(f"{side}_rate")))

    def converted(value: str, side: str) -> Column:
        amount = F.col(value).cast("double")
        return F.when(F.col(f"{side}_currency") == target, amount).otherwise(amount * F.col(f"{side}_rate") / F.col("target_rate")).alias(value)

    return rows.select("market", "tier", "date", "margin_currency", "price_currency", (F.col("margin_currency") == F.col("price_currency")).alias("same_currency"),
                       converted("initial_margin", "margin"), *[converted(c, "price") for c in ("nominal_value", "var_60", "var_120")])
