"""What margin changes cost the accounts that hold the contracts.

An exchange that raises a margin calls the difference for every open lot, and pays it back when
it lowers the margin.  Trades are summed per account, contract and the change they first count
for before they move, so a contract that most accounts trade is no burden for a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.plans.currencies import BASE, rates_by_day
from marginwatch.sources.tables import bounded_broadcast

# The smallest netted call that counts, and how close calls are that count as equal.
LEAST_CALL, TOLERANCE = 0.01, 1e-9


def margin_changes(change_log: DataFrame, currencies: DataFrame, fx_rates: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Changes from ``since`` to ``until`` with what each calls per lot in dollars: market, tier, eff_date, per_lot.

    ``change_log`` has every notice with its ``previous_margin``, and ``currencies`` the currency
    of each.  Changes with a margin or an exchange rate missing are left out.
    """
    changes = change_log.where(F.col("eff_date").between(F.lit(since), F.lit(until)))
    changes = changes.select("market", "tier", "eff_date", (F.col("initial_margin") - F.col("previous_margin")).alias("change")).where("change is not null")
    rates = rates_by_day(fx_rates, until).select("currency", F.col("date").alias("eff_date"), "rate")
    priced = changes.join(currencies, ["market", "tier", "eff_date"]).join(rates, ["currency", "eff_date"], "left")
    rate = F.when(F.col("currency") == BASE, 1.0).otherwise(F.col("rate"))
    return priced.select("market", "tier", "eff_date", (F.col("change") * rate).alias("per_lot")).where("per_lot is not null")


def account_margin_calls(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Per account, the days on which ``changes`` called cash for the lots it held, and how much.

    ``trades`` (account, market, tier, traded, lots) have negative lots for sales; a trade counts
    for changes that take effect after its day, and not at all if any of its values is missing.  Long and short positions pay alike.  Calls and
    repayments of a day are netted over an account's contracts.
    """
    # The changes of a period are few per contract, so each holds its list of them.
    schedule = changes.groupBy("market", "tier").agg(F.sort_array(F.collect_list(F.struct("eff_date", "per_lot"))).alias("changes"))
    schedule = bounded_broadcast(schedule)
    after = F.filter("changes", lambda c: c["eff_date"] > F.col("traded"))
    counted = trades.dropna().join(schedule, ["market", "tier"]).withColumn("eff_date", F.get(after, F.lit(0))["eff_date"]).where("eff_date is not null")
    bought = counted.groupBy("account", "market", "tier", "eff_date").agg(F.sum("lots").alias("lots"))

    # An account has at most one sum per contract and change, whatever it traded.
    history = bought.groupBy("account", "market", "tier").agg(F.collect_list(F.struct("eff_date", "lots")).alias("bought"))
    called = history.join(schedule, ["market", "tier"]).select("account", "bought", F.inline("changes"))
    held = F.aggregate("bought", F.lit(0.0), lambda total, b: total + F.when(b["eff_date"] <= F.col("eff_date"), b["lots"]).otherwise(0.0))
    daily = called.select("account", "eff_date", (F.abs(held) * F.col("per_lot")).alias("call")).groupBy("account", "eff_date").agg(F.sum("call").alias("call"))

    days = daily.where(F.col("call") >= LEAST_CALL).withColumn("largest", F.max("call").over(Window.partitionBy("account")))
    return days.groupBy("account").agg(
        F.count(F.lit(1)).alias("call_days"),
        F.sum("call").alias("called"),
        F.max("largest").alias("largest_call"),
        F.min(F.when(F.col("call") >= F.col("largest") * (1 - TOLERANCE), F.col("eff_date"))).alias("largest_date"),
    )
