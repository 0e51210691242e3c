"""Tables with a few rows per market are broadcast, so that contract days are not shuffled to meet them."""

from __future__ import annotations

import datetime as dt

import pytest

from marginwatch.plans.margins import asof_event_var, expand_contracts, score_blended_model


@pytest.fixture
def no_automatic_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def test_contract_days_are_not_shuffled_by_market(spark, no_automatic_broadcast):
    days = spark.createDataFrame([("KC", 1, 100, 100)], "market string, tier int, var_60 long, var_120 long")
    models = spark.createDataFrame([("KC", 60, 1.0, 2.0)], "market string, win int, intercept double, slope double")
    contracts = spark.createDataFrame([("KC", 1, "KC1")], "market string, tier int, contract string")
    for joined in (score_blended_model(days, models), expand_contracts(days.drop("tier"), contracts)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_prices_of_a_market_train_like_its_contract_days(spark):
    def on(day: int) -> dt.date:
        return dt.date(2024, 1, day)

    # Tier 2 has its first notice on a day without prices, so that notice has no day to match.
    notices = [("KC", 1, on(2), 5.0), ("KC", 1, on(9), 6.0), ("KC", 2, on(5), 7.0), ("KC", 2, on(8), 8.0)]
    dedup = spark.createDataFrame(notices, "market string, tier int, eff_date date, initial_margin double")
    prices = [("KC", on(day), 100.0 * day, 50.0 * day) for day in (1, 2, 4, 8)]
    per_market = spark.createDataFrame(prices, "market string, date date, var_60 double, var_120 double")
    contract_days = per_market.join(dedup.groupBy("market", "tier").agg({"eff_date": "min"}), "market").where("date >= `min(eff_date)`")
    got, want = (sorted(map(tuple, asof_event_var(dedup, rows).collect())) for rows in (per_market, contract_days))
    assert got == want
    assert [row[:4] for row in got] == [("KC", 1, on(2), on(2)), ("KC", 1, on(9), on(8)), ("KC", 2, on(8), on(8))]
