"""Margin calls per account; trades and changes are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from marginwatch.plans.accounts import account_margin_calls, margin_changes


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_changes_in_dollars(spark):
    log = [("KC", 1, jan(1), 100.0, None), ("KC", 1, jan(2), 120.0, 100.0), ("KC", 1, jan(4), None, 120.0), ("SB", 1, jan(3), 90.0, 100.0), ("SB", 1, jan(9), 1.0, 2.0)]
    change_log = spark.createDataFrame(log, "market string, tier int, eff_date date, initial_margin double, previous_margin double")
    currencies = spark.createDataFrame([(*row[:3], "GBP" if row[0] == "KC" else "USD") for row in log], "market string, tier int, eff_date date, currency string")
    fx = spark.createDataFrame([("GBP", jan(1), 1.5)], "currency string, rate_date date, usd_rate double")
    got = margin_changes(change_log, currencies, fx, jan(1), jan(5)).orderBy("market")
    assert [tuple(r) for r in got.collect()] == [("KC", 1, jan(2), pytest.approx(30)), ("SB", 1, jan(3), -10.0)]


def test_calls(spark):
    changes = spark.createDataFrame([("KC", 1, jan(2), 5.0), ("KC", 1, jan(5), -1.0), ("KC", 1, jan(8), 2.5), ("SB", 1, jan(5), 4.0)],
                                    "market string, tier int, eff_date date, per_lot double")
    trades = [
        (1, "KC", jan(1), 2.0), (1, "KC", jan(2), 2.0), (1, "SB", jan(1), -1.0), (1, "KC", jan(8), 50.0),  # 10, then 4 back and 4 more, then 10
        (2, "KC", jan(1), 3.0), (2, "KC", jan(1), -3.0),  # nothing held
        (3, "KC", jan(5), -2.0), (3, "XX", jan(1), 9.0), (4, "SB", jan(5), 7.0),
    ]
    table = spark.createDataFrame([(a, m, 1, d, lots) for a, m, d, lots in trades], "account long, market string, tier int, traded date, lots double")
    got = account_margin_calls(table, changes).orderBy("account")
    assert [tuple(r) for r in got.collect()] == [(1, 2, 20.0, 10.0, jan(2)), (3, 1, 5.0, 5.0, jan(8))]
    assert account_margin_calls(table.limit(0), changes).isEmpty()
