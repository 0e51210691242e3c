"""Converting margin_var; notices, rates and values are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from marginwatch.plans import notices
from marginwatch.plans.currencies import convert_margin_var
from marginwatch.sources.schemas import MARGIN_SCANNING, MARKETS


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_values_in_euro(spark):
    def line(number: int, date: str, market: str, currency: str | None) -> tuple:
        return ("MARGINSCAN_A_20240102.CSV", number, date, market, "", currency, 1, None, None, "5", None, None, None, None)

    lines = [line(1, "02-JAN-24", "KC", None), line(2, "02-JAN-24", "KC", "GBP"), line(3, "05-JAN-24", "KC", " "), line(4, "02-JAN-24", "SB", "EUR")]
    scanning = spark.createDataFrame(lines, MARGIN_SCANNING)
    dedup = notices.dedup_notices(notices.type_notices(scanning))
    margin_var = spark.createDataFrame([(m, 1, jan(d), 100, 200, None, 50) for m, d in (("KC", 3), ("KC", 4), ("KC", 8), ("SB", 4))],
                                       "market string, tier int, date date, initial_margin long, nominal_value long, var_60 long, var_120 long")
    markets = spark.createDataFrame([("KC", "", "I", "F", 1), ("SB", "", "I", "G", 1)], MARKETS)
    instruments = spark.createDataFrame([("F", "USD"), ("G", "EUR ")], "symbol string, currency string")
    rates = [("GBP", 2, 1.5), ("GBP", 3, None), ("EUR", 4, 1.25), ("EUR", 4, 1.25), ("EUR", 5, float("nan")), ("EUR", 6, 0.0), ("EUR", 7, float("inf"))]
    fx = spark.createDataFrame([(c, jan(d), r) for c, d, r in rates], "currency string, rate_date date, usd_rate double")
    got = convert_margin_var(margin_var, scanning, dedup, markets, instruments, fx, "EUR").orderBy("market", "date")
    assert [tuple(r)[2:] for r in got.collect()] == [
        (jan(3), "GBP", "USD", False, None, None, None, None),
        (jan(4), "GBP", "USD", False, pytest.approx(120), pytest.approx(160), None, pytest.approx(40)),
        (jan(8), None, "USD", None, None, pytest.approx(160), None, pytest.approx(40)),
        (jan(4), "EUR", "EUR", True, 100, 200, None, 50),
    ]
