"""Steps of the margin model on small cases worked by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marginwatch.plans import margins, prices, refit, report
from marginwatch.plans.prices import merge_closes


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def tuples(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_notice_in_force(spark):
    days = spark.createDataFrame([("KC", 1, jan(d)) for d in (3, 4, 5, 8, 9)], "market string, tier int, date date")
    notices = spark.createDataFrame([("KC", 1, jan(4), 100.0), ("KC", 1, jan(6), 200.0), ("KC", 1, jan(9), None)], "market string, tier int, eff_date date, initial_margin double")
    got = margins.asof_margin_in_force(days, notices).select("date", "initial_margin")
    assert tuples(got, "date") == [(jan(4), 100.0), (jan(5), 100.0), (jan(8), 200.0), (jan(9), None)]


def test_nearest_price(spark):
    events = spark.createDataFrame([("KC", 1, jan(d)) for d in (1, 6, 7, 20)], "market string, tier int, eff_date date")
    rows = spark.createDataFrame([("KC", 1, jan(5), 1.0), ("KC", 1, jan(9), 2.0)], "market string, tier int, date date, flat_close double")
    got = report.nearest_price_at_event(events, rows).select("eff_date", "matched_date")
    assert tuples(got, "eff_date") == [(jan(1), jan(5)), (jan(6), jan(5)), (jan(7), jan(9)), (jan(20), jan(9))]


def test_volatility(spark):
    closes = spark.createDataFrame([("KC", jan(i + 1), c, None) for i, c in enumerate((100.0, 110.0, 99.0, 108.9))], "market string, date date, gsci_close double, flat_close double")
    got = tuples(prices.with_volatility(closes, [2, 3]).select("date", "rv_2", "rv_3"), "date")
    assert [r[1] for r in got] == [None, None, pytest.approx(225.252297), pytest.approx(225.252297)]
    assert [r[2] for r in got] == [None, None, None, pytest.approx(183.917730)]


def test_value_at_risk(spark):
    row = spark.createDataFrame([(200.0, 375, 25.0)], "flat_close double, lot int, rv_60 double")
    got = prices.with_lot_values(row, [60])
    assert tuple(got.select("nominal_value", "var_60", prices.daily_var(got["var_60"])).first()) == (75000, 18750, pytest.approx(1181.138978))


def test_upsert(spark):
    schema = "market string, date date, gsci_close double, flat_close double, fetched_at timestamp, delivery_id long"
    old, new = dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 9)
    stored = spark.createDataFrame([("KC", jan(4), 1.0, None, old, 1), ("KC", jan(5), 2.0, None, old, 1)], schema)
    incoming = spark.createDataFrame([("KC", jan(5), None, 7.0, new, 2), ("KC", jan(8), 3.0, None, new, 2)], schema)
    assert tuples(merge_closes(stored, incoming).select("date", "gsci_close"), "date") == [(jan(4), 1.0), (jan(5), None), (jan(8), 3.0)]
    assert tuples(merge_closes(stored, incoming, full=True).select("date"), "date") == [(jan(5),), (jan(8),)]


def test_model_line_and_score(spark):
    points = [("KC", 1200.0, 100.0, 100.0), ("KC", 1400.0, 200.0, 200.0), ("KC", 1600.0, 300.0, 300.0), ("SB", 5.0, 7.0, 7.0), ("SB", 6.0, 7.0, 7.0)]
    models = margins.fit_market_models(spark.createDataFrame(points, "market string, initial_margin double, var_daily_60 double, var_daily_120 double"))
    got = {(r["market"], r["win"]): (r["intercept"], r["slope"]) for r in models.collect()}
    assert got["KC", 60] == got["KC", 120] == (pytest.approx(1000), pytest.approx(2))
    assert got.get(("SB", 60), (None, None)) == (None, None)


def test_split_gap(spark):
    rows = spark.createDataFrame([(1, 5), (2, -3), (3, None)], "day int, gap long")
    assert tuples(report.with_split_gap(rows), "day") == [(1, 5, 5, 0), (2, -3, 0, -3), (3, None, None, None)]


def test_refitted_margin_replaces_the_stored_one(spark):
    stored = spark.createDataFrame([("KC", 1, jan(4), 9), ("KC", 1, jan(5), 9)], "market string, tier int, date date, model_margin long")
    scores = spark.createDataFrame([("KC", 1, jan(4), 4)], "market string, tier int, date date, model_margin long")
    assert tuples(refit.overlay_refit(stored, scores).select("date", "model_margin"), "date") == [(jan(4), 4), (jan(5), None)]
