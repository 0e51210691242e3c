"""Coverage, backtest and change reports; the small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginwatch import jobs
from marginwatch.plans import notices
from marginwatch.plans.refresh import changed_days
from marginwatch.plans.validation import backtest_margin_model, gap_before_changes, margin_coverage, margin_surges
from marginwatch.sources.schemas import MARKETS


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_margin_coverage(spark):
    rows = [("KC", 1, jan(2), 10.0, 1000), ("KC", 1, jan(3), 12.0, 1000), ("KC", 1, jan(4), None, 5), ("KC", 1, jan(8), 9.0, 900),
            ("SB", 1, jan(2), 10.0, None), ("SB", 1, jan(3), 12.0, 7)]
    table = spark.createDataFrame(rows, "market string, tier int, date date, flat_close double, initial_margin long")
    markets = spark.createDataFrame([("KC", "", "", "", 400), ("SB", "", "", "", 10)], MARKETS)
    assert [tuple(r) for r in margin_coverage(table, markets).collect()] == [("KC", 1, 2, 1, 0.5, 1.2, jan(8))]


def test_margin_surges(spark):
    rows = [("KC", 1, jan(d), m, v) for d, m, v in ((2, 100, 50), (3, 120, 40), (4, None, 900), (5, 90, 40), (8, 180, 30), (9, 7, 0))]
    table = spark.createDataFrame(rows, "market string, tier int, date date, initial_margin long, var_60 long")
    got = [tuple(r) for r in margin_surges(table, (1, 2, 9)).orderBy("span").collect()]
    assert got == [("KC", 1, 1, pytest.approx(100), jan(8), pytest.approx(0), jan(5)), ("KC", 1, 2, pytest.approx(50), jan(8), pytest.approx(-20), jan(5))]


def test_margin_surges_sort_each_contract_once(spark):
    table = spark.createDataFrame([("KC", 1, jan(2), 100, 50)], "market string, tier int, date date, initial_margin long, var_60 long")
    plan = margin_surges(table, (1, 2, 9))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_missed_margins(spark):
    lines = [("a", 1, "02-JAN-24", "100", "90"), ("a", 2, "03-JAN-24", "n/a", "100"), ("a", 3, "04-JAN-24", "130", "120"),
             ("a", 4, "05-JAN-24", "140", "130"), ("a", 5, "08-JAN-24", "150", "145"), ("b", 1, "05-JAN-24", "145.0", "130"), ("b", 2, "09-JAN-24", "150", "n/a")]
    scanning = spark.createDataFrame([(f, n, d, "KC", 1, new, old, None) for f, n, d, new, old in lines],
                                     "source_file string, line_no long, effective_date string, market string, tier int, new_applied_margin_rate string, previous_applied_margin_rate string, percentage_change string")
    digest, typed = notices.notice_digest(scanning), notices.type_notices(scanning)
    got = notices.recover_missed_margins(notices.dedup_notices(typed), digest, typed).orderBy("from_date")
    assert [tuple(r) for r in got.collect()] == [("KC", 1, jan(3), jan(3), None, 120.0, False), ("KC", 1, jan(5), jan(7), 140.0, 145.0, True)]


def test_backtest_learns_from_earlier_days_only(spark):
    schema = "source_file string, line_no long, market string, tier int, eff_date date, initial_margin double, var_daily double"
    rows = [("a", 1, "KC", 1, jan(1), 12.0, 1.0), ("b", 2, "KC", 1, jan(2), 14.0, 2.0), ("b", 1, "KC", 1, jan(2), 16.0, 3.0),
            ("c", 1, "KC", 1, jan(5), 99.0, 10.0), ("c", 2, "KC", 1, jan(5), 98.0, -6.0), ("c", 1, "KC", 2, jan(5), 9.0, 1.0)]
    got = backtest_margin_model(spark.createDataFrame(rows, schema)).orderBy("tier", "source_file", "line_no")
    values = [tuple(r) for r in got.select("n_train", "previous_margin", "predicted_margin").collect()]
    assert values == [(0, None, None), (1, 12.0, None), (1, 12.0, None), (3, 16.0, pytest.approx(30)), (3, 16.0, pytest.approx(-2)), (0, None, None)]


def test_changed_days(spark):
    schema = "market string, tier int, date date, initial_margin long, gsci_close double, flat_close double, var_60 long"
    old = [("KC", 1, jan(1), 5, None, 1.0, 10), ("KC", 1, jan(2), 5, 1.0, 1.0, 10), ("KC", 1, jan(3), 5, 1.0, 1.0, None), ("KC", 1, jan(4), 5, 1.0, 1.0, 1)]
    new = [("KC", 1, jan(1), 5, None, 1.0, 11), ("KC", 1, jan(2), 6, 1.0, 1.0, 10), ("KC", 1, jan(3), 5, 1.0, 1.0, 3), ("KC", 1, jan(5), 5, 1.0, 1.0, 1)]
    got = changed_days(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).orderBy("date")
    assert [(r["date"], r["change"]) for r in got.collect()] == [(jan(2), "revised"), (jan(3), "revised"), (jan(4), "removed"), (jan(5), "added")]


def test_changes_since_the_start_are_additions(spark, sf001):
    changes = jobs.refresh_changes(spark, sf001, since="1990-01-01 00:00:00")
    quotes = jobs.refresh_changes(spark, sf001)
    assert {r["change"] for r in changes.select("change").distinct().collect()} == {"added"}
    assert changes.count() == jobs.build_margin_var(spark, sf001).count() > quotes.count() > 0


def test_stored_report_equals_the_rebuilt_one(spark, sf001):
    store = jobs.new_store(spark)
    with pytest.raises(FileNotFoundError, match="margin_scanning"):
        jobs.load_tables(spark, sf001, "prices", store)
    jobs.refresh_tables(spark, sf001, strict=False, store=store)
    assert jobs.load_tables(spark, sf001, "prices", store).exceptAll(jobs.build_prices(spark, sf001)).isEmpty()
    market, tier = jobs.margin_report_events(spark, sf001).select("market", "tier").first()
    got = jobs.report_for_contract(spark, sf001, market, tier, store=store)
    chosen = (F.col("market") == market) & (F.col("tier") == tier)
    for part, job in (("history", jobs.margin_report_history), ("kpi", jobs.margin_report_kpis), ("event", jobs.margin_report_events)):
        want = job(spark, sf001).where(chosen)
        assert got.where(F.col("part") == part).count() == want.count() > 0
    want = jobs.margin_report_history(spark, sf001).where(chosen).select("date", F.round("gap", 6))
    assert got.where("part = 'history'").select("date", F.round("gap", 6)).exceptAll(want).isEmpty()
    assert jobs.report_for_contract(spark, sf001, "no such market", 1, store=store).isEmpty()


def test_fit_summary_has_the_lines_of_the_refit(spark, sf001):
    got = jobs.refit_fit_summary(spark, sf001, [90, 60, 60])
    fits = jobs.fit_contract_models(spark, sf001, 60)
    assert got.count() == 2 * fits.count() > 0
    assert got.where("win = 60").select(*fits.columns).exceptAll(fits).isEmpty()


def test_gap_before_changes(spark):
    margins = [("KC", 1, jan(d), 100 if d < 10 else 80) for d in range(4, 14)]
    margin_var = spark.createDataFrame(margins, "market string, tier int, date date, initial_margin long")
    notices_ = [("KC", 1, jan(1), 100.2), ("KC", 1, jan(6), 99.8), ("KC", 1, jan(8), None), ("KC", 1, jan(10), 80.0), ("KC", 1, jan(13), 90.0)]
    dedup = spark.createDataFrame(notices_, "market string, tier int, eff_date date, initial_margin double")
    # The line is 10 + 10 x from the third event on.
    events = [("KC", 1, jan(1), 20.0, 1.0), ("KC", 1, jan(2), 30.0, 2.0), ("KC", 1, jan(5), 40.0, 3.0), ("KC", 1, jan(12), 900.0, 3.0)]
    training = spark.createDataFrame(events, "market string, tier int, eff_date date, initial_margin double, var_daily double")
    series = spark.createDataFrame([("KC", jan(d), None if d == 7 else 8.5 if d < 10 else 40.0) for d in range(4, 14)], "market string, date date, var_daily double")
    got = gap_before_changes(margin_var, dedup, training, series, horizon=3).orderBy("band")
    # Days 5, 6, 8 and 9 lie 5 % above the model, and only from the 7th on is the cut of the 10th near.
    assert [tuple(r) for r in got.collect()] == [("KC", -100, 1, 1, 0), ("KC", 0, 4, 0, 2)]


def test_gaps_use_the_lines_of_the_refit(spark, sf001):
    bands = jobs.gap_before_changes(spark, sf001)
    assert bands.count() > 0 and bands.where("raises + cuts > tested_days or band % 10 != 0").isEmpty()
