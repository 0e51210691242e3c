"""A full refresh rebuilds the whole price history, and stale prices have no volatility."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from marginwatch import jobs
from marginwatch.operators.rolling import add_rolling_vol
from marginwatch.plans import refresh
from marginwatch.plans.refresh import export_counts
from marginwatch.sources.store import TableStore


def test_full_refresh_keeps_the_history(spark, sf001):
    plain = jobs.refresh_tables(spark, sf001, strict=False)
    full = jobs.refresh_tables(spark, sf001, full=True, strict=False)
    assert plain.count() == full.count() > 0
    assert plain.exceptAll(full).isEmpty()


def test_equal_returns_have_no_volatility(spark):
    values = [None, 0.03, -0.02, 0.011, 0.007] + [0.01] * 6
    rows = [("m", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    found = add_rolling_vol(spark.createDataFrame(rows, "market string, date date, x double"), "x", ["market"], "date", {"vol": 4}).orderBy("date").collect()
    assert [r["vol"] == 0.0 for r in found[4:]] == [False, False, False, False, True, True, True]
    assert [r["vol"] for r in found[:4]] == [None] * 4


def test_refresh_reports_what_it_stores(spark, sf001, caplog):
    store = jobs.new_store(spark)
    with caplog.at_level(logging.INFO, "marginwatch.plans.refresh"):
        rows = jobs.refresh_tables(spark, sf001, strict=False, store=store).count()
    assert f"margin_var={rows} rows" in caplog.text
    counts = export_counts(store).groupBy("table_name").sum("row_count").collect()
    assert dict(map(tuple, counts))["margin_var"] == rows
    again = jobs.refresh_tables(spark, sf001, skip_prices=True, strict=False, store=store)
    assert again.count() == rows


def test_unparseable_dates_fail_a_refresh(spark, sf001):
    with pytest.raises(Exception, match="(?i)date"):
        jobs.refresh_tables(spark, sf001)


def test_prices_are_upserted_into_the_store(spark, sf001):
    store = jobs.new_store(spark)
    first = jobs.build_prices(spark, sf001, store=store)
    second = jobs.build_prices(spark, sf001, store=store)
    assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_changes_read_the_notice_lines_once(spark, sf001, monkeypatch):
    read, build = [], refresh.build_margin_scanning
    monkeypatch.setattr(refresh, "build_margin_scanning", lambda *args: read.append(1) or build(*args))
    assert jobs.refresh_changes(spark, sf001).columns[:4] == ["market", "tier", "date", "change"]
    assert len(read) == 1
