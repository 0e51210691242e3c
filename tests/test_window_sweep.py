"""The one-pass window sweep gives, for every window, the same lines as fitting
that window alone: a separate plan (offset differences of running sums and an
as-of join per window) whose default window is checked against SQL elsewhere."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marginwatch import jobs
from marginwatch.plans import refit
from tests.compare import mismatches
from tests.conftest import data_root

WINDOWS = [5, 60, 355, 750]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sweep(request, spark):
    data_dir = os.path.join(data_root(), request.param)
    rows = jobs.refit_window_sweep(spark, data_dir).cache()
    yield data_dir, rows
    rows.unpersist()


def test_every_window_present(sweep):
    _, rows = sweep
    per_contract = rows.groupBy("market", "tier").agg(F.countDistinct("win").alias("n"), F.min("win").alias("lo"), F.max("win").alias("hi"))
    assert per_contract.where("n != 150 OR lo != 5 OR hi != 750").count() == 0
    assert rows.groupBy("market", "tier", "win").count().where("count > 1").count() == 0


@pytest.mark.parametrize("w", WINDOWS)
def test_window_matches_single_fit(spark, sweep, w):
    data_dir, rows = sweep
    got = rows.where(F.col("win") == w).drop("win")
    want = jobs.fit_contract_models(spark, data_dir, w=w)
    assert got.columns == want.columns
    problems = mismatches([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], rel=1e-6)
    assert not problems, "\n".join(problems)


def test_tasks_grow_with_the_markets(spark, monkeypatch):
    # Markets, a price and a notice made up for the test.
    monkeypatch.setattr(refit, "MARKETS_A_TASK", 2)
    markets = spark.range(40).selectExpr("concat('M', id) as market", "10 as lot")
    prices = spark.createDataFrame([("M1", dt.date(2024, 1, 2), 1.0, 2.0)], "market string, date date, gsci_close double, flat_close double")
    published = spark.createDataFrame([("M1", 1, "02-JAN-24", "5")], "market string, tier int, effective_date string, new_applied_margin_rate string")
    plan = refit.refit_window_sweep(prices, markets, published)._jdf.queryExecution().executedPlan().toString()
    assert ", 20), REPARTITION_BY_NUM" in plan
