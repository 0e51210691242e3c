"""Versioned tables: only committed versions are visible, the newest wins, and the
stored tables read back with their declared types, equal to what was written."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from marginwatch import jobs
from marginwatch.plans import refresh
from marginwatch.sources.schemas import MARGIN_SCANNING, MARGIN_VAR, PRICES
from marginwatch.sources.store import TableStore, materialize
from tests.compare import mismatches


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def test_newest_committed_version_wins(spark, store):
    store.publish(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    staged = store.stage(spark.createDataFrame([(9,)], "x int"), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.commit([staged])
    assert [r.x for r in store.read("t").collect()] == [9]
    store.publish(spark.createDataFrame([(3,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [3]


def test_missing_tables_are_errors(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.publish(spark.createDataFrame([(1,)], "x int"), "t")
    with pytest.raises(FileNotFoundError):
        store.read("other")
    with pytest.raises(FileNotFoundError):
        refresh.load_tables(store)


def test_empty_rebuild_keeps_the_current_version(spark, store):
    store.publish(spark.createDataFrame([(1,)], "x int"), "t")
    with pytest.raises(ValueError):
        store.publish(spark.createDataFrame([], "x int"), "t", require_rows=True)
    assert [r.x for r in store.read("t").collect()] == [1]


def test_load_tables_round_trip(spark, store, sf001):
    counts = jobs.export_tables(spark, sf001, store)
    scanning, prices, margin_var = refresh.load_tables(store)
    assert scanning.schema == MARGIN_SCANNING
    assert prices.schema == PRICES
    assert margin_var.schema == MARGIN_VAR
    written = {r.table_name: r.n for r in counts.groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert written == {"margin_scanning": scanning.count(), "prices": prices.count(), "margin_var": margin_var.count()}
    risk_cols = [c for c in MARGIN_VAR.fieldNames() if c != "model_margin"]
    for got, want in [
        (margin_var.select(risk_cols), jobs.build_margin_var(spark, sf001).select(risk_cols)),
        (margin_var.select("market", "tier", "date", "model_margin"), jobs.build_model_margin(spark, sf001)),
    ]:
        problems = mismatches([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], rel=0.0)
        assert not problems, "\n".join(problems)


def test_partitions_are_written_as_few_files(spark, store):
    rows = spark.range(0, 40_000, numPartitions=20).selectExpr("id", "id % 5 as year")
    path = store.publish(rows, "by_year", ["year"])
    assert len(spark.read.parquet(path).inputFiles()) <= 10
    assert store.read("by_year").count() == 40_000


def test_rows_can_be_written_where_they_lie(spark, store):
    rows = spark.range(0, 40, numPartitions=4).selectExpr("id", "id div 10 as year")
    _, _, path, n = store.stage(rows, "by_year", ["year"], gather=False)
    assert n == 40
    assert len(spark.read.parquet(path).inputFiles()) == 4


@pytest.mark.parametrize("job", ["export_tables", "load_summary"])
def test_exported_margins_are_not_stored_twice(spark, store, sf001, monkeypatch, job):
    stored = []
    monkeypatch.setattr(jobs, "materialize", lambda df, name, **options: stored.append(name) or materialize(df, name, **options))
    assert getattr(jobs, job)(spark, sf001, store).count() > 0
    assert not {"margin_var", "model_margin_var"} & set(stored)
