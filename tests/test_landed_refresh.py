"""The refresh from notice files; files and closes are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from marginwatch import jobs
from marginwatch.sources.schemas import MARKETS, VENDOR_QUOTES

HEADER = "Effective Date,Logical Commodity Code,Contract Name,Tier,New Applied Margin Rate"
OLD, NEW = "MARGINSCAN_A_20200102.CSV", "MARGINSCAN_A_20240102.CSV"


@pytest.fixture(scope="module")
def data(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    os.mkdir(f"{folder}/notices")
    day = dt.date(2023, 6, 1)
    quotes = [(1, dt.datetime(2024, 6, 1), s, day + dt.timedelta(i), 100 + 5 * math.sin(i * k), None, None, None, None)
              for i in range(300) for s, k in (("I", 1.3), ("F", 0.7))]
    spark.createDataFrame(quotes, VENDOR_QUOTES).write.parquet(f"{folder}/vendor_quotes.parquet")
    spark.createDataFrame([("KC", "Coffee", "I", "F", 375)], MARKETS).write.parquet(f"{folder}/markets.parquet")
    files = {
        OLD: f"{HEADER}\n02-JAN-20,KC,Coffee,1,4000\n",
        NEW: f'{HEADER}\n02-JAN-20,KC,Coffee,1,4000\n02-JAN-24,KC,"Coffee,\n""C"" futures",1,5500\n02-JAN-24,KC,Coffee,2,1500\nsoon,KC,Coffee,2,1\n03-JAN-24,XX,Other,1,9\n',
        "MARGINSCAN_A_20240103.CSV": "", "MARGINSCAN_A_20240199.CSV": f"{HEADER}\n05-JAN-24,KC,Coffee,1,7\n", "readme.txt": "x",
    }
    for name, text in files.items():
        with open(f"{folder}/notices/{name}", "w") as out:
            out.write(text)
    return folder


def test_margins_come_from_the_files(spark, data):
    store = jobs.new_store(spark)
    first = jobs.refresh_from_folder(spark, data, store=store)
    rows = {(r["tier"], r["date"]): r["initial_margin"] for r in first.collect()}
    assert {d for _, d in rows} == {dt.date(2023, 6, 1) + dt.timedelta(i) for i in range(300)}
    assert all(m == (5500 if d >= dt.date(2024, 1, 2) else 4000) for (tier, d), m in rows.items() if tier == 1)
    assert all(m == (1500 if d >= dt.date(2024, 1, 2) else None) for (tier, d), m in rows.items() if tier == 2)
    names = {r["contract_name"] for r in store.read("margin_scanning").collect()}
    assert names == {"Coffee", 'Coffee,\n"C" futures'}
    again = jobs.refresh_from_folder(spark, data, store=store)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_years_leave_old_files_out(spark, data):
    store = jobs.new_store(spark)
    jobs.refresh_from_folder(spark, data, years=4, store=store)
    assert {r["source_file"] for r in store.read("margin_scanning").collect()} == {NEW}


def test_bad_dates_fail_a_strict_run(spark, data):
    with pytest.raises(Exception, match="unparseable effective date 'soon'"):
        jobs.refresh_from_folder(spark, data, strict=True)


def test_no_kept_line_fails(spark, data):
    with pytest.raises(ValueError, match="no rows"):
        jobs.refresh_from_folder(spark, data, years=0)
