"""The column helpers on awkward text: case, white space, centuries, separators."""

from __future__ import annotations

import datetime as dt

from marginwatch.functions import (
    contract_code,
    file_name_date,
    file_name_venue,
    is_weekday,
    parse_notice_date,
    parse_rate,
    round_half_away,
    round_half_even,
    trim_ws,
    years_before,
)

D = dt.date


def _map(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


def test_parse_notice_date(spark):
    values = ["05-Jan-24", "5-JAN-24", "31-Dec-99", "01-Feb-69", "28-feb-68", "31-Jun-23", "29-Feb-23", "29-Feb-24",
              "2024-01-05", "", "05-Jan-2024", "5-Janu-24", None]
    want = [D(2024, 1, 5), D(2024, 1, 5), D(1999, 12, 31), D(1969, 2, 1), D(2068, 2, 28), None, None, D(2024, 2, 29),
            None, None, None, None, None]
    assert _map(spark, values, parse_notice_date) == want


def test_parse_rate(spark):
    values = ["5500.00", "0", "-12.5", "1,250", "n/a", "", " 5 ", "5.", ".5", "1e3", None]
    want = [5500.0, 0.0, -12.5, None, None, None, None, None, None, None, None]
    assert _map(spark, values, parse_rate) == want


def test_trim_ws_removes_tabs_and_unicode_spaces(spark):
    values = ["  QW ", "\tQW\t", " QW　", "Q W", "   ", None]
    assert _map(spark, values, trim_ws) == ["QW", "QW", "QW", "Q W", "", None]


def test_rounding_modes(spark):
    values = [2.5, 3.5, -2.5, 0.49, None]
    assert _map(spark, values, round_half_away, "double") == [3, 4, -3, 0, None]
    assert _map(spark, values, round_half_even, "double") == [2, 4, -2, 0, None]


def test_file_names(spark):
    names = ["MARGINSCAN_ICUS_20240105.CSV", "MARGINSCAN_ICUS_2024010.CSV", "MARGINSCAN_ICUS_20240105.CSV.part",
             "MARGINSCAN_ICUS_20240231.CSV", "marginscan_icus_20240105.csv", "notes.txt", None]
    assert _map(spark, names, file_name_date) == [D(2024, 1, 5), None, None, None, None, None, None]
    assert _map(spark, names, file_name_venue) == ["ICUS", None, None, None, None, None, None]


def test_calendar_helpers(spark):
    days = [D(2024, 1, 5), D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 8)]
    assert _map(spark, days, is_weekday, "date") == [True, False, False, True]
    assert _map(spark, [D(2024, 2, 29), D(2023, 3, 1)], lambda c: years_before(c, 1), "date") == [D(2023, 2, 28), D(2022, 3, 1)]


def test_contract_code(spark):
    df = spark.createDataFrame([("QW", 1), ("AB", 2)], "m string, t int")
    assert [r[0] for r in df.select(contract_code("m", "t")).collect()] == ["QW1", "AB2"]
