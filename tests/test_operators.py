"""The general operators against brute-force Python over small hand-built tables.

Each table includes awkward rows: NULL keys and times, NULL values that must be
carried, equal times on both sides, ties, repeated rows and degenerate groups.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marginwatch.operators import (
    add_rolling_vol, asof_join, asof_nearest, first_by, fit_lines, last_by, latest_by, line_moments, lines_from_moments, merge_moments, running_lines, top_k,
)

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


LEFT = [
    ("a", D(2024, 1, 1), 1),
    ("a", D(2024, 1, 3), 2),   # equal to a right time: matches it
    ("a", D(2024, 1, 5), 3),   # latest right value is NULL: the NULL is carried, not skipped
    ("a", D(2023, 12, 1), 4),  # before every right row
    ("a", None, 5),            # no time
    ("b", D(2024, 1, 4), 6),
    ("b", D(2024, 1, 4), 7),   # repeated left time
    ("c", D(2024, 1, 2), 8),   # key absent on the right
    (None, D(2024, 1, 2), 9),  # NULL key
]
RIGHT = [
    ("a", D(2024, 1, 1), 10.0),
    ("a", D(2024, 1, 3), 30.0),
    ("a", D(2024, 1, 4), None),
    ("a", D(2024, 1, 9), 90.0),
    ("a", None, 99.0),         # no time: never matched
    ("b", D(2024, 1, 1), 11.0),
    ("b", D(2024, 1, 6), 61.0),
    (None, D(2024, 1, 1), 0.0),  # NULL key: never matched
]


def _brute_asof(direction):
    out = []
    for k, t, v in LEFT:
        cands = [(rt, rv) for rk, rt, rv in RIGHT if rk is not None and rk == k and rt is not None and t is not None
                 and (rt <= t if direction == "backward" else rt >= t)]
        if cands:
            rt, rv = (max if direction == "backward" else min)(cands, key=lambda c: c[0])
            out.append((k, t, v, rt, rv))
        else:
            out.append((k, t, v, None, None))
    return out


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame(LEFT, "k string, t date, v int")
    right = spark.createDataFrame(RIGHT, "k string, rt date, rv double")
    return left, right


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("stretch", [None, F.year, lambda t: F.floor(F.unix_date(t) / 2)], ids=["whole", "years", "two days"])
def test_asof_join_matches_brute_force(spark, sides, direction, how, stretch):
    left, right = sides
    got = asof_join(left, right, ["k"], "t", "rt", ["rv"], match_col="mt", direction=direction, how=how, stretch=stretch)
    assert got.columns == ["k", "t", "v", "mt", "rv"]
    want = _brute_asof(direction)
    if how == "inner":
        want = [r for r in want if r[3] is not None]
    assert _rows(got) == sorted(want, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_asof_nearest_prefers_later_on_tie(spark, sides):
    left, right = sides
    got = {r["v"]: (r["mt"], r["rv"]) for r in asof_nearest(left, right, ["k"], "t", "rt", ["rv"], match_col="mt", how="left").collect()}
    # 2024-01-05 is one day from 2024-01-04 (NULL value) and four from 2024-01-09.
    assert got[3] == (D(2024, 1, 4), None)
    # 2023-12-01 has only a later right row.
    assert got[4] == (D(2024, 1, 1), 10.0)
    # b on 2024-01-04: 2024-01-01 is three days back, 2024-01-06 two days ahead.
    assert got[6] == (D(2024, 1, 6), 61.0)
    assert got[8] == (None, None) and got[9] == (None, None) and got[5] == (None, None)


def test_asof_nearest_tie_takes_later_date(spark):
    left = spark.createDataFrame([("x", D(2024, 1, 3))], "k string, t date")
    right = spark.createDataFrame([("x", D(2024, 1, 1), 1.0), ("x", D(2024, 1, 5), 5.0)], "k string, rt date, rv double")
    row = asof_nearest(left, right, ["k"], "t", "rt", ["rv"], match_col="mt").first()
    assert (row["mt"], row["rv"]) == (D(2024, 1, 5), 5.0)


def test_first_and_last_by(spark):
    rows = [
        ("a", 3, "x", 1.0),
        ("a", 1, "y", None),   # smallest order, NULL payload is kept
        ("a", 1, "y", None),   # exact copy
        ("a", 7, "z", 2.0),
        ("b", None, "n", 0.0),  # NULL order sorts first
        ("b", 2, "m", 5.0),
        (None, 5, "q", 9.0),   # NULL key is its own group
    ]
    df = spark.createDataFrame(rows, "k string, o int, s string, x double")
    first = _rows(first_by(df, ["k"], ["o"]))
    last = _rows(last_by(df, ["k"], ["o"]))
    assert first == [("a", 1, "y", None), ("b", None, "n", 0.0), (None, 5, "q", 9.0)]
    assert last == [("a", 7, "z", 2.0), ("b", 2, "m", 5.0), (None, 5, "q", 9.0)]


def test_top_k_per_group(spark):
    rows = [("a", i) for i in range(6)] + [("b", 1)]
    df = spark.createDataFrame(rows, "k string, o int")
    got = _rows(top_k(df, ["k"], [F.col("o").desc()], 3))
    assert got == [("a", 3, 3), ("a", 4, 2), ("a", 5, 1), ("b", 1, 1)]


def test_latest_by_is_order_independent_and_idempotent(spark):
    # (key, fetched, delivery, value): a later fetch wins even when it carries NULL.
    rows = [
        ("k1", 1, 10, 1.0),
        ("k1", 3, 30, None),
        ("k1", 2, 20, 2.0),
        ("k1", 3, 31, 3.5),   # same fetch time: the greater delivery id wins
        ("k2", 5, 50, 5.0),
        ("k2", 5, 50, 5.0),   # exact copy
    ]
    schema = "k string, fetched int, delivery int, value double"
    want = [("k1", 3.5, 3, 31), ("k2", 5.0, 5, 50)]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, schema)
        merged = latest_by(df, ["k"], ["fetched", "delivery"], ["value"])
        assert _rows(merged) == want
        again = latest_by(merged.unionByName(df.select(merged.columns)), ["k"], ["fetched", "delivery"], ["value"])
        assert _rows(again) == want


def test_fit_lines_matches_numpy(spark):
    rng = random.Random(7)
    rows = [("g1", float(x), 3.0 + 2.0 * float(x) + rng.uniform(-0.5, 0.5)) for x in np.linspace(0, 10, 25)]
    rows += [("g2", 1.0, 5.0), ("g2", 1.0, 6.0)]      # all x equal: no line
    rows += [("g3", 2.0, 1.0)]                          # one point: no line
    rows += [("g4", 0.0, 1.0), ("g4", 2.0, 5.0), ("g4", 1.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r for r in fit_lines(df, ["g"], "y", "x").collect()}
    xs = np.array([r[1] for r in rows if r[0] == "g1"])
    ys = np.array([r[2] for r in rows if r[0] == "g1"])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert got["g1"]["n"] == 25
    assert math.isclose(got["g1"]["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["g1"]["intercept"], intercept, rel_tol=1e-9)
    assert got["g2"]["slope"] is None and got["g2"]["intercept"] is None and got["g2"]["n"] == 2
    assert got["g3"]["slope"] is None and got["g3"]["n"] == 1
    assert math.isclose(got["g4"]["slope"], 2.0) and math.isclose(got["g4"]["intercept"], 1.0)


def test_rolling_vol_matches_pandas(spark):
    rng = random.Random(11)
    rows = []
    for key, n in (("a", 40), ("b", 7), ("c", 1)):
        for i in range(n):
            v = rng.gauss(0, 0.02) + 1000.0  # far from zero, to exercise the centring
            if key == "a" and i in (0, 12, 13):
                v = None                       # gaps inside the series
            rows.append((key, i, v))
    df = spark.createDataFrame(rows, "k string, i int, r double")
    windows = {"v3": 3, "v5": 5, "v20": 20}
    got = {(r["k"], r["i"]): r for r in add_rolling_vol(df, "r", ["k"], "i", windows).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "i", "r"]).astype({"r": "float64"})
    for (name, w) in windows.items():
        want = pdf.groupby("k")["r"].transform(lambda s: s.rolling(w, min_periods=w).std()) * math.sqrt(252) * 100
        for (k, i), exp in zip(zip(pdf["k"], pdf["i"]), want):
            val = got[(k, i)][name]
            if math.isnan(exp):
                assert val is None, (name, k, i, val)
            else:
                assert val is not None and math.isclose(val, exp, rel_tol=1e-6), (name, k, i, val, exp)


def test_lines_take_in_more_points_and_are_known_at_each_time(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), t // 3, 1e3 + 9 * rng.random(), rng.gauss(0, 50)) for t in range(300)] + [("one", 1, 3.0, 4.0), ("flat", 2, 3.0, 4.0), ("flat", 90, 3.0, 5.0)]
    points = spark.createDataFrame(rows, "k string, t int, x double, y double")

    def lines(df) -> dict:
        return {r["k"]: (r["n"], *(None if v is None else pytest.approx(v, rel=1e-9) for v in (r["intercept"], r["slope"]))) for r in df.collect()}

    early, late = (line_moments(points.where(side), ["k"], "y", "x") for side in ("t < 60", "t >= 60"))
    whole = fit_lines(points, ["k"], "y", "x", 3)
    assert lines(lines_from_moments(merge_moments(early, late, ["k"]), ["k"], 3)) == {r["k"]: (r["n"], r["intercept"], r["slope"]) for r in whole.collect()}
    running = running_lines(points, ["k"], "t", "y", "x", 3)
    for t in (0, 40, 99):
        then = running.where(f"t <= {t}").groupBy("k").agg(F.max_by(F.struct("n", "intercept", "slope"), "t").alias("line")).select("k", "line.*")
        want = fit_lines(points.where(f"t <= {t}"), ["k"], "y", "x", 3)
        assert lines(then) == {r["k"]: (r["n"], r["intercept"], r["slope"]) for r in want.collect()}
