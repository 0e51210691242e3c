"""Prices updated by later deliveries against prices built from all of them; the closes are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marginwatch.plans import prices
from marginwatch.sources.schemas import CLOSES

DAY, STAMP = dt.date(2020, 1, 1), dt.datetime(2024, 1, 1)
WINDOWS = [3, 20]


def delivery(number: int, closes: dict[tuple[str, int], tuple]) -> list[tuple]:
    return [(m, DAY + dt.timedelta(d), index, flat, STAMP + dt.timedelta(number), number) for (m, d), (index, flat) in closes.items()]


@pytest.fixture(scope="module")
def deliveries():
    rng = random.Random(2)

    def walk() -> tuple[float, float]:
        return 100 * rng.uniform(0.9, 1.1), 50 * rng.uniform(0.9, 1.1)

    first = {(m, d): walk() for m in ("KC", "SB", "CT", "CC") for d in range(90) if d % 7}
    first |= {("KC", d): (None, 1.0) for d in range(40, 45)} | {("LC", d): (None, 2.0) for d in range(30)}
    late = {("KC", d): walk() for d in (49, 91, 92)} | {("SB", 10): (None, 3.0), ("SB", 11): first["SB", 11]}
    late |= {("LC", 29): (5.0, 2.0), ("LC", 31): (6.0, 2.0), ("OJ", 5): (7.0, 1.0), ("CC", 1): first["CC", 1]}
    late |= {("CT", d): (None, 4.0) for d in range(90) if d % 7}
    return [delivery(1, first), delivery(2, late), delivery(3, {("KC", 0): walk()}), []]


def test_updates_equal_a_rebuild(spark, deliveries):
    closes = table = None
    for new in deliveries:
        merged = spark.createDataFrame(prices.merge_closes(closes, spark.createDataFrame(new, CLOSES)).collect(), CLOSES)
        whole = prices.with_volatility(prices.align_price_series(merged), WINDOWS)
        table = whole if table is None else prices.update_prices(table, merged, prices.changed_closes(table, merged), WINDOWS)
        table = spark.createDataFrame(table.collect(), whole.schema)
        got, want = ({(r["market"], r["date"]): tuple(r)[2:] for r in df.collect()} for df in (table, whole))
        assert got.keys() == want.keys() and table.count() == len(want)
        for key, values in want.items():
            assert all(a == b or a == pytest.approx(b, rel=1e-9) for a, b in zip(got[key], values) if None not in (a, b)), key
            assert [v is None for v in got[key]] == [v is None for v in values], key
        closes = merged
    assert {m for m, _ in want} == {"KC", "SB", "CC", "LC", "OJ"}


def test_only_changed_days_count(spark, deliveries):
    closes = spark.createDataFrame(deliveries[0], CLOSES)
    merged = prices.merge_closes(closes, spark.createDataFrame(deliveries[1], CLOSES))
    days = {(r["market"], (r["date"] - DAY).days) for r in prices.changed_closes(closes, merged).collect()}
    assert {d for d in days if d[0] != "CT"} == {("KC", 49), ("KC", 91), ("KC", 92), ("SB", 10), ("LC", 29), ("LC", 31), ("OJ", 5)}
