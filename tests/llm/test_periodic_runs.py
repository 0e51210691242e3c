"""Periodic runs against a search of every start and period; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from marginwatch.llm.periodic_runs import periodic_runs, run_report, search

SCHEMA = "key string, doc_id long, text string, runs int"


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of at least 6 words and four periods, by start and period."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        same = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: random.Random) -> list[bytes]:
    words: list[bytes] = []
    for _ in range(rng.randint(0, 5)):
        period = [str(rng.randint(0, rng.choice([1, 3, 9]))).encode() for _ in range(rng.randint(1, 6))]
        words += (period * rng.randint(1, 7))[: rng.randint(1, 40)]
    return words


def test_runs_of_many_texts():
    rng = random.Random(7)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 5))]
        assert search(texts) == [every_run(words) for words in texts]


def test_one_word_repeated():
    assert search([[b"no"] * 50_000]) == [[(0, 50_000, 1)]]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [b" ".join(repetitive(rng)).decode() for _ in range(60)]
    texts += [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "b\x0bb b\nb b\fb", "é é é é é é x", "the same. " * 40, "the same. " * 40]
    return [("clash", i, text, 1) for i, text in enumerate(texts)]


def test_digests(spark, rows):
    want = []
    for _, i, text, _ in rows:
        words = (text or "").encode().split()
        runs = every_run(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        most = 1000 * best[1] // best[2] if runs else None
        want.append((i, len(runs), *best, most, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, run_report(periodic_runs(docs.repartition(3))).collect())) == want
    assert periodic_runs(docs.union(docs)).count() == 2 * len(rows)


def test_no_rows(spark):
    assert run_report(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
