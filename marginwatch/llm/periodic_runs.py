"""Stretches of text that repeat themselves: the same words over and over.

Positions of a text that begin alike for l words form a class.  Going from large l to small,
classes are united as in Kruskal's algorithm, along the suffix array with its common prefixes
as weights, and each class keeps its positions in order.  Two positions that become neighbours
in a class at a distance of at most l begin a periodic run.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least LEAST_WORDS words and repeats its period REPEATS times.
LEAST_WORDS, REPEATS = 6, 4
# The shortest prefix that the first two periods of such a run can share.
SHARED = LEAST_WORDS - 1
# Words searched at a time, unless one text has more.
WORDS = 1 << 19

Run = tuple[int, int, int]


def ranked(*keys: np.ndarray) -> np.ndarray:
    """The rank of each row of ``keys``, equal for equal rows."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places to the front, with -1 behind the end."""
    return np.concatenate((values[by:], np.full(min(by, len(values)), -1)))


def similar_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours a, b in the suffix array of ``words`` with a common prefix of SHARED words or more, and its length.

    Suffixes are ranked by their first SHARED words, then by twice as many, and so on;
    those that differ from all others are left out from then on.
    """
    pair = words * (words.max() + 2) + shifted(words, 1) + 1
    first = ranked(pair, shifted(pair, 2), shifted(words, 4))
    size = np.bincount(first)
    rank = (np.cumsum(size) - size)[first]
    live = np.flatnonzero(size[first] > 1)
    live, levels, length = live[np.argsort(rank[live], kind="stable")], [rank], SHARED
    suffixes = live
    place = np.arange(len(live))
    while len(live):
        after = np.where(live + length < len(words), rank[np.minimum(live + length, len(words) - 1)], -1)
        order = np.lexsort((after, rank[live]))
        live, after = live[order], after[order]
        suffixes[place] = live
        head = rank[live]
        new = np.ones(len(live), bool)
        new[1:] = (head[1:] != head[:-1]) | (after[1:] != after[:-1])
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        block = np.ones(len(live), bool)
        block[1:] = head[1:] != head[:-1]
        block_start = np.flatnonzero(block)[np.cumsum(block) - 1]
        rank = rank.copy()
        rank[live] = head + starts[group] - block_start
        alone = np.bincount(group)[group] == 1
        live, place, length = live[~alone], place[~alone], 2 * length
        levels.append(rank)
    a, b = suffixes[:-1], suffixes[1:]
    same = levels[0][a] == levels[0][b]
    a, b = a[same], b[same]
    return a, b, common_prefix(words, levels, a, b)


def common_prefix(words: np.ndarray, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words follow alike from ``a`` and ``b``; ``levels`` rank them by SHARED words, twice as many and so on."""
    found = np.zeros(len(a), np.int64)
    for i in reversed(range(len(levels))):
        found += same_at(levels[i], a + found, b + found) * (SHARED << i)
    for _ in range(SHARED - 1):
        found += same_at(words, a + found, b + found)
    return found


def same_at(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    last = len(values) - 1
    return (np.maximum(a, b) <= last) & (values[np.minimum(a, last)] == values[np.minimum(b, last)])


def long_enough(length: int, period: int) -> bool:
    return length >= max(LEAST_WORDS, REPEATS * period)


def find_runs(words: np.ndarray) -> list[Run]:
    """Start, length and period of every run of ``words``, an array of word numbers from 0, in order."""
    if len(words) < LEAST_WORDS:
        return []
    a, b, shared = similar_suffixes(words)
    order = np.argsort(-shared, kind="stable")
    class_of, members, following, runs = {}, {}, {}, []

    def neighbours(changed: set[int], common: int) -> None:
        for i in changed:
            period = following[i] - i
            if long_enough(period + common, period) and (i == 0 or words[i - 1] != words[i - 1 + period]):
                runs.append((i, period + common, period))

    level, changed = 0, set()
    for x, y, common in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist()):
        if common != level:
            neighbours(changed, level)
            level, changed = common, set()
        x, y = root(class_of, x), root(class_of, y)
        large, small = members.pop(x, None) or [x], members.pop(y, None) or [y]
        if len(large) < len(small):
            x, y, large, small = y, x, small, large
        class_of[y] = x
        members[x] = unite(large, small, following, changed)
    neighbours(changed, level)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def root(parent: dict[int, int], x: int) -> int:
    """The class of ``x``, shortening the way to it."""
    while x in parent:
        up = parent[x]
        if up in parent:
            parent[x] = parent[up]
        x = up
    return x


def unite(large: list[int], small: list[int], following: dict[int, int], changed: set[int]) -> list[int]:
    """Both ordered lists as one; ``following`` and ``changed`` learn which positions have a new next one."""
    last = len(small) - 1
    for j, x in enumerate(small):
        k = bisect(large, x)
        if k and (j == 0 or small[j - 1] < large[k - 1]):
            following[large[k - 1]] = x
            changed.add(large[k - 1])
        if k < len(large) and (j == last or small[j + 1] > large[k]):
            following[x] = large[k]
            changed.add(x)
    if last:
        large += small
        large.sort()
    else:
        insort(large, small[0])
    return large


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with the first period of each run alone."""
    kept, done = [], 0
    for a, b in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:a]
        done = max(done, b)
    return kept + words[done:]


def search(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each of ``texts``, which are searched as one sequence; a word has another number in each text."""
    numbers, starts, base = [], [], 0
    for words in texts:
        number: dict[bytes, int] = {}
        numbers.append(np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words)) + base)
        base += len(number)
    starts = np.cumsum([0, *map(len, texts)])
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(np.concatenate(numbers)):
        i = int(np.searchsorted(starts, start, "right")) - 1
        found[i].append((start - int(starts[i]), length, period))
    return found


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text of ``docs`` (doc_id, text) and reduce each to its first period.

    A run is a stretch of consecutive words in which words a period apart are the same, as far
    as that holds, with at least 6 words and four periods; words are parted by ASCII white
    space.  Returns doc_id, runs (start, length and period in words from 0, ordered by start
    and period; the period is the smallest one) and collapsed, the words left, joined by one
    space: a word goes if a run has it after its first period.  Null and empty texts have no
    runs and no words.  Rows are searched each for itself, repeated ones too, and other columns
    are ignored.  A text needs some 300 bytes of memory a word while it is searched.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(*batch.columns):
                ids.append(doc_id)
                texts.append(text.as_buffer().to_pybytes().split())
                size += len(texts[-1])
                if size >= WORDS:
                    yield result(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield result(ids, texts)

    def result(ids: list[pa.Scalar], texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = search(texts)
        left = [b" ".join(without_repeats(words, found)) for words, found in zip(texts, runs)]
        as_rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(as_rows, kind), pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(of_batches, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Digests of ``found``, the result of ``periodic_runs``: one row per document.

    n_runs; start, length, period and exponent_milli (1000 times length by period, rounded
    down) of the run with the most periods, null without one, ties going to the smaller start,
    then period; and sha256 digests of the list of runs and of the collapsed text.
    """
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] * b["period"] != b["length"] * a["period"], F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int"))
                           .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(F.signum(a["period"] - b["period"]).cast("int")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(longest, F.lit(0))
    return found.withColumn("_best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_best.start").alias("start"),
        F.col("_best.length").alias("length"),
        F.col("_best.period").alias("period"),
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
