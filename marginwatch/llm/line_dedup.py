"""Removing lines that nearly repeat an earlier line: an exact set-similarity join.

A line is its set of words, ordered from the rarest in the corpus to the most common.  Two
lines that are similar enough share one of their rarest words, so only those are filed, and
words that occur once are not filed at all: most lines drop out there.  Sizes, positions and a sketch of
each set rule out most of the others.  The whole sets of those left are filed once more and
compared where they lie: similar pairs are counted there, never listed, so what is stored and
sent grows with the lines and not with their pairs.  Lines that are linked form a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.components import connected_components
from marginwatch.llm.words import find_words, mixed, running_hashes, text_bytes
from marginwatch.sources.store import materialize

# Cells in which words are counted, by the first bits of their hash, and cells sent together.
CELL_BITS, GROUP = 24, 1 << 16
HASH_BITS = 64 - CELL_BITS
# Lines whose postings are sent together, and about how many lines there are for each cell of
# words; pairs of postings compared at once, and pairs of whole sets.
BLOCK, CELL, COMPARED, VERIFIED = 100_000, 50_000, 1 << 20, 1 << 13
# Sets under one word from which on several tasks compare them, each this many with as many others.
CROWD = 1 << 14


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (whole.slice(a, 500) for whole in batches for a in range(0, len(whole), 500))


def rarity(docs: DataFrame) -> np.ndarray:
    """How common the words of each cell are, from 0 to 255; 1 means a single occurrence.

    A table of fixed size, summed over all documents on the executors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in _slices(batches):
            data, offsets = text_bytes(batch.column(0))
            cells, n = np.unique((running_hashes(data, *find_words(data, offsets)) >> np.uint64(HASH_BITS)).astype(np.uint32), return_counts=True)
            total[cells.astype(np.int64)] += n.astype(np.uint32)
        for group, part in enumerate(total.reshape(-1, GROUP)):
            cells = np.flatnonzero(part)
            if len(cells):
                yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([cells.astype(np.uint16).tobytes()], pa.binary()), pa.array([part[cells].tobytes()], pa.binary())], ["part", "cells", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, cells, n in zip(*(c.to_pylist() for c in batch.columns)):
                sums.setdefault(group, np.zeros(GROUP, np.int64))[np.frombuffer(cells, np.uint16)] += np.frombuffer(n, np.uint32)
        for group, total in sums.items():
            level = np.where(total < 128, total, np.minimum(255, 100 + 4 * np.log2(np.maximum(total, 1))))
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([level.astype(np.uint8).tobytes()], pa.binary())], ["part", "levels"])

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "part int, cells binary, n binary")
    table = np.zeros((1 << CELL_BITS) // GROUP * GROUP, np.uint8).reshape(-1, GROUP)
    for row in counted.repartition("part").mapInArrow(add, "part int, levels binary").collect():
        table[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return table.ravel()


def _line_words(texts: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of every line that has any, the rarest first.

    Returns the words of all lines, and for each line where they begin, how many they are,
    the index of its text and its number in it.  A word is a number that begins with its level.
    """
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets)
    hashes, breaks = running_hashes(data, starts, ends), np.flatnonzero(data == 10)
    doc = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    line = np.repeat(np.arange(len(breaks) + 1), np.diff(np.searchsorted(starts, breaks), prepend=0, append=len(starts))) + doc
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    own, number = doc[begin], line[begin]
    words = levels[hashes >> np.uint64(HASH_BITS)].astype(np.uint64) << np.uint64(HASH_BITS) | hashes & np.uint64((1 << HASH_BITS) - 1)
    # Sorted as one number each, with the place of the line among up to 65,536 above the 48 bits of a word.
    place = np.repeat(np.arange(len(begin), dtype=np.uint64), np.diff(begin, append=len(line)))
    words |= place << np.uint64(48)
    for a in range(0, len(begin), 1 << 16):
        words[begin[a] : begin[a + (1 << 16)] if a + (1 << 16) < len(begin) else len(words)].sort()
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (place[1:] != place[:-1])
    n = np.add.reduceat(new, begin, dtype=np.int64) if len(begin) else begin
    words = (words[new] & np.uint64((1 << 48) - 1)).view(np.int64)
    return words, np.cumsum(n) - n, n, own, number - own - np.searchsorted(breaks, offsets[own])


def _sketched(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key and a sketch for each set of words; the sets begin at ``first``.

    A bit of the sketch tells whether an odd number of words fall on it, so two sketches
    differ in no more bits than the sets do in words.
    """
    return np.add.reduceat(codes, first), np.bitwise_xor.reduceat(np.uint64(1) << (codes & np.uint64(63)), first)


def filed_lines(docs: DataFrame, levels: Broadcast, share: Fraction) -> DataFrame:
    """The lines that can be similar to another: id (doc_id, line), n, single, key, sketch and words.

    ``words`` are the rarest ones, of which a similar line has at least one, after the
    ``single`` words that occur once; a line is left out if it has no others.  Half of a
    word's number is enough here: words that share it only add pairs to compare.  Lines with equal sets have equal keys
    and sketches; see :func:`_sketched`.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, first, n, own, number = _line_words(batch.column(1), levels.value)
            prefix = n + 1 + (-n * share.numerator) // share.denominator
            able = words[first + prefix - 1] >> HASH_BITS > 1
            if not able.any():
                continue
            held, first, n, prefix = words[np.repeat(able, n)], first[able], n[able], prefix[able]
            at, codes = np.cumsum(n) - n, mixed(held.view(np.uint64))
            rare = (np.arange(len(held)) - np.repeat(at, n) < np.repeat(prefix, n)) & (held >> HASH_BITS > 1)
            size = np.add.reduceat(rare.astype(np.int64), at)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array((codes[rare] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(own[able])), pa.array(number[able], pa.int32()), pa.array(n, pa.int32()), pa.array(prefix - size, pa.int32()), *(pa.array(x.view(np.int64)) for x in _sketched(codes, at)), lists],
                ["doc_id", "line", "n", "single", "key", "sketch", "words"])

    read = _texts(docs)
    kind = read.schema["doc_id"].dataType.simpleString()
    found = read.mapInArrow(of_batches, f"doc_id {kind}, line int, n int, single int, key long, sketch long, words array<int>")
    return found.select(F.struct("doc_id", "line").alias("id"), "n", "single", "key", "sketch", "words")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def whole_sets(docs: DataFrame, asked: DataFrame, levels: Broadcast) -> DataFrame:
    """The lines ``asked`` for (id, met) with all their words, six bytes each: id, words and met."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, first, n, own, number = _line_words(batch.column(0), levels.value)
            wanted = batch.column(1)
            line, met = wanted.flatten().flatten()
            places = np.repeat(np.arange(len(batch)), pc.list_value_length(wanted).to_numpy()) << 32 | line.to_numpy()
            has = own << 32 | number
            at = np.minimum(np.searchsorted(has, places), max(len(has) - 1, 0))
            held = has[at] == places if len(has) else np.zeros(len(places), bool)
            at, size = at[held], n[at[held]]
            ends = np.cumsum(size)
            taken = words[np.arange(size.sum()) + np.repeat(first[at] - (ends - size), size)]
            packed = np.ascontiguousarray(taken.view(np.uint8).reshape(-1, 8)[:, :6])
            offsets = pa.py_buffer((np.append(0, ends) * 6).astype(np.int32))
            ids = batch.column(2).take(pa.array(own[at]))
            held = pa.array(held)
            yield pa.RecordBatch.from_arrays([ids, line.filter(held), pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(packed)]), met.filter(held)], ["doc_id", "line", "words", "met"])

    # Written first, so that the planner knows its size and moves the texts only if it is large.
    by_doc = materialize(asked.groupBy("id.doc_id").agg(F.collect_list(F.struct("id.line", "met")).alias("lines")), "asked_lines")
    found = _texts(docs).join(by_doc, "doc_id").select("text", "lines", "doc_id")
    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(of_batches, f"doc_id {kind}, line int, words binary, met array<int>").select(F.struct("doc_id", "line").alias("id"), "words", "met")


def _similar(x: np.ndarray, y: np.ndarray, words: np.ndarray, first: np.ndarray, n: np.ndarray, share: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of sets are similar enough, and the first word that both sets of those have."""

    def numbered(at: np.ndarray) -> np.ndarray:
        ends, size = np.cumsum(n[at]), n[at]
        return words[np.arange(ends[-1]) + np.repeat(first[at] - (ends - size), size)] | np.repeat(np.arange(len(at), dtype=np.uint64) << np.uint64(48), size)

    merged = np.sort(np.concatenate((numbered(x), numbered(y))))
    common = merged[1:][merged[1:] == merged[:-1]]
    begin = np.searchsorted(common, np.arange(len(x) + 1, dtype=np.uint64) << np.uint64(48))
    both = np.diff(begin)
    able = both * share.denominator >= (n[x] + n[y] - both) * share.numerator
    return able, common[begin[:-1][able]] & np.uint64((1 << 48) - 1)


def _joined(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``root``, the first member of each one's class, after the classes of ``x`` and ``y`` are made one."""
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return root
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def counted_links(sets: DataFrame, share: Fraction) -> DataFrame:
    """How many of ``sets`` (id, words, met) each one is similar to: id, n_links, match and root, in several rows.

    Sets are compared under the words in ``met``, and a pair counts under the first word that
    both have.  ``match`` is the first similar set before this one and ``root`` the first
    that similar ones connect it to, both among the sets compared together.
    """

    def count(table: pa.Table) -> pa.RecordBatch:
        word, low, high, block, doc_id, line, packed = table.combine_chunks().to_batches()[0].columns
        word, low, high, block = (c.to_numpy() for c in (word, low, high, block))
        group = np.cumsum(np.any([np.diff(c, prepend=c[0]) != 0 for c in (word, low, high)], axis=0))
        own = doc_id.dictionary_encode().indices.to_numpy().astype(np.int64) << 32 | line.to_numpy()
        data, offsets = text_bytes(packed)
        words, first, n = np.pad(data.reshape(-1, 6), ((0, 0), (0, 2))).view(np.uint64).ravel(), offsets[:-1] // 6, np.diff(offsets) // 6
        codes = mixed(words)
        key, sketch = _sketched(codes, first)
        codes = (codes >> np.uint64(32)).astype(np.uint32)
        hits = np.flatnonzero(codes == np.repeat(word.view(np.uint32), n))
        row, once = np.unique(np.searchsorted(first, hits, "right") - 1, return_index=True)
        at = np.zeros(len(word), np.int64)
        at[row] = hits[once] - first[row]
        before = np.where(at > 0, codes[first + at - 1], 0)
        # Rows that repeat an id may bring a set twice.
        order = row[np.lexsort((row, key[row], n[row], group[row]))]
        new = np.concatenate(([True], (group[order[1:]] != group[order[:-1]]) | (key[order[1:]] != key[order[:-1]])))[: len(order)]
        order = order[new]
        links, match, root = np.zeros(len(word), np.int64), np.full(len(word), len(word)), np.arange(len(word))
        for x, y in _compared(*(c[order] for c in (group, before, n, at, key, sketch)), share):
            x, y = np.minimum(order[x], order[y]), np.maximum(order[x], order[y])
            able = (own[x] != own[y]) & ((low[x] == high[x]) | (block[x] != block[y]))
            x, y = x[able], y[able]
            for a in range(0, len(x), VERIFIED):
                i, j = x[a : a + VERIFIED], y[a : a + VERIFIED]
                able, shared = _similar(i, j, words, first, n, share)
                i, j = i[able], j[able]
                here = (mixed(shared) >> np.uint64(32)).astype(np.uint32) == word[i].view(np.uint32)
                i, j = i[here], j[here]
                links += np.bincount(np.concatenate((i, j)), minlength=len(links))
                np.minimum.at(match, j, i)
                root = _joined(root, i, j)
        held = np.flatnonzero(links)
        found = pa.array(match[held], mask=match[held] == len(word))
        ids = [c.take(i) for i in (pa.array(held), found, pa.array(root[held])) for c in (doc_id, line)]
        return pa.RecordBatch.from_arrays([*ids, pa.array(links[held])], ["doc_id", "line", "match_doc", "match_line", "root_doc", "root_line", "n_links"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in (whole.slice(a, 4_000) for whole in batches for a in range(0, len(whole), 4_000)):
            # All up to the last group may be counted, as that one may go on.
            group = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cut = int(np.argmax((group == group[:, -1:]).all(axis=0)))
            if held and (cut or [held[-1].column(i)[-1].as_py() for i in range(3)] != group[:, 0].tolist()):
                yield count(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield count(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield count(pa.Table.from_batches(held))

    kind = sets.schema["id"].dataType["doc_id"].dataType.simpleString()
    # Sets under a crowded word are dealt into blocks, and each two blocks meet in a task.
    crowds = materialize(sets.select(F.explode("met").alias("word")).groupBy("word").count().where(F.col("count") > CROWD), "crowds")
    filed = sets.select("id", "words", F.explode("met").alias("word")).join(F.broadcast(crowds), "word", "left")
    filed = filed.withColumn("blocks", F.coalesce(F.ceil(F.col("count") / CROWD), F.lit(1)).cast("int"))
    filed = filed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    filed = filed.select("word", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id.doc_id", "id.line", "words")
    dealt = filed.repartition("word", "low", "high").sortWithinPartitions("word", "low", "high", "doc_id", "line")
    found = dealt.mapInArrow(of_batches, f"doc_id {kind}, line int, match_doc {kind}, match_line int, root_doc {kind}, root_line int, n_links long")
    match = F.when(F.col("match_line").isNotNull(), F.struct(F.col("match_doc").alias("doc_id"), F.col("match_line").alias("line")))
    return found.select(F.struct("doc_id", "line").alias("id"), "n_links", match.alias("match"), F.struct(F.col("root_doc").alias("doc_id"), F.col("root_line").alias("line")).alias("root"))


def line_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that are similar to any other: id, class_id, n_links, match.

    ``id``, ``class_id`` and ``match`` are (doc_id, line), lines counted from 0, and come in
    that order.  Lines are similar when their sets of words have ``similarity`` of their union
    in common.  Every such pair of different sets is a link, and ``n_links`` counts those of a
    line.  Linked lines form a class, known by its first line; lines with equal sets belong to
    the same class and have the same links.  ``match`` is the earliest similar line before this
    one, the first of its equals if it has any before it, and null if no earlier line is similar.
    Lines without words are in no class, nor are lines of documents without an id.
    """
    share = Fraction(str(similarity))
    levels = docs.sparkSession.sparkContext.broadcast(rarity(docs))
    lines = materialize(filed_lines(docs, levels, share), "lines")

    # Lines with equal sets have the same links, so only the first of them is compared with others.
    sets = lines.groupBy("key", "sketch").agg(F.min("id").alias("id"), (F.min("id") < F.max("id")).alias("repeated"))
    met = candidates(lines, share).groupBy("key", "sketch").agg(F.collect_set("word").alias("met"))
    sets = materialize(sets.join(met, ["key", "sketch"], "left").where("repeated or met is not null"), "line_sets")
    whole = materialize(whole_sets(docs, sets.where("met is not null").select("id", "met"), levels), "whole_sets")
    links = materialize(counted_links(whole, share), "line_links")

    counted = links.groupBy("id").agg(F.sum("n_links").alias("n_links"), F.min("match").alias("match"))
    linked = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).join(counted, "id")
    firsts = sets.drop("met").join(linked, "id", "left").where("repeated or n_links > 0")
    firsts = firsts.select("key", "sketch", F.col("id").alias("first"), F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "match")
    match = F.when(F.col("first") < F.col("id"), F.col("first")).otherwise(F.col("match")).alias("match")
    return lines.select("key", "sketch", "id").join(firsts, ["key", "sketch"]).select("id", "class_id", "n_links", match)


def _planes(numbers: np.ndarray) -> bytes:
    """The bytes of all numbers, all lowest ones first, as they compress well so."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _numbers(planes: list[bytes], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(width, -1).T for p in planes]).copy().view(kind).ravel()


def _compared(code: np.ndarray, before: np.ndarray, n: np.ndarray, at: np.ndarray, key: np.ndarray, sketch: np.ndarray, share: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of two postings under one word that sizes, places and sketches allow to be similar."""
    up, down = share.numerator, share.denominator
    place = code.astype(np.uint64) << np.uint64(32) | n.astype(np.uint64)
    largest = np.minimum(n.astype(np.int64) * down // up, (1 << 32) - 1).astype(np.uint64)
    partners = np.searchsorted(place, code.astype(np.uint64) << np.uint64(32) | largest, "right") - np.arange(len(code)) - 1
    ends = np.cumsum(partners)
    a = 0
    while a < len(code):
        done = ends[a] - partners[a]
        b = max(a + 1, int(np.searchsorted(ends, done + COMPARED, "right")))
        x = np.repeat(np.arange(a, b), partners[a:b])
        y = x + 1 + np.arange(len(x)) - np.repeat(ends[a:b] - partners[a:b] - done, partners[a:b])
        total = n[x].astype(np.int64) + n[y]
        # Sets of ``total`` words together that differ in d have (total - d) / 2 in common.
        able = (total - np.bitwise_count(sketch[x] ^ sketch[y])) * (up + down) >= total * (2 * up)
        x, y, total = x[able], y[able], total[able]
        able = np.minimum(n[x].astype(np.int64) - at[x], n[y].astype(np.int64) - at[y]) * (up + down) >= total * up
        # Lines that share the word before this one too have met there.
        able &= ((before[x] != before[y]) | (before[x] == 0)) & (key[x] != key[y])
        yield x[able], y[able]
        a = b


def candidates(lines: DataFrame, share: Fraction) -> DataFrame:
    """Sets of ``lines`` that may be similar to another, once for each word under which they meet one: word, key, sketch.

    A block of lines sends its postings packed, one row for each cell of words.  Lines with
    equal sets are posted once, and a cell compares the postings under each of its words.  All
    sets under a crowded word are returned, as :func:`counted_links` compares those in blocks.
    """
    bits = max(3, int(lines.count() // CELL).bit_length())
    kinds = [np.uint32, np.uint32, np.uint32, np.uint32, np.uint64, np.uint64]
    names = ["code", "before", "n", "at", "key", "sketch"]

    def post(held: pa.Table) -> pa.RecordBatch:
        key = held["key"].to_numpy().view(np.uint64)
        first = np.unique(key, return_index=True)[1]
        n, single, sketch = (held[c].to_numpy()[first] for c in ("n", "single", "sketch"))
        lists = held["words"].combine_chunks().take(pa.array(first))
        size, code = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().view(np.uint32)
        row, place = np.repeat(np.arange(len(first)), size), np.arange(len(code)) - np.repeat(np.cumsum(size) - size, size)
        before = np.where(place > 0, np.roll(code, 1), 0)
        order = np.argsort(code)
        row = row[order]
        columns = [code[order], before[order], n[row], (single[row] + place[order]), key[first][row], sketch[row].view(np.uint64)]
        columns = [c.astype(k) for c, k in zip(columns, kinds)]
        cuts = np.searchsorted(columns[0], np.arange((1 << bits) + 1) << (32 - bits))
        parts = [(cell, a, b) for cell, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        packed = [pa.array([_planes(c[a:b]) for _, a, b in parts], pa.binary()) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), *packed], ["cell", *names])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK:
                yield post(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield post(pa.Table.from_batches(held))

    def meet(rows: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        columns = [_numbers([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        order = np.lexsort((columns[4], columns[2], columns[0]))
        code, key = columns[0][order], columns[4][order]
        new = np.concatenate(([True], (code[1:] != code[:-1]) | (key[1:] != key[:-1])))
        columns = [c[order[new]] for c in columns]
        size = np.diff(np.flatnonzero(np.diff(columns[0].astype(np.int64), prepend=-1)), append=len(columns[0]))
        met = np.repeat(size > CROWD, size)
        rest = np.flatnonzero(~met)
        for x, y in _compared(*(c[rest] for c in columns), share):
            met[rest[x]] = met[rest[y]] = True
        return pa.RecordBatch.from_arrays([pa.array(columns[i][met].view(k)) for i, k in ((0, np.int32), (4, np.int64), (5, np.int64))], ["word", "key", "sketch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None
        for batch in batches:
            for cell, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if cell != current and rows:
                    yield meet(rows)
                    rows = []
                current = cell
                rows.append(row)
        if rows:
            yield meet(rows)

    posted = lines.select("key", "sketch", "n", "single", "words").mapInArrow(file, "cell int, " + ", ".join(f"{c} binary" for c in names))
    dealt = posted.repartition(1 << min(bits + 2, 15), "cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(compare, "word int, key long, sketch long")


def line_report(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines, n_removed, removed and linked.

    ``removed`` are the lines that repeat an earlier one, as (line, match_doc, match_line), and
    ``linked`` all lines that are in a class, as (line, class_doc, class_line, n_links); see
    :func:`line_classes`.  Null and empty texts have one empty line, which stays.  Rows that
    repeat an id share their report.
    """
    found = line_classes(docs, similarity)
    repeat = F.struct("id.line", F.col("match.doc_id").alias("match_doc"), F.col("match.line").alias("match_line"))
    member = F.struct("id.line", F.col("class_id.doc_id").alias("class_doc"), F.col("class_id.line").alias("class_line"), "n_links")
    removed = F.sort_array(F.collect_set(F.when(F.col("match").isNotNull(), repeat))).alias("removed")
    by_doc = materialize(found.groupBy(F.col("id.doc_id").alias("doc_id")).agg(removed, F.sort_array(F.collect_set(member)).alias("linked")), "removed")
    counted = docs.select("doc_id", (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("n_lines"))
    joined = counted.join(by_doc, "doc_id", "left")
    return joined.select("doc_id", F.coalesce("n_lines", F.lit(1)).alias("n_lines"), F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"), "removed", "linked")


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeats of earlier lines taken out of ``text``; all rows and columns stay."""
    free = "_gone".join(["", *docs.columns])
    gone = line_report(docs, similarity).where("n_removed > 0").select("doc_id", F.col("removed.line").alias(free)).dropDuplicates(["doc_id"])
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(F.col(f"`{free}`"), i))
    text = F.when(F.col(f"`{free}`").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, "doc_id", "left").withColumn("text", text).select(*docs.columns)
