"""Removing passages that an earlier document has: suffixes sorted deep and shallow.

Every string of 50 bytes is filed under an anchor, its 16 bytes with the smallest hash, so
equal strings meet under the same anchor.  Anchors are sent packed, and only those that
several documents have are followed up.  Under each, the suffixes that begin such strings are
sorted: a multikey quicksort by eight bytes at a time to a shallow depth, then blind tries,
which look only at the byte where a group first differs, for the long common prefixes that
remain.  An anchor that very many passages have is too much for one task; strings under it
are grouped by their own hash instead, so that many tasks share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.words import CODES, mixed, text_bytes
from marginwatch.sources.store import materialize

# Bytes of a string, of an anchor, and those sorted before the tries take over.
STRING, ANCHOR, SHALLOW = 50, 16, 16
# Bits of an anchor's hash that are kept; texts whose anchors agree by chance are told apart later.
ANCHOR_BITS = 48
# Strings in one passage at most, so that text repeating itself gives many equal short ones.
LONGEST = 64
# Passages under one anchor from which on a single task does not sort them.
FREQUENT = 5_000
# Bytes of text whose anchors are hashed, sent and compared together.
STEP, BLOCK, CELL = 1 << 20, 1 << 23, 1 << 25


def anchors(data: np.ndarray) -> np.ndarray:
    """For each string of ``data``, the hash of its anchor."""
    grams, width, parts, at = CODES[data], 1, [], 0
    while width <= ANCHOR:  # hashes of 1, 2, 4 ... bytes; an anchor is made of some of them
        if ANCHOR & width:
            parts.append((at, grams))
            at += width
        grams = grams[:-width] * CODES[width] + grams[width:]
        width *= 2
    n = len(data) - ANCHOR + 1
    low = mixed(sum(mixed(part[i : i + n] + np.uint64(i)) for i, part in parts))
    width, span = 1, STRING - ANCHOR + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(low) - (span - width)], low[span - width :]) if span > width else low


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first string, how many, anchor, index of the text.

    ``offsets`` are where the texts begin and end in ``data``; no string crosses them.
    """
    n = len(data) - STRING + 1
    starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a in range(0, n, STEP):
        found = anchors(data[a : min(a + STEP, n) + STRING - 1])
        new = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        starts.append(new + a)
        # The smallest of many hashes is a low number, so it is mixed again to spread evenly.
        keys.append((mixed(found[new]) >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64))
    starts, keys = np.concatenate(starts), np.concatenate(keys)
    ends = np.maximum(offsets[1:] - STRING + 1, offsets[:-1])
    bounds = np.unique(np.concatenate((starts, offsets, ends)))
    first, size = bounds[:-1], np.diff(bounds)
    own = np.searchsorted(offsets, first, "right") - 1
    inside = first < ends[own]
    first, size, own = first[inside], size[inside], own[inside]
    pieces = -(-size // LONGEST)
    skipped = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONGEST
    left = np.repeat(size, pieces) - skipped
    key = np.repeat(keys[np.searchsorted(starts, first, "right") - 1], pieces) if len(first) else np.zeros(0, np.int64)
    return np.repeat(first, pieces) + skipped, np.minimum(left, LONGEST), key, np.repeat(own, pieces)


def _packed(numbers: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of each number, all lowest ones first, as they compress well so."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpacked(packed: list[pa.Scalar], width: int) -> np.ndarray:
    parts = [np.frombuffer(p.as_buffer(), np.uint8).reshape(width, -1).T for p in packed]
    numbers = np.zeros((sum(len(p) for p in parts), 8), np.uint8)
    if parts:
        numbers[:, :width] = np.concatenate(parts)
    return numbers.view(np.int64).ravel()


def _in_several(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both sorted by key, the first place of each key, and whether more than one document has it."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    several = np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first) if len(first) else np.zeros(0, bool)
    return keys, docs, first, several


def shared_anchors(texts: DataFrame) -> DataFrame:
    """The anchors of each document that others have too: doc_id, anchors (8 bytes each), in several rows.

    A block of texts sends each of its anchors once, to the cell that compares them.  Those
    that two texts of the block have are settled there, so an anchor that every text has is
    never gathered in one place.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(size // CELL).bit_length())
    width, kind = ANCHOR_BITS // 8, texts.schema["doc_id"].dataType.simpleString()

    def sent(keys: list[np.ndarray], docs: list[np.ndarray]) -> pa.RecordBatch:
        key, doc, first, several = _in_several(np.concatenate(keys), np.concatenate(docs))
        settled = np.repeat(several, np.diff(first, append=len(key)))
        cuts = np.searchsorted(key[first], np.arange((1 << bits) + 1) << (ANCHOR_BITS - bits))
        rows = [(cell, False, _packed(key[first[a:b]], width), _packed(doc[first[a:b]], 8)) for cell, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        key, doc = key[settled], doc[settled]
        order = np.argsort(doc)
        for a in range(0, len(order), 1 << 14):
            part = order[a : a + (1 << 14)]
            rows.append((int(mixed(doc[part[:1]].view(np.uint64))[0] >> np.uint64(64 - bits)), True, _packed(key[part], width), _packed(doc[part], 8)))
        kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["cell", "settled", "keys", "docs"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, held = [], [], 0
        for batch in (whole.slice(a, 500) for whole in batches for a in range(0, len(whole), 500)):
            data, offsets = text_bytes(batch.column(1))
            _, _, key, own = anchor_runs(data, offsets)
            keys.append(key)
            docs.append(batch.column(0).to_numpy().astype(np.int64)[own])
            held += len(data)
            if held >= BLOCK:
                yield sent(keys, docs)
                keys, docs, held = [], [], 0
        if keys:
            yield sent(keys, docs)

    def answer(rows: list[tuple[bool, pa.Scalar, pa.Scalar]]) -> pa.RecordBatch:
        keys, docs = ([_unpacked([r[i] for r in rows if r[0] is settled], w) for settled in (False, True)] for i, w in ((1, width), (2, 8)))
        key, doc, first, several = _in_several(keys[0], docs[0])
        held = np.repeat(several, np.diff(first, append=len(key)))
        key, doc = np.concatenate((key[held], keys[1])), np.concatenate((doc[held], docs[1]))
        order = np.argsort(doc)
        key, doc = key[order], doc[order]
        new = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))) if len(doc) else np.zeros(0, np.int64)
        offsets = pa.py_buffer((np.append(new, len(doc)) * 8).astype(np.int32))
        lists = pa.Array.from_buffers(pa.binary(), len(new), [None, offsets, pa.py_buffer(key)])
        return pa.RecordBatch.from_arrays([pa.array(doc[new]).cast(texts_type), lists], ["doc_id", "anchors"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None
        for batch in batches:
            for cell, *row in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:]):
                if cell != current and rows:
                    yield answer(rows)
                    rows = []
                current = cell
                rows.append(row)
        if rows:
            yield answer(rows)

    texts_type = {"tinyint": pa.int8(), "smallint": pa.int16(), "int": pa.int32()}.get(kind, pa.int64())
    filed = texts.mapInArrow(file, "cell int, settled boolean, keys binary, docs binary")
    return filed.repartition(1 << min(bits + 2, 15), "cell").sortWithinPartitions("cell").mapInArrow(compare, f"doc_id {kind}, anchors binary")


def passages(docs: DataFrame) -> DataFrame:
    """The stretches of ``docs`` (doc_id, text, shared) whose strings have one of the ``shared`` anchors.

    Returns anchor, passage (from the first byte of its first string to the last of its
    last), doc_id and start.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, 500) for whole in batches for a in range(0, len(whole), 500)):
            data, offsets = text_bytes(batch.column(1))
            first, n, key, own = anchor_runs(data, offsets)
            # An anchor and the number of the text that has it, in one number.
            shared = [np.frombuffer(b"".join(parts), np.int64) | (i << ANCHOR_BITS) for i, parts in enumerate(batch.column(2).to_pylist())]
            held = np.flatnonzero(np.isin(own << ANCHOR_BITS | key, np.concatenate(shared)))
            for a in range(0, len(held), 50_000):
                part = held[a : a + 50_000]
                size = n[part] + STRING - 1
                ends = np.cumsum(size)
                taken = data[np.arange(ends[-1]) + np.repeat(first[part] - (ends - size), size)]
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(taken)])
                yield pa.RecordBatch.from_arrays([pa.array(key[part]), texts, batch.column(0).take(pa.array(own[part])), pa.array(first[part] - offsets[own[part]])], ["anchor", "passage", "doc_id", "start"])

    return docs.mapInArrow(of_batches, f"anchor long, passage binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long")


def equal_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at ``starts`` within each ``group``; their order, and a number for each that only equal ones share."""
    order = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):  # multikey quicksort: eight bytes are one key
        key = data[starts[order][:, None] + np.arange(depth, depth + 8)].copy().view(">u8").ravel().astype(np.uint64)
        turn = np.lexsort((key, group))
        order, key, group = order[turn], key[turn], group[turn]
        group = np.cumsum(np.concatenate(([0], (group[1:] != group[:-1]) | (key[1:] != key[:-1]))))
    active = np.arange(len(order))
    while len(active):  # blind tries, one level of every trie at a time
        own = group[active]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        size = np.diff(first, append=len(own))
        rest = data[starts[order[active]][:, None] + np.arange(SHALLOW, STRING)]
        differs = rest != np.repeat(rest[first], size, axis=0)
        place = np.minimum.reduceat(np.where(differs.any(axis=1), differs.argmax(axis=1), STRING), first)
        split = np.repeat(place < STRING, size)
        if not split.any():
            break
        active, own = active[split], own[split]
        branch = rest[split, np.repeat(place, size)[split]]
        turn = np.lexsort((branch, own))
        order[active], branch = order[active][turn], branch[turn]
        # New groups get numbers that keep the order of the old ones.
        fresh = np.concatenate(([False], (own[1:] == own[:-1]) & (branch[1:] != branch[:-1])))
        steps = np.concatenate(([0], (group[1:] != group[:-1]).astype(np.int64)))
        steps[active[fresh]] = 1
        group = np.cumsum(steps)
    return order, group


def _late_runs(late: np.ndarray, counts: np.ndarray, doc_ids: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
    """Runs of the ``late`` strings, of which each passage has ``counts``: doc_id, start and n."""
    row, at = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
    joined = late[1:] & late[:-1] & (row[1:] == row[:-1])
    first = np.flatnonzero(late & ~np.concatenate(([False], joined)))
    last = np.flatnonzero(late & ~np.concatenate((joined, [False])))
    own = row[first]
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(own)), pa.array(starts[own] + first - at[own]), pa.array(last - first + 1)], ["doc_id", "start", "n"])


def sorted_repeats(passages: DataFrame) -> DataFrame:
    """The strings of ``passages`` that a smaller doc_id has too, as runs (doc_id, start, n).

    All passages under an anchor are sorted by one task.  Where several documents have the
    same passage, only that of the first one needs sorting: the others repeat it whole.
    """

    def sort(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        same, doc = merged.column(1).dictionary_encode().indices.to_numpy(), merged.column(2).to_numpy()
        least = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same, doc)
        later = doc > least[same]
        whole = merged.filter(pa.array(later))
        yield pa.RecordBatch.from_arrays([whole.column(2), whole.column(3), pa.array(np.diff(text_bytes(whole.column(1))[1]) - STRING + 1)], ["doc_id", "start", "n"])
        anchor, passage, doc_id, start = merged.filter(pa.array(~later)).columns
        data, offsets = text_bytes(passage)
        counts = np.diff(offsets) - STRING + 1
        starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
        order, group = equal_strings(data, starts, np.repeat(np.cumsum(np.diff(anchor.to_numpy(), prepend=-1) != 0), counts))
        owner = np.repeat(doc_id.to_numpy(), counts)[order]
        late = np.empty(len(order), bool)
        late[order] = np.minimum.reduceat(owner, np.flatnonzero(np.diff(group, prepend=-1)))[group] < owner
        yield _late_runs(late, counts, doc_id, start.to_numpy())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in (whole.slice(a, 4_000) for whole in batches for a in range(0, len(whole), 4_000)):
            anchor = batch.column(0).to_numpy()
            if held and held[-1].column(0)[-1].as_py() != anchor[0]:
                yield from sort(held)
                held = []
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield from sort([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from sort(held)

    kind = passages.schema["doc_id"].dataType.simpleString()
    dealt = passages.select("anchor", "passage", "doc_id", "start").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(of_batches, f"doc_id {kind}, start long, n long")


def hashed_repeats(passages: DataFrame) -> DataFrame:
    """The same as :func:`sorted_repeats`, with the strings dealt by their hashes, 128 bits together.

    Equal passages are reduced to one before their strings are taken apart.
    """

    def hashes(i: Column) -> Column:
        string = F.substring("passage", i + 1, F.lit(STRING))
        return F.struct(F.xxhash64(string).alias("high"), F.xxhash64(F.lit(1), string).alias("low"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            counts = lists.value_lengths().to_numpy()
            late = lists.flatten().to_numpy() < np.repeat(batch.column(0).to_numpy(), counts)
            yield _late_runs(late, counts, batch.column(0), batch.column(1).to_numpy())

    keyed = passages.withColumn("key", F.xxhash64("passage"))
    distinct = keyed.groupBy("anchor", "key").agg(F.min("doc_id").alias("owner"), F.min("passage").alias("passage"))
    places = F.sequence(F.lit(0), F.octet_length("passage") - STRING)
    strings = distinct.select("anchor", "key", "owner", F.posexplode(F.transform(places, hashes)).alias("i", "string"))
    strings = materialize(strings.select("anchor", "key", "owner", "i", "string.*"), "frequent_strings")
    least = strings.groupBy("high", "low").agg(F.min("owner").alias("least"))
    listed = strings.drop("owner").join(least, ["high", "low"]).groupBy("anchor", "key").agg(F.sort_array(F.collect_list(F.struct("i", "least"))).alias("owners"))
    listed = materialize(listed.select("anchor", "key", F.col("owners.least").alias("owners")), "frequent_owners")
    kind = passages.schema["doc_id"].dataType.simpleString()
    held = keyed.drop("passage").join(listed, ["anchor", "key"]).select("doc_id", "start", "owners")
    return held.mapInArrow(of_batches, f"doc_id {kind}, start long, n long")


def repeated_strings(passages: DataFrame) -> DataFrame:
    """The strings of ``passages`` that a document with a smaller doc_id has too: doc_id, start, n."""
    frequent = materialize(passages.groupBy("anchor").count().where(F.col("count") > FREQUENT).select("anchor"), "frequent_anchors")
    if frequent.isEmpty():
        return sorted_repeats(passages)
    return sorted_repeats(passages.join(frequent, "anchor", "left_anti")).union(hashed_repeats(passages.join(frequent, "anchor", "left_semi")))


def later_copies(texts: DataFrame) -> DataFrame:
    """The documents whose whole text an earlier one has: doc_id, start and n, one run of all strings.

    They need not be searched for passages.  Documents that repeat an id are left to the search.
    """
    hashes = F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")
    hashed = materialize(texts.select("doc_id", *hashes, F.octet_length("text").cast("long").alias("size")), "text_hashes")
    repeated = hashed.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    by_id = hashed.join(repeated, ["high", "low"], "left").groupBy("doc_id")
    found = by_id.agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("first") < F.col("doc_id")).alias("later"), F.max("size").alias("size"))
    return found.where("rows = 1 and later").select("doc_id", F.lit(0).cast("long").alias("start"), (F.col("size") - STRING + 1).alias("n"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """``runs`` (doc_id, start, n) by document, those that touch made one: doc_id and gone."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            start, n = (lists.flatten().field(c).to_numpy() for c in ("start", "n"))
            own = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            order = np.lexsort((start, own))
            # Places in all documents one after the other, so that no run reaches into the next.
            first, own = start[order] + (own[order] << 32), own[order]
            last = np.maximum.accumulate(first + n[order])
            new = np.flatnonzero(np.concatenate(([True], first[1:] > last[:-1])))
            size = last[np.append(new[1:], len(first)) - 1] - first[new]
            merged = pa.StructArray.from_arrays([pa.array(first[new] - (own[new] << 32)), pa.array(size)], ["start", "n"])
            offsets = np.searchsorted(own[new], np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), merged)], ["doc_id", "gone"])

    kind = runs.schema["doc_id"].dataType.simpleString()
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return listed.mapInArrow(of_batches, f"doc_id {kind}, gone array<struct<start:long,n:long>>")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each row of ``docs`` (doc_id, text) what a document with a smaller doc_id has too.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes left).  Each
    byte goes that is covered by a 50-byte string which also starts in a document with a
    smaller id, judged on the texts as given.  Null texts count as empty, and texts under 50
    bytes stay whole.  Rows without an id stay whole too and remove nothing; rows that repeat
    an id don't remove each other's text.  Ids are whole numbers.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long_texts = texts.where((F.octet_length("text") >= STRING) & F.col("doc_id").isNotNull())
    # Small tables are written first, so that the planner knows their size and moves the texts only if they are large.
    copies = materialize(later_copies(long_texts), "copies")
    wanted = materialize(shared_anchors(long_texts.join(copies, "doc_id", "left_anti")).groupBy("doc_id").agg(F.collect_list("anchors").alias("shared")), "anchors")
    found = materialize(passages(long_texts.join(wanted, "doc_id").select("doc_id", "text", "shared")), "passages", "zstd")
    late = materialize(joined_runs(repeated_strings(found).union(copies)), "repeats")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes()
                depth = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    start, n = (runs.values.field(c).to_numpy() for c in ("start", "n"))
                    fits = start <= len(data) - STRING
                    np.add.at(depth, start[fits], 1)
                    np.add.at(depth, np.minimum((start + n)[fits] + STRING - 1, len(data)), -1)
                removed = np.cumsum(depth)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
                spans = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + (len(data) > 0 and removed[0]))
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(late, "doc_id", "left").mapInArrow(of_batches, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
