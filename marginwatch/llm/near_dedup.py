"""Near-duplicate documents: MinHash signatures joined by Hamming distance, links confirmed on full sets.

A signature is a row of 8-bit MinHash symbols, split into chunks of six.  Two signatures
that differ in fewer than twice as many symbols as there are chunks agree, in some chunk,
on all symbols but one at most.  So each document is filed under every chunk with each
single symbol left out, and every such pair meets under a common key.

Groups of similar documents can be large, so pairs within a group are never listed: each
document is first compared with the one that meets the most others, then with one of the
smallest group it meets.  Documents that are then still apart from some they meet are
compared with all of those, block by block, through an index of the block's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.components import connected_components
from marginwatch.llm.words import LOWER_CODES, hashed_words, mixed
from marginwatch.sources.store import materialize

# Symbols of a chunk, and bits of a symbol.
CHUNK, BITS = 6, 8
# Documents compared with another one at a time.
BLOCK = 1000
# Chance of missing a pair of exactly the similarity asked for.
MISS = 1e-5


def chunk_count(similarity: float) -> int:
    """Chunks needed for a pair of that similarity to agree in one of them, but for one symbol."""
    agree = similarity**CHUNK + CHUNK * similarity ** (CHUNK - 1) * (1 - similarity)
    return max(1, math.ceil(math.log(MISS) / math.log(1 - agree))) if agree < 1 else 1


def shingle_sets(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle, none if it has no word."""
    words, first = hashed_words(column, LOWER_CODES)
    odd = mixed(np.arange(1, n_words + 1, dtype=np.uint64)) | np.uint64(1)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        own = words[a:b]
        n = min(n_words, len(own))
        if not n:
            yield own
            continue
        total = np.full(len(own) - n + 1, n, np.uint64)
        for k in range(n):
            total += own[k : len(own) - n + 1 + k] * odd[k]
        yield np.unique(mixed(total))


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """One symbol per factor, packed into a number per chunk."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[a : a + 2048, None] * factors + shifts).min(axis=0))
    symbols = (mixed(low) >> np.uint64(64 - BITS)).reshape(-1, CHUNK)
    return (symbols << (np.arange(CHUNK, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64).view(np.int64)


def signatures(docs: DataFrame, n_words: int, chunks: int) -> DataFrame:
    """doc_id, n_shingles, two digests of the set of shingles, and the signature by chunk."""
    factors = mixed(np.arange(1, chunks * CHUNK + 1, dtype=np.uint64) + np.uint64(1 << 20)) | np.uint64(1)
    shifts = mixed(factors)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, 500) for whole in batches for a in range(0, len(whole), 500)):
            size, one, two, parts = [], [], [], []
            for shingles in shingle_sets(batch.column(1), n_words):
                size.append(len(shingles))
                one.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                parts.append(signature(shingles, factors, shifts) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(parts, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "one", "two", "chunks"])

    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(of_batches, f"doc_id {kind}, n_shingles long, one long, two long, chunks array<long>")


def keys_of(chunks: Column, count: int) -> Column:
    """The keys of a signature: each chunk with each of its symbols left out."""
    left_out = F.array(*[F.lit(~(((1 << BITS) - 1) << (BITS * j))) for j in range(CHUNK)])
    return F.transform(F.sequence(F.lit(0), F.lit(count * CHUNK - 1)), lambda i: F.xxhash64(i, chunks[(i / CHUNK).cast("int")].bitwiseAND(left_out[i % CHUNK])))


def shingle_tables(docs: DataFrame, n_words: int) -> DataFrame:
    """The full set of shingles of each document: id, shingles as bytes."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, 500) for whole in batches for a in range(0, len(whole), 500)):
            found = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), n_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(of_batches, f"id {kind}, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    share = Fraction(str(similarity))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(both * share.denominator >= (len(p) + len(q) - both) * share.numerator)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    read = pairs.join(b, "b").join(a, "a").select("a", "b", "of_a", "of_b")
    kind = pairs.schema["a"].dataType.simpleString()
    return read.mapInArrow(of_batches, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, n_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of near-duplicate rows of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and
    kept (whether that is the row's own).  A document's set holds its distinct shingles of
    ``n_words`` words, A-Z in lower case.  Two documents are linked when their sets have at
    least ``similarity`` of their union in common.  Texts without words, null ones included,
    have an empty set and no links.  Rows that repeat an id stand for one document, and rows
    without an id are linked with nothing.  Other columns are ignored.
    """
    count = chunk_count(similarity)
    known = materialize(signatures(docs, n_words, count), "signatures")
    full = known.where("doc_id is not null and n_shingles > 0")
    same_set = ["n_shingles", "one", "two"]
    sets = materialize(full.groupBy(*same_set).agg(F.min("doc_id").alias("id"), F.min_by("chunks", "doc_id").alias("chunks")), "sets")

    posts = sets.select("id", F.explode(keys_of(F.col("chunks"), count)).alias("key"))
    shared = posts.groupBy("key").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    posts = materialize(posts.join(shared, "key"), "posts")
    # How many documents each one meets: an original meets its copies more often than they meet each other.
    reach = posts.groupBy("id").agg(F.sum("held_by").alias("reach"))
    posts = materialize(posts.drop("held_by").join(reach, "id"), "posts")
    met = posts.select(F.col("id").alias("doc_id")).distinct()
    shingles = materialize(shingle_tables(docs.select("doc_id", "text").join(met, "doc_id", "left_semi"), n_words), "shingles")

    kind = known.schema["doc_id"].dataType.simpleString()
    links = docs.sparkSession.createDataFrame([], f"a {kind}, b {kind}")
    groups = None
    for lead in (F.struct(-F.col("reach"), "id"), F.struct("component", "id")):
        held = _labelled(posts, groups).withColumn("lead", lead)
        links = links.union(materialize(confirmed(_leaders_met(held), shingles, similarity), "pairs"))
        groups = materialize(connected_components(links), "groups")
    links = links.union(materialize(_links_between(_labelled(posts, groups), shingles, similarity), "pairs"))
    groups = connected_components(links)

    member = sets.select(*same_set, "id").join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    member = materialize(member, "members")
    joined = known.join(member, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _labelled(posts: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``posts`` with the group of each document: itself, where nothing is linked yet."""
    if groups is None:
        return posts.withColumn("component", F.col("id"))
    return posts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _leaders_met(held: DataFrame) -> DataFrame:
    """Each document with the one that comes first by ``lead`` among those it shares a key with, if of another group."""
    leader = held.groupBy("key").agg(F.min(F.struct("lead", F.col("component").alias("group"), F.col("id").alias("a"))).alias("leader"))
    met = held.join(leader, "key").where("leader.group <> component")
    return met.groupBy("id").agg(F.min("leader").alias("leader")).select("leader.a", F.col("id").alias("b"))


def _links_between(held: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The links between documents that share a key but no group: one at least for each two groups and block."""
    held = materialize(held.select("id", "key", "component"), "held")
    sizes = held.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed_keys = sizes.groupBy("key").agg(F.max_by("component", "n").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    met = held.join(mixed_keys, "key")
    # Under each key, documents outside the largest group ask, and all answer.
    roles = materialize(met.groupBy("id", "component").agg(F.max(F.col("component") != F.col("largest")).alias("asks")), "roles")
    low = met.groupBy("key").agg(F.min("id").alias("a"))
    areas = connected_components(met.join(low, "key").select("a", F.col("id").alias("b")).distinct())
    found = materialize(roles.join(areas.withColumnRenamed("component", "area"), "id"), "areas")
    blocks = found.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    found = found.join(blocks, "area").join(shingles, "id")
    answer = found.select("area", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(0).alias("asks"), "id", "component", "shingles")
    ask = found.where("asks").select("area", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"), "id", "component", "shingles")
    dealt = answer.union(ask).repartition("area", "block").sortWithinPartitions("area", "block", "asks")
    share = Fraction(str(similarity))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, index = None, [], None
        for batch in batches:
            pairs = []
            for area, block, asks, own, group, data in zip(*(batch.column(i).to_pylist() for i in range(5)), batch.column(5)):
                if key != (area, block):
                    key, members, index = (area, block), [], None
                if not asks:
                    members.append((own, group, np.frombuffer(data.as_buffer().to_pybytes(), np.uint64)))
                    continue
                index = index or Index(members)
                pairs += [(min(own, x), max(own, x)) for x in index.similar(np.frombuffer(data.as_buffer(), np.uint64), group, share)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], batch.schema.field(3).type) for i in (0, 1)], ["a", "b"])

    kind = held.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(of_batches, f"a {kind}, b {kind}").distinct()


class Index:
    """The shingles of a block of documents, to find how many each has in common with another."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]]):
        self.ids, self.groups = [m[0] for m in members], np.array([m[1] for m in members])
        self.sizes = np.array([len(m[2]) for m in members])
        shingles, owners = np.concatenate([m[2] for m in members]), np.repeat(np.arange(len(members)), self.sizes)
        order = shingles.argsort(kind="stable")
        self.owners, shingles = owners[order], shingles[order]
        self.first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        self.shingles, self.counts = shingles[self.first], np.diff(self.first, append=len(shingles))

    def similar(self, own: np.ndarray, group: int, share: Fraction) -> list[int]:
        """One similar document of each group other than ``group``."""
        at = np.searchsorted(self.shingles, own)
        at = at[at < len(self.shingles)] if len(at) else at
        at = at[self.shingles[at] == own[: len(at)]]
        counts = self.counts[at]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        both = np.bincount(self.owners[np.repeat(self.first[at], counts) + within], minlength=len(self.ids))
        near = (both * share.denominator >= (self.sizes + len(own) - both) * share.numerator) & (self.groups != group)
        near = np.flatnonzero(near)
        return [self.ids[i] for i in near[np.unique(self.groups[near], return_index=True)[1]]]


def drop_near_copies(docs: DataFrame, n_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest doc_id; all columns stay."""
    gone = near_copies(docs, n_words, similarity).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
