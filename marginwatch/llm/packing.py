"""Packing documents into sequences of a fixed length, mixed in target proportions.

Every source is a queue of tokens, and a deficit round robin empties the queues: in each
round, one sequence long, a queue earns tokens in proportion to its target share, spends
them in whole slices, and carries what is left, its deficit, into the next round.  The
slices in the order served fill one sequence after the other.

What a queue has earned by any round is known from its share alone, and so is its deficit.
A task can therefore take up the round robin at any point, with the deficits that earlier
partitions left, and place its own documents without seeing any others.

Only the largest sources have a queue of their own.  The documents of all others stand in a
common one, each at the round in which its source, by its own share, has earned it, and the
common queue is served as fast as its documents fall due.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize

# Tokens served at a time, and the parts of a token in which earnings are counted.
SLICE, PARTS = 256, 1024
# Queues at most, and points at which the progress of the common one is known.
MOST_QUEUES, KNOTS = 512, 4096
# Words whose tokens a task remembers.
MOST_WORDS = 1_000_000


class WordTokens(dict):
    """Tokens of words, remembered as bytes.

    For tokenizers that lower-case and never join characters across white space: a text's
    tokens are then those of its words.  The memory only saves time and is emptied when full.
    """

    # A mark that ends a word and is a token of its own.
    MARK = re.compile(rb"(?<=[a-z])([.,])(?=\s)")
    LATIN = re.compile("[a-zß-öø-ÿ]+")
    # Letters with other marks after them, but for an apostrophe, which can open a token.
    MARKED = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]+)")

    def __init__(self, path: str, width: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.kind = Tokenizer.from_file(path), {"<u2": "H", "<u4": "I"}[width]
        self.model, byte_level = self.tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = str.maketrans({c: byte_level.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})

    def packed(self, ids: list[int]) -> bytes:
        return array(self.kind, ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text, marked = word.decode(), self.MARKED.fullmatch(word)
        if marked:
            found = self[marked[1]] + self[marked[2]]
        elif word.isalpha() or self.LATIN.fullmatch(text):
            found = self.packed([t.id for t in self.model.tokenize(text if word.isalpha() else text.translate(self.as_bytes))])
        else:
            found = self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The tokens of ``text``, which is UTF-8."""
        if b"<|" in text:  # may spell a special token, for which the case counts
            return self.packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.MARK.sub(rb" \1", text.lower()).split()))


def tokenized(docs: DataFrame, tokenizer_path: str, end_token: int) -> DataFrame:
    """Each document's tokens and its place in its source's queue within its part of the table.

    Parts are in the order of the table: by file, where it is read from files, as Spark hands
    out large files first, and then by partition.  Returns part, source, doc_id, place, n_tokens and tokens (little-endian, two bytes each
    where the vocabulary allows it, else four).
    """
    width = token_width(tokenizer_path)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, served = WordTokens(tokenizer_path, width), np.array([end_token], width).tobytes(), {}
        for whole in batches:
            for a in range(0, len(whole), 1000):
                batch = whole.slice(a, 1000)
                tokens = [words.encode(text.as_buffer().to_pybytes()) + end for text in batch.column(3)]
                sizes, places = [len(t) // int(width[-1]) for t in tokens], []
                for queue, size in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), sizes):
                    places.append(served.get(queue, 0))
                    served[queue] = places[-1] + size
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())], ["part", "source", "doc_id", "place", "n_tokens", "tokens"])

    numbers = [F.lpad(n.cast("string"), 12, "0") for n in (F.expr("input_file_block_start()"), F.spark_partition_id())]
    read = docs.select(F.concat_ws(" ", F.input_file_name(), *numbers).alias("part"), F.coalesce("source", F.lit("")).alias("source"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(of_batches, f"part string, source string, doc_id {kind}, place long, n_tokens long, tokens binary")


def token_width(tokenizer_path: str) -> str:
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


class RoundRobin:
    """The order in which the queues' slices are served.

    ``totals`` are the tokens of each queue, ``shares`` their target proportions, and
    ``length`` the tokens that all queues together earn in a round.  With ``due``, the last
    queue is the common one: rounds and the tokens that it has to have served by them.
    """

    def __init__(self, totals: np.ndarray, shares: np.ndarray, length: int, due: tuple[np.ndarray, np.ndarray] | None = None):
        self.totals, self.due = totals, due
        self.earned = np.maximum(1, np.round(length * PARTS * shares / shares.sum())).astype(np.int64)

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue has been served by the end of ``rounds``: what it earned, but for its deficit."""
        tokens = np.minimum(self.totals, rounds[:, None] * self.earned // (SLICE * PARTS) * SLICE)
        if self.due:
            tokens[:, -1] = self.common(rounds)
        return tokens

    def common(self, rounds: np.ndarray) -> np.ndarray:
        whole = np.interp(rounds, *self.due).astype(np.int64) // SLICE * SLICE
        return np.where(rounds >= self.due[0][-1], self.totals[-1], whole)

    def rounds(self, queue: int, slices: np.ndarray) -> np.ndarray:
        """The rounds in which the given slices of ``queue`` are served."""
        if not self.due or queue < len(self.totals) - 1:
            return -(-(slices + 1) * SLICE * PARTS // self.earned[queue])
        wanted = np.minimum((slices + 1) * SLICE, self.totals[-1])
        low, high = np.ones_like(slices), np.full_like(slices, max(1, int(np.ceil(self.due[0][-1]))))
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.common(middle) >= wanted
            low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
        return low

    def places(self, queue: int, slices: np.ndarray) -> np.ndarray:
        """Where the given slices of ``queue`` begin in the order served, in tokens."""
        rounds, which = np.unique(self.rounds(queue, slices), return_inverse=True)
        before = self.served(rounds)[:, :queue].sum(axis=1) + self.served(rounds - 1)[:, queue + 1 :].sum(axis=1)
        return before[which] + slices * SLICE


def cut(first: int, size: int, places: list[int], length: int) -> list[tuple[int, int, int]]:
    """The pieces of a document that begins at token ``first`` of its queue: (start, size, place).

    ``places`` are those of the slices that it has a part in.
    """
    pieces: list[tuple[int, int, int]] = []
    begin = first - first % SLICE
    for place in places:
        a, b = max(begin, first), min(begin + SLICE, first + size)
        place, begin = place + a - begin, begin + SLICE
        while a < b:
            n = min(b - a, length - place % length)
            if pieces and place % length and pieces[-1][1] + pieces[-1][2] == place:
                pieces[-1] = (pieces[-1][0], pieces[-1][1] + n, pieces[-1][2])
            else:
                pieces.append((a - first, n, place))
            a, place = a + n, place + n
    return pieces


def slice_places(order: RoundRobin, queues: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
    """For each document, where the slices that it has a part in begin."""
    low = firsts // SLICE
    counts = (firsts + sizes - 1) // SLICE - low + 1
    ends = np.cumsum(counts)
    slices = np.arange(ends[-1]) - np.repeat(ends - counts - low, counts)
    owner, places = np.repeat(queues, counts), np.empty(ends[-1], np.int64)
    for queue in np.unique(queues):
        places[owner == queue] = order.places(queue, slices[owner == queue])
    return [part.tolist() for part in np.split(places, ends[:-1])]


def weighted(sizes: DataFrame, shares: dict[str, float] | None) -> DataFrame:
    """Each source of ``sizes`` (source, part, n) with its tokens and its target weight: source, n, weight."""
    sources = sizes.groupBy("source").agg(F.sum("n").alias("n"))
    if not shares:
        return materialize(sources.withColumn("weight", F.col("n").cast("double")), "sources")
    named = sizes.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], "source string, share double")
    sources = materialize(sources.join(named, "source", "left"), "shares")
    least = max(sources.agg(F.max("share")).first()[0] or 0.0, 1e-9) / 1000
    return materialize(sources.select("source", "n", F.greatest(F.coalesce("share", F.lit(0.0)), F.lit(least)).alias("weight")), "sources")


def common_queue(read: DataFrame, sizes: DataFrame, sources: DataFrame, per_round: float) -> DataFrame:
    """The documents of ``sources`` in the order in which they fall due: part, source, place, n_tokens, due, first.

    A source earns its weight times ``per_round`` tokens in a round.  Its documents fall due
    when that reaches a certain point in them, which differs by source: those with a single
    document are spread over all rounds.
    """
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.join(sources.select("source", "weight"), "source").withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    point = (F.pmod(F.xxhash64("source"), F.lit(1_000_000)) + 1) / 1_000_000
    own = F.col("base") + F.col("place")
    due = (own + point * F.col("n_tokens")) / (F.col("weight") * per_round)
    found = read.select("part", "source", "place", "n_tokens").join(bases, ["part", "source"])
    found = found.select("part", "source", "place", "n_tokens", own.alias("own"), due.alias("due"))
    found = materialize(found.repartitionByRange("due", "source", "own").withColumn("run", F.spark_partition_id()), "due")
    # Tokens before a document: those of earlier runs, of which there are few, and those in its own.
    runs = found.groupBy("run").agg(F.sum("n_tokens").alias("n"))
    runs = runs.select("run", F.coalesce(F.sum("n").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    before = Window.partitionBy("run").orderBy("due", "source", "own").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("ahead") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return materialize(found.join(F.broadcast(runs), "run").select("part", "source", "place", "n_tokens", "due", first.alias("first")), "common_queue")


def pack(docs: DataFrame, tokenizer_path: str, end_token: int, length: int = 4096, shares: dict[str, float] | None = None, with_ids: bool = True) -> DataFrame:
    """Pack all tokens of ``docs`` (doc_id, source, text) into sequences of ``length`` tokens.

    Returns one row per piece of a document: doc_id, start (tokens of the document before
    it), length, ids_crc32 (of its tokens as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (in the sequence), source, and, unless switched off, ids (the tokens).

    ``end_token`` closes each document.  ``shares`` are the target proportions of the
    sources, by default those of the corpus, so that every sequence has its mix; a source
    that they don't name has share 0.001 of the largest.  A source that runs out leaves its
    part to the others.  The documents of a source keep the order of ``docs``.  Every token
    lies in exactly one piece, and only the last sequence can be short.  Null and empty texts consist of the end token; rows without a source
    form a source of their own.  Rows that repeat an id are packed one by one.  Other
    columns are ignored, and an empty table gives no pieces.
    """
    width = token_width(tokenizer_path)
    read = materialize(tokenized(docs, tokenizer_path, end_token), "tokens")
    sizes = materialize(read.groupBy("source", "part").agg(F.sum("n_tokens").alias("n")), "queues")
    sources = weighted(sizes, shares)
    ends = sources.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    largest = sources.orderBy(F.desc("n"), "source").limit(MOST_QUEUES - 1).collect()
    queues = {row["source"]: i for i, row in enumerate(largest)}
    totals = np.array([row["n"] for row in largest] + [(ends["n"] or 0) - sum(row["n"] for row in largest)], np.int64)
    wanted = np.array([row["weight"] for row in largest] + [(ends["weight"] or 0.0) - sum(row["weight"] for row in largest)])

    number = F.create_map(*[F.lit(x) for pair in queues.items() for x in pair]) if queues else F.create_map().cast("map<string,int>")
    numbered = sizes.withColumn("queue", number[F.col("source")]).where("queue is not null")
    before = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(numbered.select("part", "source", "queue", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "starts")
    placed = read.join(starts, ["part", "source"]).select("doc_id", "source", "queue", (F.col("base") + F.col("place")).alias("first"), "tokens")

    due = None
    if totals[-1]:
        others = common_queue(read, sizes, sources.where(number[F.col("source")].isNull()), length / ends["weight"])
        step = F.floor(F.col("first") / F.lit(int(totals[-1])) * KNOTS)
        knots = others.groupBy(step.alias("step")).agg(F.max("due").alias("due"), F.max(F.col("first") + F.col("n_tokens")).alias("n")).orderBy("step").collect()
        reached = {0.0: 0} | {row["due"]: row["n"] for row in knots}
        due = (np.array(list(reached)), np.array(list(reached.values()), float))
        others = read.join(others.select("part", "source", "place", "first"), ["part", "source", "place"])
        placed = placed.union(others.select("doc_id", "source", F.lit(len(largest)).alias("queue"), "first", "tokens"))
    order = RoundRobin(totals, np.maximum(wanted, 1e-9), length, due)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch, rows, parts = whole.slice(at, 1000), [], []
                all_ids = [np.frombuffer(tokens.as_buffer(), width).astype("<u4") for tokens in batch.column(4)]
                firsts = batch.column(3).to_numpy()
                places = slice_places(order, batch.column(2).to_numpy(), firsts, np.array([len(ids) for ids in all_ids]))
                for i, (first, ids) in enumerate(zip(firsts.tolist(), all_ids)):
                    for start, size, place in cut(first, len(ids), places[i], length):
                        part = ids[start : start + size].tobytes()
                        rows.append((i, start, size, zlib.crc32(part), len(ids), place // length, place % length))
                        if with_ids:
                            parts.append(part)
                columns = np.array(rows, np.int64).reshape(-1, 7)
                own = pa.array(columns[:, 0])
                found = [batch.column(0).take(own), *(pa.array(columns[:, k]) for k in range(1, 7)), batch.column(1).take(own)]
                if with_ids:
                    ends = np.concatenate(([0], np.cumsum(columns[:, 2]))).astype(np.int32)
                    found.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<u4").view(np.int32))))
                yield pa.RecordBatch.from_arrays(found, names + ["ids"] * with_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(of_batches, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string" + ", ids array<int>" * with_ids)
