"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt into shards.  In each, points join a graph in batches: a greedy search
from the centre proposes neighbours, and pruning drops a neighbour that lies much closer to
one already kept, so the edges point in diverse directions.  A beam search then answers
every query in every shard, and the best answers of all shards are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize

# Vectors of a shard, neighbours of a point, width of the beam, and how much closer a
# dropped neighbour has to be to a kept one.
SHARD, DEGREE, BEAM, RELAX = 8192, 24, 64, 1.2
BATCH = 256


class Graph:
    """A directed graph over the rows of ``points``, built on creation."""

    def __init__(self, points: np.ndarray):
        self.points, n = points, len(points)
        self.edges = np.full((n, 2 * DEGREE), -1, np.int32)
        self.start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
        order = np.random.default_rng(0).permutation(n)
        order = np.concatenate(([self.start], order[order != self.start]))
        done = 1
        while done < n:
            new = order[done : done + min(done, BATCH)]
            found, far = self.search(points[new])
            self.edges[new, :DEGREE] = self.prune(new, found, far)
            self.link_back(new)
            done += len(new)

    def distances(self, of: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Squared distances from each row of ``of`` to the points numbered in the same row of ``to``."""
        apart = self.points[to] - of[:, None, :]
        return np.where(to < 0, np.inf, np.einsum("ijk,ijk->ij", apart, apart))

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The points nearest to each query that a beam search finds, nearest first, and their squared distances."""
        m, rows = len(queries), np.arange(len(queries))
        found, far = np.full((m, beam), -1, np.int32), np.full((m, beam), np.inf)
        found[:, 0] = self.start
        far[:, 0] = self.distances(queries, found[:, :1])[:, 0]
        tried, seen = np.zeros((m, beam), bool), np.zeros((m, len(self.points) + 1), bool)
        seen[:, [self.start, -1]] = True
        while True:
            open_to = np.where(tried, np.inf, far)
            best = open_to.argmin(axis=1)
            live = np.flatnonzero(np.isfinite(open_to[rows, best]))
            if not len(live):
                return found, far
            tried[live, best[live]] = True
            near = self.edges[found[live, best[live]]]
            near = np.where(seen[live[:, None], near], -1, near)
            seen[live[:, None], near] = True
            ids = np.concatenate((found[live], near), axis=1)
            all_far = np.concatenate((far[live], self.distances(queries[live], near)), axis=1)
            flags = np.concatenate((tried[live], near < 0), axis=1)
            order = all_far.argsort(axis=1, kind="stable")[:, :beam]
            found[live], far[live], tried[live] = (np.take_along_axis(x, order, axis=1) for x in (ids, all_far, flags))

    def prune(self, nodes: np.ndarray, found: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Of the points ``found`` near each node, nearest first, the neighbours it keeps."""
        far = np.where((found == nodes[:, None]) | (found < 0), np.inf, far)
        kept, rows = np.full((len(nodes), DEGREE), -1, np.int32), np.arange(len(nodes))
        vectors, left = self.points[found], far.copy()
        for k in range(DEGREE):
            best = left.argmin(axis=1)
            live = np.isfinite(left[rows, best])
            if not live.any():
                break
            kept[live, k] = found[rows, best][live]
            apart = vectors - vectors[rows, best][:, None, :]
            close = RELAX**2 * np.einsum("ijk,ijk->ij", apart, apart) <= far
            left[close] = np.inf
            left[rows, best] = np.inf
        return kept

    def link_back(self, new: np.ndarray) -> None:
        """Give the neighbours of new points an edge to them, pruning where a row is full."""
        to, frm = self.edges[new, :DEGREE].ravel(), np.repeat(new, DEGREE)
        to, frm = to[to >= 0], frm[to >= 0]
        order = to.argsort(kind="stable")
        to, frm = to[order], frm[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        used = (self.edges[nodes] >= 0).sum(axis=1)
        place = np.arange(len(to)) - np.repeat(first, count) + np.repeat(used, count)
        wide = np.full((len(nodes), max(2 * DEGREE, int(place.max(initial=0)) + 1)), -1, np.int32)
        wide[:, : 2 * DEGREE] = self.edges[nodes]
        wide[np.repeat(np.arange(len(nodes)), count), place] = frm
        full = used + count > 2 * DEGREE
        self.edges[nodes[~full]] = wide[~full][:, : 2 * DEGREE]
        for at in range(0, int(full.sum()), BATCH):
            part, ids = nodes[full][at : at + BATCH], wide[full][at : at + BATCH]
            self.edges[part] = -1
            self.edges[part, :DEGREE] = self.prune(part, ids, self.distances(self.points[part], ids))


def compact(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` in single precision, which is faster, unless squares of their entries might not fit."""
    return vectors.astype(np.float32) if np.abs(vectors).max(initial=0) < 1e15 else vectors


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, and not just zeros."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) to each row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance.  A row is not
    its own neighbour; ties go to the smaller vec_id, and with fewer candidates all are
    returned.  Vectors that are null, zero, or hold nulls, NaN or infinities take no part,
    nor do rows without an id.  Vectors are only compared with those of their own length.
    Other columns are ignored.  Entries as large as a float can hold take part like any other.

    Equal vectors are one point of the graph.  It stands for the k + 1 smallest of their
    ids, since no others can be among the nearest.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    turn = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = rows.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    points = materialize(points.withColumn("width", F.size("embedding")), "points")
    shards = points.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"))
    held = points.join(F.broadcast(shards), "width").select("width", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int").alias("shard"), F.lit(0).alias("asks"), "ids", "embedding")
    asked = rows.where(is_query).select(F.size("embedding").alias("width"), F.array("vec_id").alias("ids"), "embedding").join(F.broadcast(shards), "width")
    asked = asked.select("width", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.lit(1).alias("asks"), "ids", "embedding")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, vectors, ids, graph = None, [], [], None
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            at = 0
            while at < len(keys):
                end = at + 1
                while end < len(keys) and keys[end] == keys[at] and end - at < 1024:
                    end += 1
                width, shard, asks = keys[at]
                part = batch.slice(at, end - at)
                own, x = part.column(3).to_pylist(), part.column(4).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                at = end
                if key != (width, shard):
                    key, vectors, ids, graph = (width, shard), [], [], None
                if not asks:
                    vectors.append(x.astype(np.float64))
                    ids += own
                elif ids:
                    if graph is None:
                        exact = np.concatenate(vectors)
                        graph, vectors = Graph(compact(exact)), []
                    yield answers(graph, exact, ids, [o[0] for o in own], x.astype(np.float64), k)

    # A shard's vectors come before its queries, which then pass in blocks.
    dealt = held.union(asked).repartition("width", "shard").sortWithinPartitions("width", "shard", "asks")
    kind = rows.schema["vec_id"].dataType.simpleString()
    found = dealt.mapInArrow(of_batches, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def answers(graph: Graph, exact: np.ndarray, ids: list[list[int]], asked: list[int], queries: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest ids that a shard has for each query."""
    rows = []
    for at in range(0, len(asked), BATCH):
        found, _ = graph.search(compact(queries[at : at + BATCH]), max(2 * BEAM, 2 * k))
        for own, query, points in zip(asked[at : at + BATCH], queries[at : at + BATCH], found):
            points = points[points >= 0]
            far = np.sqrt(((exact[points] - query) ** 2).sum(axis=1))
            best = sorted((d, i) for d, p in zip(far.tolist(), points.tolist()) for i in ids[p] if i != own)[:k]
            rows += [(own, i, d) for d, i in best]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64())], ["query_id", "vec_id", "score"])
