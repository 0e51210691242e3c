"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics on a log scale.  Either class, good or bad, is a
normal distribution over them, whose covariance is shrunk towards that of both classes and
towards its diagonal.  The score follows from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize

STATISTICS = ("words", "word_length", "capitals", "symbols", "bars", "exclamations", "stops", "digits", "distinct", "repeats", "line_length")
UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
SYMBOLS = list(b"#$%&*+<=>@\\^_`{|}~")
SPACES = [9, 10, 11, 12, 13, 32]


def statistics(text: bytes) -> list[float]:
    """The statistics of one text, in the order of STATISTICS; all are defined for an empty one."""
    words, count = text.split(), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, letters = len(words), count[UPPER].sum() + count[LOWER].sum()
    parts = [
        (count.sum() - count[SPACES].sum(), n),
        (count[UPPER].sum(), letters),
        (count[SYMBOLS].sum(), n),
        (count[124], n),
        (count[33], n),
        (count[46] + count[44], n),
        (count[DIGITS].sum(), n),
        (len(set(words)), n),
        (sum(map(eq, words, words[1:])), n),
        (n, count[10] + 1),
    ]
    return [float(np.log1p(n)), *np.log([(a + 0.5) / (b + 1.0) for a, b in parts]).tolist()]


def described(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text as an array."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_buffer().to_pybytes()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "x"])

    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return read.mapInArrow(of_batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, x array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of both classes, and the log odds of the good one."""

    means: np.ndarray
    factors: np.ndarray
    log_sizes: np.ndarray
    log_odds: float
    sharpness: float = 0.5

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        far = [(((x - m) @ f.T) ** 2).sum(axis=1) / 2 + s for m, f, s in zip(self.means, self.factors, self.log_sizes)]
        return 1 / (1 + np.exp(-np.clip(self.log_odds + self.sharpness * (far[0] - far[1]), -500, 500)))


def fit(labelled: DataFrame, pooled: float = 0.1, diagonal: float = 0.05) -> Discriminant | float:
    """Fit both classes to ``labelled`` (x, label 0 or 1); the one label there is when the other has no rows, 1 without any.

    Only sums over all rows reach the driver.  ``pooled`` and ``diagonal`` say how far a
    class's covariance is shrunk towards the common one and towards its own diagonal.
    """
    d = len(STATISTICS)
    cells = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)] + [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i, j in cells]
    rows = {r["label"]: r for r in labelled.where("label in (0, 1)").groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
    if len(rows) < 2:
        return float(max(rows, default=1))
    size = np.array([rows[k]["n"] for k in (0, 1)], float)
    means = np.array([[rows[k][f"s{i}"] for i in range(d)] for k in (0, 1)]) / size[:, None]
    spread = np.zeros((2, d, d))
    for k in (0, 1):
        for i, j in cells:
            spread[k, i, j] = spread[k, j, i] = rows[k][f"p{i}_{j}"] / size[k] - means[k, i] * means[k, j]
    common = (spread * size[:, None, None]).sum(axis=0) / size.sum()
    factors, log_sizes = [], []
    for k in (0, 1):
        shrunk = (1 - pooled) * spread[k] + pooled * common
        shrunk = (1 - diagonal) * shrunk + diagonal * np.diag(np.diag(shrunk)) + 1e-6 * np.eye(d)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        log_sizes.append(np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(log_sizes), float(np.log(size[1] / size[0])))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) as ``labels`` (doc_id, quality) marks quality.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).  Rows
    where ``held_out``, an expression of doc_id, holds are scored but never learned from.
    Null texts count as empty, and empty ones are scored like any other.  Labels that are
    null or without a document teach nothing.  With one label alone all scores are that label,
    and 1 without any.
    Repeated rows are scored alike, and other columns are ignored.
    """
    read = materialize(described(docs), "statistics")
    marked = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out)
    model = fit(read.join(marked, "doc_id"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = model.score(x) if isinstance(model, Discriminant) else np.full(len(x), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    scored = read.mapInArrow(of_batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_bad(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score under ``threshold``; all columns stay, rows without an id too."""
    scored = score_quality(docs, labels, F.lit(False), threshold)
    bad = scored.groupBy("doc_id").agg(F.max("predicted").alias("best")).where("best = 0").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
