"""Language identification from word frequencies, with shorter and shorter pieces of words to fall back on.

A word that the training texts have counts with its log frequency in each language.  An
unseen one is judged by its pieces of five letters, or, when none of those is known either, of
four, and so on down to single letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize

UNKNOWN = "und"
PIECES = (5, 4, 3, 2, 1)
# Letters of a text split into words at a time, and words counted before they are passed on.
STRETCH = 1 << 22
HELD = 500_000
# Count that a word or piece has in a language whose texts lack it.
UNSEEN = 0.5


def letters_only(text: Column) -> Column:
    """``text`` in lower case, with one space for everything between two words."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "))


def add_words(counts: Counter, text: str) -> Counter:
    """``counts`` with the words of ``text`` added; a long text is split a stretch at a time."""
    a = 0
    while a < len(text):
        b = text.find(" ", a + STRETCH)
        b = len(text) if b < 0 else b
        counts.update(text[a:b].split())
        a = b + 1
    return counts


def word_table(texts: DataFrame) -> DataFrame:
    """lang, word, n: how often each word occurs in all texts of each language (lang, words)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(*batch.columns):
                add_words(found.setdefault(lang.as_py(), Counter()), text.as_py())
                if sum(map(len, found.values())) > HELD:
                    yield from counted()
        yield from counted()

    return texts.select("lang", "words").mapInArrow(of_batches, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log frequencies of words and pieces, a row for each and a column for each language."""

    languages: list[str]
    tokens: dict[int, list[str]]
    weights: dict[int, np.ndarray]
    known: dict[int, dict[str, int]] = field(default_factory=dict)
    guessed: dict[str, np.ndarray] = field(default_factory=dict)

    def open(self) -> None:
        """Index the tokens; left to the tasks, so that less has to be sent to them."""
        self.known = {size: {token: i for i, token in enumerate(tokens)} for size, tokens in self.tokens.items()}

    def guess(self, word: str) -> np.ndarray:
        """Log frequency of an unseen word by the mean of its longest known pieces."""
        if word not in self.guessed:
            if len(self.guessed) >= HELD:
                self.guessed.clear()
            padded, found = f" {word} ", []
            for size in PIECES:
                known = self.known[size]
                found = [known[piece] for i in range(len(padded) - size + 1) if (piece := padded[i : i + size]) in known]
                if found:
                    break
            self.guessed[word] = self.weights[size][found].mean(axis=0) if found else np.zeros(len(self.languages))
        return self.guessed[word]

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language of ``text`` and its probability."""
        if not text or not self.languages:
            return UNKNOWN, 0.0
        words, total, rows, times = self.known[0], np.zeros(len(self.languages)), [], []
        for word, n in add_words(Counter(), text).items():
            row = words.get(word)
            if row is None:
                total += n * self.guess(word)
            else:
                rows.append(row)
                times.append(n)
        total += np.array(times, float) @ self.weights[0][rows]
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def fit(texts: DataFrame, vocabulary: int = 100_000) -> LanguageModel:
    """Learn from all ``texts`` (lang, words); ``vocabulary`` bounds the words, and the pieces of each length, that the model keeps.

    The most frequent ones are kept, whose number of entries times the number of languages is
    all that reaches the driver and the tasks.
    """
    words = materialize(word_table(texts), "words")
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    tokens: dict[int, list[str]] = {}
    weights: dict[int, np.ndarray] = {}
    if not languages:
        return LanguageModel(languages, tokens, weights)
    for size in (0, *PIECES):
        starts = F.sequence(F.lit(1), F.length(padded) - size + 1)
        pieces = F.when(F.length(padded) >= size, F.transform(starts, lambda i: F.substr(padded, i, F.lit(size))))
        counted = words.withColumn("token", F.explode(pieces)) if size else words.withColumnRenamed("word", "token")
        columns = [F.sum(F.when(F.col("lang") == lang, F.col("n"))).alias(f"n{i}") for i, lang in enumerate(languages)]
        kept = counted.groupBy("token").agg(F.sum("n").alias("n"), *columns).orderBy(F.desc("n"), "token").limit(vocabulary).toArrow()
        tokens[size] = kept["token"].to_pylist()
        counts = np.array([kept[f"n{i}"].fill_null(0).to_numpy() for i in range(len(languages))], float).reshape(len(languages), -1).T
        all_counts = counts.sum(axis=0) if size else np.array([totals[lang] for lang in languages], float)
        weights[size] = np.log((counts + UNSEEN) / (all_counts + UNSEEN * len(counts) + 1)).astype(np.float32)
    return LanguageModel(languages, tokens, weights)


def predict_language(docs: DataFrame, held_out: Column, vocabulary: int = 100_000) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text, lang), learned from the rows that have a ``lang``.

    Returns doc_id, held_out, lang_pred and score (0 to 1).  Rows where ``held_out``, an
    expression of doc_id, holds are predicted but never learned from.  A text that is null or
    has no letter is 'und' with score 0, as all are if no row teaches anything.  Of equally
    likely languages the first by name is taken.  Repeated rows are predicted alike and learned
    from each time; other columns are ignored.
    """
    out = F.coalesce(held_out, F.lit(False))
    read = materialize(docs.select("doc_id", out.alias("held_out"), "lang", letters_only(F.col("text")).alias("words")), "letters")
    model = fit(read.where("not held_out and lang is not null"), vocabulary)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(2)]
            predicted = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *predicted], ["doc_id", "held_out", "lang_pred", "score"])

    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.select("doc_id", "held_out", "words").mapInArrow(of_batches, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")
