"""The operators applied to the tables of a data folder, one function per published result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm import exact_dedup, language, line_dedup, mixing, near_dedup, nearest, packing, page_text, personal_data, quality, repeated_text, whitening


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """A quarter of all documents, chosen by a checksum of their id, to test models on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each with the corpus's mix of sources."""
    return packing.pack(table(spark, data_dir, "documents"), word_tokenizer(), end_token=2, length=4096, with_ids=False)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near copies: 85 % of their three-word shingles in common."""
    return near_dedup.near_copies(table(spark, data_dir, "documents"), n_words=3, similarity=0.85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed by temperature: no source left out, none read more than twice as often as another."""
    return mixing.mixture(table(spark, data_dir, "documents"), max_repeats=2.0)


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its lines that have 80 % of their words in common with an earlier line."""
    return line_dedup.line_report(table(spark, data_dir, "documents"), similarity=0.8)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings to each one whose id is divisible by 100."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), held_out(), threshold=0.7)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    return repeated_text.remove_repeats(table(spark, data_dir, "documents")).drop("kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(table(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.copy_groups(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is given."""
    return language.predict_language(table(spark, data_dir, "documents"), held_out())


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 8 leading principal components of all, one row per component.

    Entries are taken in steps of 1/1024, far from zero, so that the deviations are exact.
    """
    vectors = table(spark, data_dir, "embeddings").where(whitening.is_finite(F.col("embedding")))
    found = whitening.whiten(vectors.select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100000).alias("x")), k=8)
    rows = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("_i", "_at"))
    return rows.select("vec_id", (F.col("_i") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                       F.col("_at.whitened").alias("whitened"), F.col("_at.explained").alias("explained"), "identity_error")
