"""Exact deduplication of documents by content-defined chunk recipes.

A text is cut where its content says so (after a sentence end), not at fixed offsets.
Each chunk becomes a 64-bit identifier, verified against a 256-bit digest: where one
identifier turns out to stand for several contents, the digests take its place.  The
ordered list of identifiers is the document's recipe, and equal recipes are equal texts.
Only identifiers and digests are shuffled; the texts are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize

# A run of white space other than one single blank.
WHITE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Up to the first sentence end after 1,024 characters, 16,386 at most.
CHUNK = r"(?s).{1024,16384}?[.!?;:]\x20|.{1,16384}"


def normalised(text: Column) -> Column:
    """``text`` with every run of white space replaced by one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: row_id, doc_id, text_sha256 and its ordered chunks (key, digest)."""
    plain = docs.select("doc_id", normalised(F.col("text")).alias("plain"))
    chunks = F.transform(
        F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)),
        lambda c: F.struct(F.xxhash64(c).alias("key"), F.sha2(c, 256).alias("digest")),
    )
    return plain.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.sha2("plain", 256).alias("text_sha256"), chunks.alias("chunks"))


def chunk_store(recipes: DataFrame) -> DataFrame:
    """The distinct chunk identifiers: key, copies, and whether the key stands for one content only."""
    chunks = recipes.select(F.explode("chunks").alias("c")).select("c.key", "c.digest")
    found = chunks.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return found.select("key", "copies", (F.col("low") == F.col("high")).alias("verified"))


def verified_recipes(recipes: DataFrame) -> DataFrame:
    """``recipes`` with column ``recipe``: the ordered identifiers that stand for the text.

    Documents that hold an identifier shared by different contents list digests instead,
    so a recipe is never equal to that of another text.
    """
    shared = chunk_store(recipes).where(~F.col("verified")).select("key")
    uses = recipes.select("row_id", F.explode("chunks.key").alias("key"))
    unsure = uses.join(shared, "key", "left_semi").select("row_id").distinct().withColumn("unsure", F.lit(True))
    listed = F.when(F.col("unsure"), F.col("chunks.digest")).otherwise(F.transform("chunks.key", lambda k: k.cast("string")))
    return recipes.join(unsure, "row_id", "left").select("row_id", "doc_id", "text_sha256", F.array_join(listed, ",").alias("recipe"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the copy of its text that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text).
    Texts are equal when they are identical after white space is normalised.  The row
    with the smallest doc_id stays; rows without an id come last, and among rows that
    repeat an id exactly one stays.  Null and empty texts are copies of each other; an
    empty table gives an empty result.  Other columns of ``docs`` are ignored.
    """
    rows = verified_recipes(materialize(chunk_recipes(docs), "recipes"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
    groups = rows.groupBy("recipe").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier row has; all columns stay.

    Rows are judged as in :func:`copy_groups`.
    """
    kept = materialize(copy_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256"), "kept")
    same_id = docs["doc_id"].eqNullSafe(kept["kept_id"])
    groups = kept.groupBy("kept_id").count().where("count > 1 or kept_id is null")
    if groups.isEmpty() and docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.join(kept, same_id, "left_semi")
    # Some ids repeat: tell their rows apart by the text as well, and keep one of each.
    digest = "_text_sha256"
    marked = docs.withColumn(digest, F.sha2(normalised(F.col("text")), 256))
    matched = marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[digest] == kept["text_sha256"]), "left_semi")
    return matched.dropDuplicates(["doc_id", digest]).drop(digest)
