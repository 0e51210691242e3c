"""Mixing sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 and 1, which lifts small
sources.  The exponent is found by bisection, as the smallest one that keeps a repetition
limit or the one that meets a target entropy.  The weights are then realised in blocks:
every pass over a source goes through its blocks in a new order, and the last pass stops
where the source's budget of tokens is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize

# Exponents tried in one pass over the sources: each pass halves the interval six times.
TRIED = 63
PASSES = 5


def source_sizes(docs: DataFrame) -> DataFrame:
    """Documents and tokens by source, with the source's share of all tokens."""
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("tokens"))
    total = sizes.agg(F.sum("tokens").alias("total"))
    return sizes.crossJoin(F.broadcast(total)).select("source", "n_docs", "tokens", F.coalesce(F.try_divide("tokens", "total"), F.lit(0.0)).alias("share"))


def find_exponent(sizes: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent that meets the target.

    With ``entropy`` (in nats) the weights have that entropy, or the closest that exponents
    from 0 to 1 reach.  With ``max_repeats`` no source is read more often than that while
    the most plentiful one is read once.  With both, the limit is kept first.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * (i + 1) / (TRIED + 1) for i in range(TRIED)]
        share, columns = F.col("share"), []
        for i, x in enumerate(tried):
            columns += [F.sum(F.pow(share, F.lit(x))).alias(f"z{i}"), F.sum(F.pow(share, F.lit(x)) * F.log(share)).alias(f"l{i}")]
        row = sizes.agg(F.min("share").alias("least"), F.max("share").alias("most"), *columns).first()
        if row["least"] is None:
            return 1.0

        def too_flat(i: int, x: float) -> bool:
            flat = max_repeats is not None and (row["most"] / row["least"]) ** (1 - x) > max_repeats
            return flat or (entropy is not None and math.log(row[f"z{i}"]) - x * row[f"l{i}"] / row[f"z{i}"] > entropy)

        first = next((i for i, x in enumerate(tried) if not too_flat(i, x)), TRIED)
        low, high = ([low] + tried)[first], (tried + [high])[first]
    return high


def _shuffled(seed: int, *columns: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def mixture(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, budget: int | None = None, seed: int = 7) -> DataFrame:
    """Which documents of ``docs`` (doc_id, source, text) the mixture holds, and in what order.

    Returns one row per copy: doc_id, source, n_tokens, pass (from 0), block, place (from 0
    to 1 in the mixture; sort by place, then by ``turn``), turn, weight (of the source).

    Tokens are words.  ``budget`` is the number of tokens of the mixture; by default it is
    the smallest one that reads every source at least once, so no document is left out.
    A smaller budget cuts the last pass.  Rows without a source form a source of their own.
    Rows without words, null texts included, go with their block at no cost.  Repeated rows
    are read each; other columns are ignored.  An empty table gives an empty mixture.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    read = materialize(docs.select("doc_id", "source", words.alias("n_tokens")), "sizes")
    sizes = materialize(source_sizes(read), "sources")
    with_words = sizes.where("tokens > 0")
    exponent = find_exponent(with_words, max_repeats, entropy)

    raised = F.when(F.col("tokens") > 0, F.pow("share", F.lit(exponent))).otherwise(0.0)
    ends = with_words.agg(F.sum(raised).alias("all"), F.max(F.col("share") / raised).alias("reach"), F.sum("tokens").alias("tokens")).first()
    # Tokens of the mixture in units of the corpus, so that share * reads = size * weight.
    size = budget / ends["tokens"] if budget and ends["tokens"] else (ends["reach"] or 1.0) * (ends["all"] or 1.0)
    weight = raised / F.lit(ends["all"] or 1.0)
    # Sources without words cost nothing and are read once.
    reads = F.when(F.col("tokens") > 0, F.greatest(F.round(F.lit(size) * weight / F.col("share"), 9), F.lit(0.0))).otherwise(1.0)
    sources = sizes.select("source", "tokens", weight.alias("weight"), reads.alias("reads"), F.ceil(F.sqrt("n_docs")).alias("n_blocks"))
    sources = materialize(sources, "weights")

    block = F.pmod(_shuffled(seed, "doc_id"), F.col("n_blocks")).cast("int")
    dealt = _with_source(read, sources).withColumn("block", F.coalesce(block, F.lit(0)))
    blocks = materialize(dealt.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "blocks")

    passes = _with_source(blocks.withColumnRenamed("tokens", "block_tokens"), sources).where("reads > 0")
    passes = passes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("reads").cast("int") - 1)))
    before = Window.partitionBy("source", "pass").orderBy(_shuffled(seed, "source", "pass", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    passes = passes.withColumn("ahead", F.coalesce(F.sum("block_tokens").over(before), F.lit(0)))
    left = F.floor((F.col("reads") - F.col("pass")) * F.col("tokens") + F.lit(0.5)) - F.col("ahead")
    passes = passes.withColumn("left", left).where("left > 0 or (left = 0 and pass = 0 and block_tokens = 0)")
    place = (F.col("pass") + F.col("ahead") / F.greatest("tokens", F.lit(1))) / F.col("reads")
    passes = materialize(passes.select("source", "block", "pass", place.alias("place"), "weight", F.col("left").alias("budget_left"), (F.col("left") < F.col("block_tokens")).alias("cut")), "passes")

    plain = dealt.select("doc_id", F.col("source").alias("own"), "n_tokens", F.col("block").alias("own_block"))
    copies = plain.join(passes, plain["own"].eqNullSafe(passes["source"]) & (plain["own_block"] == passes["block"]))
    copies = copies.withColumn("turn", _shuffled(seed, "doc_id", "pass"))
    # Only the block in which a budget ends is cut, document by document.
    turn = Window.partitionBy("source", "pass", "block").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ended = copies.where("cut").withColumn("used", F.coalesce(F.sum("n_tokens").over(turn), F.lit(0))).where("used < budget_left").drop("used")
    return copies.where("not cut").union(ended).select("doc_id", "source", "n_tokens", "pass", "block", "place", "turn", "weight")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; a missing source matches itself."""
    named = sources.withColumnRenamed("source", "of_source")
    return rows.join(named, rows["source"].eqNullSafe(named["of_source"])).drop("of_source")


def mix(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, budget: int | None = None, seed: int = 7) -> DataFrame:
    """``docs`` with each row repeated as often as the mixture reads it, in the mixture's order; all columns stay.

    See :func:`mixture`.  Rows that repeat an id are read equally often.
    """
    copies = mixture(docs, max_repeats, entropy, budget, seed)
    copies = copies.select("doc_id", "source", "place", "turn").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source")))
    return joined.orderBy("place", "turn").select("row.*")
