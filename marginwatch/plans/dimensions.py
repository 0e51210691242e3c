"""The market dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def target_markets(markets: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """The markets the jobs cover, optionally narrowed to ``only``."""
    m = markets.where(F.col("market").isNotNull())
    if only is not None:
        m = m.where(F.col("market").isin(list(only)))
    return m


def symbol_roles(markets: DataFrame) -> DataFrame:
    """One row per (symbol, market, role): each market's index and flat symbols."""
    roles = F.array(
        F.struct(F.col("index_symbol").alias("symbol"), F.lit("index").alias("role")),
        F.struct(F.col("flat_symbol").alias("symbol"), F.lit("flat").alias("role")),
    )
    return (
        markets.select("market", F.explode(roles).alias("r"))
        .select(F.col("r.symbol").alias("symbol"), "market", F.col("r.role").alias("role"))
        .where(F.col("symbol").isNotNull())
    )
