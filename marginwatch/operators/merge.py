"""Latest-wins merge of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], version: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys`` holding ``cols`` of the row with the greatest ``version``.

    ``version`` columns are compared in order (for instance fetch time, then delivery
    id).  The merge is a single aggregation, so it is idempotent and independent of
    the order in which versions arrive: merging the result with any subset of the same
    rows again changes nothing.
    """
    ver = F.struct(*[F.col(c) for c in version])
    row = F.struct(*[F.col(c) for c in [*cols, *version]])
    return df.groupBy(*keys).agg(F.max_by(row, ver).alias("_p")).select(*keys, "_p.*")
