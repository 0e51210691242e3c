"""Tables clustered by key: rows of one key lie in one bucket of files, sorted.

Jobs that match new rows with a large stored history by the same key again and again, such
as as-of joins on a contract, then shuffle only the new rows.  Spark knows the buckets of a
table through its catalog, so a table is registered there under a name made from its folder;
the files stay where they were written, and another session registers them anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ClusteredTable:
    """A Parquet folder whose rows are dealt to ``buckets`` by the columns ``by`` and sorted by ``order`` within a key."""

    path: str
    by: tuple[str, ...]
    order: tuple[str, ...]
    buckets: int

    @property
    def name(self) -> str:
        return f"clustered_{hashlib.sha256(self.path.encode()).hexdigest()[:20]}"

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df``, one file per bucket, and return the stored rows; the folder must be new."""
        writer = df.repartition(self.buckets, *self.by).write.bucketBy(self.buckets, *self.by).sortBy(*self.by, *self.order)
        writer.format("parquet").mode("errorifexists").option("path", self.path).saveAsTable(self.name)
        return df.sparkSession.table(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows; joins and windows on ``by`` need no shuffle of them."""
        if not spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(self.path).schema.fields)
            location = self.path.replace("'", "\\'")
            by, order = (", ".join(f"`{c}`" for c in names) for names in (self.by, [*self.by, *self.order]))
            spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({order}) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return spark.table(self.name)

    def gather(self, df: DataFrame) -> DataFrame:
        """``df`` dealt like the stored rows, which it can then be matched with where they lie."""
        return df.repartition(self.buckets, *self.by)


def by_contract(path: str, order: Sequence[str] = ("date",), buckets: int = 200) -> ClusteredTable:
    """A table of daily rows per contract; choose ``buckets`` so that one fits a task's memory."""
    return ClusteredTable(path, ("market", "tier"), tuple(order), buckets)
