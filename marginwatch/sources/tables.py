"""Loading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.sources.schemas import RAW_SCHEMAS


# Largest table broadcast to every task; beyond it, joins are left to the planner,
# which still switches to a broadcast at run time when the measured side is small.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it has at most ``max_rows`` rows.

    Meant for dimension tables read straight from storage, whose count is cheap.
    The hint follows the table through projections and filters into the joins.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when one is known."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass
class RawTables:
    """The four raw inputs: notice lines, vendor quotes, the market dimension and the
    listing of the notice landing folder."""

    notice_lines: DataFrame
    vendor_quotes: DataFrame
    markets: DataFrame
    landed_files: DataFrame
    derived: dict = field(default_factory=dict, repr=False)

    def memo(self, key: str, build):
        """Derived table ``key``, built once per loaded set of inputs."""
        if key not in self.derived:
            self.derived[key] = build()
        return self.derived[key]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Read the four tables; the market dimension and the landing listing are
        marked for broadcast when their row counts are within the broadcast bound."""
        lines, quotes, markets, landed = (read_table(spark, data_dir, n) for n in ("notice_lines", "vendor_quotes", "markets", "landed_files"))
        return cls(lines, quotes, bounded_broadcast(markets), bounded_broadcast(landed))
