"""Versioned Parquet tables: a rebuilt table becomes visible only when fully written.

Each publication writes a new folder ``<root>/<name>/v=<version>`` and then appends one
row to the small version log ``<root>/_versions``.  Readers resolve a table through the
log, so they see either the previous complete version or the new complete one, never a
half-written folder, and a job never overwrites the files it is reading.  One writer
per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    This is ``spark.checkpoint.dir``.  A local session without one uses its warehouse
    folder; on a cluster that folder may lie on the driver alone, so there the setting
    is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir")
    return f"{d.rstrip('/')}/marginwatch"


def materialize(df: DataFrame, name: str = "table", compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared work root and read it back.

    Used for derived tables that several branches of a plan read, so they are neither
    recomputed per branch nor rebuilt from the raw inputs after a lost executor.  A
    written table is computed exactly once (a reliable RDD checkpoint runs its plan a
    second time to write the files), and readers of it get column pruning and filter
    pushdown.  Each call writes a new folder, so nothing is overwritten.  Without
    ``compression`` the files use the session's codec.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/materialized/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)


# A written version that is not current yet: its table's name, the version, its folder and its rows.
StagedTable = tuple[str, str, str, int]


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None,
              require_rows: bool = False, gather: bool = True) -> StagedTable:
        """Write ``df`` as a new, not yet visible version of ``name``.

        Returns (name, version, path, rows).  The row count is observed during the
        write, so it costs no extra pass.  With ``require_rows`` an empty result
        raises before anything becomes visible.  Without ``gather`` the rows of a partition are
        written where they lie: nothing is shuffled, but each task has a file for each of its partitions.
        """
        version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/v={version}"
        obs = Observation(f"rows_{name}_{version}")
        # Rows of one partition are gathered first, or every task would write a file for each;
        # a large partition is still spread over several tasks.
        gathered = df.hint("rebalance", *partition_by) if partition_by and gather else df
        # Counted after the sort, whose sampling pass reads its input once more.
        out = df.orderBy(*sort_by) if sort_by else gathered
        writer = out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression="zstd")
        rows = int(obs.get.get("rows", 0))
        if require_rows and rows == 0:
            raise ValueError(f"the rebuild of {name!r} produced no rows; the current version is kept")
        return name, version, path, rows

    def commit(self, staged: list[StagedTable]) -> None:
        """Make staged versions current together: one append to the version log."""
        entries = [(n, v, p) for n, v, p, _ in staged]
        log = self.spark.createDataFrame(entries, "table_name string, version string, path string")
        log.coalesce(1).write.mode("append").parquet(self._log)

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None,
                require_rows: bool = False) -> str:
        """Write ``df`` as a new version of table ``name`` and make it current."""
        staged = self.stage(df, name, partition_by, sort_by, require_rows)
        self.commit([staged])
        return staged[2]

    def current_path(self, name: str) -> str:
        """Folder of the current version of ``name``; an error when never published."""
        try:
            log = self.spark.read.parquet(self._log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}") from error
        rows = log.where(F.col("table_name") == name).agg(F.max_by("path", "version").alias("p")).collect()
        if not rows or rows[0]["p"] is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}")
        return rows[0]["p"]

    def exists(self, name: str) -> bool:
        try:
            self.current_path(name)
            return True
        except FileNotFoundError:
            return False

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version of ``name``; with ``schema``, cast to its columns."""
        df = self.spark.read.parquet(self.current_path(name))
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return df
