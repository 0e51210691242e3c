"""Tables clustered by contract: as-of joins leave their rows where they lie."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marginwatch import jobs
from marginwatch.operators import asof_join
from marginwatch.sources.clustered import by_contract
from marginwatch.sources.store import work_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_join_shuffles_only_the_new_rows(spark):
    rows = spark.range(3000).select(
        F.concat(F.lit("M"), F.col("id") % 20).alias("market"), (F.col("id") % 3).cast("int").alias("tier"),
        F.expr("date'2024-01-01' + cast(id / 60 * 2 as int)").alias("date"), F.col("id").alias("value"))
    rows = rows.union(spark.createDataFrame([(None, 1, None, -1)], rows.schema))
    events = rows.where("value % 7 = 0").select("market", "tier", (F.col("date") + 1).alias("on"))
    table = by_contract(f"{work_root(spark)}/clustered_test", buckets=4)
    written = table.write(rows)
    assert sorted(map(str, written.collect())) == sorted(map(str, rows.collect()))

    want = sorted(asof_join(events, rows, ["market", "tier"], "on", "date", ["value"]).collect())
    # The second time the files are registered anew, as another session would.
    for again in (False, True):
        if again:
            spark.sql(f"DROP TABLE {table.name}")
        joined = asof_join(table.gather(events), table.read(spark), ["market", "tier"], "on", "date", ["value"])
        plan = _plan(joined)
        assert len(re.findall(r"Exchange", plan)) == 1 and "Bucketed: true" in plan
        assert sorted(joined.collect()) == want


def test_event_var_equals_the_unclustered_join(spark, sf001):
    want = jobs.asof_event_var(spark, sf001)
    got = jobs.event_var_from_clustered(spark, sf001)
    assert got.columns == want.columns
    assert sorted(got.collect()) == sorted(want.collect())
