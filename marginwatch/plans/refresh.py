"""The batch refresh: notice load, price merge, margin and VaR, model margin, export.

Each rebuilt table is written as a new version and read back from storage before the
next step uses it, which cuts the lineage at the same points where the tables are
published.  The three versions become current together, only after all are written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.functions import file_name_date, years_before
from marginwatch.plans.landing import DEFAULT_AS_OF, notice_files
from marginwatch.plans.margins import build_margin_var, margin_var_with_model
from marginwatch.plans.notices import dedup_from_digest, merge_digests, normalise_notices, notice_counts, notice_digest
from marginwatch.plans.prices import align_price_series, changed_closes, delivered_closes, merge_closes, scan_price_history, update_prices, with_volatility
from marginwatch.sources.notice_files import list_landed_files, read_notice_files
from marginwatch.sources.schemas import CLOSES, MARGIN_SCANNING, MARGIN_VAR, PRICES
from marginwatch.sources.store import TableStore, materialize
from marginwatch.sources.tables import RawTables, bounded_broadcast

# Columns whose change makes a stored contract day a revised one.
COMPARED = ("initial_margin", "gsci_close", "flat_close", "var_60")

log = logging.getLogger(__name__)

# Extra years of prices read before a shortened history, so long windows are warm.
WARM_UP_YEARS = 2


def build_margin_scanning(lines: DataFrame, markets: DataFrame, years: int | None = None,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Kept lines of the dated notice files.

    A line counts when its file name is a dated notice file name and, with ``years``,
    when that name date is within the last ``years`` years (only the name date
    counts).  The test is a predicate on the line's ``source_file`` evaluated in the
    scan stage, not a join with the landing listing, so no shuffle or broadcast of
    the listing is needed however many files have landed.  Reading the files
    themselves (``sources.notice_files``) narrows the listing with a name glob.
    """
    name_date = file_name_date("source_file")
    keep = name_date.isNotNull()
    if years is not None:
        keep = name_date >= years_before(F.to_date(F.lit(as_of)), years)
    return normalise_notices(lines.where(keep), markets)


def _year_of_file(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year(file_name_date("source_file")))


def export_counts(store: TableStore) -> DataFrame:
    """Rows per (table_name, year) of the current margin_scanning, prices and margin_var."""
    parts = []
    for name in ("margin_scanning", "prices", "margin_var"):
        df = store.spark.read.parquet(store.current_path(name))
        parts.append(df.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "year", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_tables(store: TableStore, scanning: DataFrame, prices: DataFrame, margin_var: DataFrame) -> DataFrame:
    """Write the three tables as Parquet partitioned by year and make them current together.

    ``margin_var`` is written in date, market, contract order.  Returns rows written
    per (table_name, year), read back from the new versions.
    """
    staged = [
        store.stage(_year_of_file(scanning.select(MARGIN_SCANNING.fieldNames())), "margin_scanning", ["year"], gather=False),
        store.stage(prices.select(PRICES.fieldNames()).withColumn("year", F.year("date")), "prices", ["year"], gather=False),
        store.stage(margin_var.select(MARGIN_VAR.fieldNames()).withColumn("year", F.year("date")), "margin_var", ["year"],
                    sort_by=["date", "market", "contract"]),
    ]
    store.commit(staged)
    return export_counts(store)


def load_tables(store: TableStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The current margin_scanning, prices and margin_var, cast to their declared types.

    Fails with ``FileNotFoundError`` when any of the three has never been published,
    before anything is read.  Readers of the stored tables (the report, the summary)
    start here, so they see one consistent set of versions.
    """
    paths = [store.current_path(name) for name in ("margin_scanning", "prices", "margin_var")]
    return tuple(
        _typed_read(store.spark.read.parquet(path), schema)
        for path, schema in zip(paths, (MARGIN_SCANNING, PRICES, MARGIN_VAR))
    )


def _typed_read(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_summary(store: TableStore) -> DataFrame:
    """Rows per stored table and per market, with first and last dates.

    Reads the three current tables with their declared schemas; a missing table is an
    error.  One ``rollup`` per table adds the total row, with market NULL.
    """
    scanning, prices, margin_var = load_tables(store)
    tables = {
        "margin_scanning": scanning.withColumn("date", F.lit(None).cast("date")),
        "prices": prices,
        "margin_var": margin_var,
    }
    out = None
    for name, df in tables.items():
        s = df.rollup("market").agg(
            F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
        ).select(F.lit(name).alias("table_name"), "market", "row_count", "first_date", "last_date")
        out = s if out is None else out.unionByName(s)
    return out


def publish_margin_scanning(store: TableStore, scanning: DataFrame) -> DataFrame:
    """Publish the kept lines as margin_scanning, by year, and report them per market and tier."""
    staged = _stage_margin_scanning(store, scanning)
    store.commit([staged])
    return _stage_read(store, staged, MARGIN_SCANNING)


def _stage_margin_scanning(store: TableStore, scanning: DataFrame) -> tuple[str, str, str, int]:
    staged = store.stage(_year_of_file(scanning), "margin_scanning", ["year"], require_rows=True, gather=False)
    log.info("margin_scanning: %d kept lines", staged[3])
    for r in notice_counts(_stage_read(store, staged, MARGIN_SCANNING)).collect():
        log.info("  %s tier %s: %d lines", r["market"], r["tier"], r["n"])
    return staged


def publish_prices(store: TableStore, history: DataFrame, full: bool = False) -> DataFrame:
    """Upsert the delivered closes of ``history`` into the stored ones and publish prices over all of them."""
    staged = _stage_prices(store, history, full)
    store.commit(staged)
    return _stage_read(store, staged[-1], PRICES)


def _stage_prices(store: TableStore, history: DataFrame, full: bool) -> list[tuple[str, str, str, int]]:
    """New versions of closes and prices; with ``full`` the stored ones are ignored.

    Otherwise volatility is computed anew only from the first day on which a delivery changed
    a market's closes.
    """
    stored = None if full or not store.exists("closes") else store.read("closes", CLOSES)
    closes = store.stage(merge_closes(stored, delivered_closes(history)), "closes")
    merged = _stage_read(store, closes, CLOSES)
    if stored is not None and store.exists("prices"):
        before = store.read("prices", PRICES)
        series = update_prices(before, merged, changed_closes(before, merged))
    else:
        series = with_volatility(align_price_series(merged))
    return [closes, store.stage(series.withColumn("year", F.year("date")), "prices", ["year"], gather=False)]


def _stage_read(store: TableStore, staged: tuple[str, str, str, int], schema) -> DataFrame:
    return _typed_read(store.spark.read.parquet(staged[2]), schema)


def refresh_tables(store: TableStore, raw: RawTables, full: bool = False, years: int | None = None,
                   skip_prices: bool = False, strict: bool = True, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole batch refresh and return the new margin_var table.

    * notices: kept lines of the dated files (the last ``years`` years when given);
      no kept line fails the run.
    * prices: deliveries are upserted into the stored closes; with ``full`` these are
      ignored and the whole history is built again from every delivery,
      with ``years`` reading only ``years + 2`` years of quotes; volatility is
      computed over the merged history.  ``skip_prices`` reuses the stored prices.
    * margin_var with the blended model margin; no row fails the run.  With
      ``strict`` a kept line with a rate and an unparseable date fails the run.

    Nothing becomes visible until all three tables are written.
    """
    staged = []
    files = notice_files(raw.landed_files).count()
    log.info("notice files found: %d", files)
    scanning_v = _stage_margin_scanning(store, build_margin_scanning(raw.notice_lines, raw.markets, years, as_of))
    scanning = _stage_read(store, scanning_v, MARGIN_SCANNING)

    if skip_prices:
        prices = store.read("prices", PRICES)
    else:
        history = scan_price_history(raw.vendor_quotes, raw.markets)
        if years is not None:
            history = history.where(F.col("date") >= years_before(F.to_date(F.lit(as_of)), years + WARM_UP_YEARS))
        staged += _stage_prices(store, history, full)
        prices = _stage_read(store, staged[-1], PRICES)
    staged.append(scanning_v)

    # Stored, as three branches of the plan read it and each would go through all lines.
    dedup = dedup_from_digest(materialize(notice_digest(scanning), "notice_digest"), strict=strict)
    margin_var = margin_var_with_model(prices, dedup, raw.markets)
    mv_v = store.stage(margin_var.select(MARGIN_VAR.fieldNames()).withColumn("year", F.year("date")), "margin_var", ["year"],
                       sort_by=["date", "market", "contract"], require_rows=True)
    staged.append(mv_v)
    store.commit(staged)
    log.info("refresh published: %s", ", ".join(f"{n}={r} rows" for n, _, _, r in staged))
    return store.read("margin_var", MARGIN_VAR)


def landed_tables(spark: SparkSession, folder: str, quotes: DataFrame, markets: DataFrame, years: int | None = None,
                  as_of: str = DEFAULT_AS_OF) -> RawTables:
    """The inputs of a refresh whose notices come from the files of ``folder``.

    Only files with a date in their name are opened, with ``years`` those of the last ``years`` years.
    """
    since = F.lit("0001-01-01").cast("date") if years is None else years_before(F.to_date(F.lit(as_of)), years)
    return RawTables(read_notice_files(spark, folder, since), quotes, bounded_broadcast(markets), list_landed_files(spark, folder))


def refresh_changes(store: TableStore, raw: RawTables, since: str) -> DataFrame:
    """Contract days of margin_var that were added, removed or revised by what arrived after ``since``.

    ``store`` first gets margin_var as it was at ``since`` (UTC), then the later deliveries are
    upserted into the same closes and margin_var is published again over all notice files.
    Late files and refetched old prices count by their arrival, not by their date; files
    missing from the landing listing count as there from the start.  VaR has to differ by
    more than 1, since it is rounded.  The notice lines are read once, for both tables.
    """
    moment = F.lit(f"{since}+00:00").cast("timestamp")
    there = F.coalesce(F.col("fetched_at") <= moment, F.lit(False))
    landed = raw.landed_files.groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))
    late = landed.select("source_file", (~F.coalesce(F.col("landed_at") <= moment, F.lit(False))).alias("late"))
    lines = build_margin_scanning(raw.notice_lines, raw.markets).join(late, "source_file", "left").withColumn("late", F.coalesce("late", F.lit(False)))
    digests = materialize(notice_digest(lines, by=["late"]), "notice_digests")
    old = _merge_margin_var(store, raw.vendor_quotes.where(there), digests.where("not late"), raw.markets)
    new = _merge_margin_var(store, raw.vendor_quotes.where(~there), merge_digests(digests), raw.markets)
    return changed_days(old, new)


def _merge_margin_var(store: TableStore, quotes: DataFrame, digest: DataFrame, markets: DataFrame) -> DataFrame:
    stored = store.read("closes", CLOSES) if store.exists("closes") else None
    store.publish(merge_closes(stored, delivered_closes(scan_price_history(quotes, markets))), "closes")
    prices = with_volatility(align_price_series(store.read("closes", CLOSES)))
    dedup = dedup_from_digest(digest)
    path = store.publish(build_margin_var(prices, dedup, markets), "margin_var", sort_by=["date", "market", "contract"])
    return store.spark.read.parquet(path)


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows by market, tier and date that only one of two margin_var tables has, or that differ."""
    keys = ["market", "tier", "date"]
    before = old.select(*keys, F.lit(True).alias("_old"), *[F.col(c).alias(f"old_{c}") for c in COMPARED])
    after = new.select(*keys, F.lit(True).alias("_new"), *[F.col(c).alias(f"new_{c}") for c in COMPARED])
    both = before.join(after, keys, "full")
    same = F.lit(True)
    for c in COMPARED[:-1]:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    same = same & F.coalesce(F.abs(F.col("old_var_60") - F.col("new_var_60")) <= 1, F.col("old_var_60").isNull() & F.col("new_var_60").isNull())
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "revised")
    values = [f"{side}_{c}" for c in COMPARED for side in ("old", "new")]
    return both.withColumn("change", change).where("change is not null").select(*keys, "change", *values)
