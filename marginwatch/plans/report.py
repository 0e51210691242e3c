"""The margin report: lookback slices, gaps, headline figures and change events.

The lookback is anchored on the latest date of the whole stored table, not on each
contract, so a contract that stopped trading long ago drops out.  The anchor is a
scalar subquery: Spark computes it first and filters the table with the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions import parse_notice_date, parse_rate, years_before
from marginwatch.operators import asof_nearest, last_by, top_k
from marginwatch.plans.notices import direction

DEFAULT_LOOKBACK_YEARS = 10
DEFAULT_RECENT_EVENTS = 20


def latest_date(margin_var: DataFrame) -> DataFrame:
    """The greatest date of the stored table and its row count, as one row."""
    return margin_var.agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).alias("row_count"))


def lookback_cutoff(margin_var: DataFrame, years: int = DEFAULT_LOOKBACK_YEARS) -> Column:
    """``years`` years before the table's latest date (29 February clamped), as a scalar."""
    if not 1 <= years <= 10:
        raise ValueError("the lookback is 1 to 10 years")
    return margin_var.agg(years_before(F.max("date"), years).alias("cutoff")).scalar()


def contract_lookback(margin_var: DataFrame, years: int = DEFAULT_LOOKBACK_YEARS) -> DataFrame:
    """Rows on or after the global lookback cutoff, with the cutoff."""
    cutoff = lookback_cutoff(margin_var, years)
    return margin_var.where(F.col("date") >= cutoff).withColumn("cutoff", cutoff)


def gap(initial_margin: Column, model_margin: Column) -> Column:
    """Exchange margin minus model margin; positive when the exchange charges more."""
    return initial_margin - model_margin


def split_gap(gap_col: Column) -> tuple[Column, Column]:
    """The parts of a gap above and below zero; both NULL when the gap is NULL."""
    zero = F.lit(0)
    above = F.when(gap_col.isNotNull(), F.greatest(gap_col, zero))
    below = F.when(gap_col.isNotNull(), F.least(gap_col, zero))
    return above, below


def gap_side(gap_col: Column) -> Column:
    """'above' when the gap is zero or more, otherwise 'below' (also when missing)."""
    return F.when(gap_col >= 0, F.lit("above")).otherwise(F.lit("below"))


def margin_gap(margin_var: DataFrame) -> DataFrame:
    """Gap between exchange margin and stored model margin on every contract day."""
    return margin_var.select("market", "tier", "date", gap(F.col("initial_margin"), F.col("model_margin")).alias("gap"))


def with_split_gap(rows: DataFrame) -> DataFrame:
    above, below = split_gap(F.col("gap"))
    return rows.withColumns({"gap_above": above, "gap_below": below})


def latest_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Each contract's row with the greatest date, values kept even when NULL."""
    return last_by(rows, ["market", "tier"], ["date"], cols)


def latest_kpis(margin_var: DataFrame) -> DataFrame:
    """Headline figures from each contract's newest stored row."""
    last = latest_rows(margin_var, ["date", "initial_margin", "model_margin", "flat_close"])
    g = gap(F.col("initial_margin"), F.col("model_margin"))
    return last.select("market", "tier", "date", "initial_margin", "model_margin", g.alias("gap"), gap_side(g).alias("gap_side"), "flat_close")


def parsed_events(first_published: DataFrame) -> DataFrame:
    """First-published notices whose effective date parses, with typed rates and direction."""
    new = parse_rate("new_applied_margin_rate")
    prev = parse_rate("previous_applied_margin_rate")
    return first_published.select(
        "*",
        parse_notice_date("effective_date").alias("eff_date"),
        new.alias("new_margin"),
        prev.alias("previous_margin"),
        direction(new, prev).alias("direction"),
    ).where(F.col("eff_date").isNotNull())


def nearest_price_at_event(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Each event with the flat close of its contract's row nearest in date.

    Before or after, no distance limit, the later date on a tie; the close may be
    NULL.  Events of contracts without rows are dropped.
    """
    prices = rows.select("market", "tier", "date", F.col("flat_close").alias("flat_at_event"))
    return asof_nearest(events, prices, ["market", "tier"], "eff_date", "date", ["flat_at_event"], match_col="matched_date")


def ordered_history(margin_var: DataFrame) -> DataFrame:
    """Positions of the stored rows in published order (date, market, contract).

    A global row number would move every row to one task.  Instead rows are numbered
    within each date, and each date's offset is the running count of earlier dates,
    computed on the small per-date count table.
    """
    rows = margin_var.select("market", "tier", "date", "contract")
    per_date = rows.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_date.select(
        "date", F.coalesce(F.sum("_n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    within = F.row_number().over(Window.partitionBy("date").orderBy("market", "contract"))
    contract_seq = F.row_number().over(Window.partitionBy("contract").orderBy("date"))
    numbered = rows.select("*", within.alias("_w"), contract_seq.alias("contract_seq")).join(offsets, "date")
    return numbered.select(
        (F.col("_off") + F.col("_w")).cast("long").alias("seq"),
        "market", "tier", "date", "contract", F.col("contract_seq").cast("long").alias("contract_seq"),
    )


def margin_report_history(margin_var: DataFrame, refit: DataFrame, years: int = DEFAULT_LOOKBACK_YEARS) -> DataFrame:
    """Lookback history of exchange margin against the refitted model margin, with gaps."""
    rows = contract_lookback(margin_var, years).select("market", "tier", "date", "initial_margin", "flat_close")
    scored = rows.join(refit.select("market", "tier", "date", "model_margin"), ["market", "tier", "date"], "left")
    g = gap(F.col("initial_margin"), F.col("model_margin"))
    return with_split_gap(scored.withColumn("gap", g)).select(
        "market", "tier", "date", "initial_margin", "flat_close", "model_margin", "gap", "gap_above", "gap_below"
    )


def margin_report_kpis(history: DataFrame) -> DataFrame:
    """Headline figures per contract from its newest report row."""
    last = latest_rows(history, ["date", "initial_margin", "model_margin", "gap", "flat_close"])
    return last.select("market", "tier", "date", "initial_margin", "model_margin", "gap", gap_side(F.col("gap")).alias("gap_side"), "flat_close")


def margin_report_events(first_published: DataFrame, history: DataFrame, cutoff: Column) -> DataFrame:
    """Change events on or after the cutoff, classified and priced at the nearest report date.

    Keeps the published rate texts and percentage change for listing.
    """
    events = parsed_events(first_published).where(F.col("eff_date") >= cutoff)
    return nearest_price_at_event(events, history).drop("matched_date")


def contract_report(history: DataFrame, events: DataFrame) -> DataFrame:
    """History, headline figures and change events as one table, told apart by ``part``."""
    kpis = margin_report_kpis(history)
    changes = events.select(
        "market", "tier", F.col("eff_date").alias("date"), F.col("new_margin").alias("initial_margin"), "previous_margin",
        F.col("flat_at_event").alias("flat_close"), "direction", "source_file", "line_no",
    )
    parts = [rows.withColumn("part", F.lit(part)).withColumn("initial_margin", F.col("initial_margin").cast("double"))
             for part, rows in (("history", history), ("kpi", kpis), ("event", changes))]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True).select(
        "part", "market", "tier", "date", "initial_margin", "previous_margin", "model_margin", "gap", "gap_above", "gap_below",
        "gap_side", "flat_close", "direction", "source_file", "line_no",
    )


def recent_events(events: DataFrame, k: int = DEFAULT_RECENT_EVENTS) -> DataFrame:
    """The newest ``k`` events per contract; ties by smaller source file, then line."""
    order = [F.col("eff_date").desc(), F.col("source_file").asc(), F.col("line_no").asc()]
    ranked = top_k(events, ["market", "tier"], order, k, rank_col="event_rank")
    return ranked.select(
        "market", "tier", "event_rank", "eff_date", "direction",
        "new_applied_margin_rate", "previous_applied_margin_rate", "percentage_change",
    )
