"""Margin notices: cleaning, the kept-line filter, typing and deduplication.

Notice files repeat every notice in force, so the raw lines are many copies of few
notices, and one market may hold a large share of them.  Every step that groups raw
lines is an aggregation with map-side combining, so copies collapse before they are
shuffled; windows run only on the deduplicated notices, whose number per contract is
bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions import contract_code, is_digits, parse_notice_date, parse_rate, trim_ws
from marginwatch.operators import first_by, last_by
from marginwatch.plans.dimensions import target_markets
from marginwatch.sources.schemas import MARGIN_SCANNING, NOTICE_TEXT_COLUMNS

DEFAULT_TIERS = (1, 2)

# Columns the notice digest keeps besides its keys: what the batch notices and the
# report's events read.
DIGEST_COLUMNS = ["source_file", "line_no", "new_applied_margin_rate", "previous_applied_margin_rate", "percentage_change"]


def clean_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Trim leading and trailing white space from every text value of the notice lines; ``carry`` is handed on as it is."""
    return lines.select(
        "source_file",
        "line_no",
        *[trim_ws(c).alias(c) for c in NOTICE_TEXT_COLUMNS],
        *carry,
    )


def _tier_value(tier: Column) -> Column:
    return F.when(is_digits(tier), tier.try_cast("long"))


def normalise_notices(lines: DataFrame, markets: DataFrame, tiers: Iterable[int] = DEFAULT_TIERS,
                      only_markets: Iterable[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Kept notice lines as the ``margin_scanning`` table of trimmed raw values.

    A line is kept when its trimmed code equals a market code exactly (case matters)
    and its trimmed tier is digits whose value is one of ``tiers``.  Repeated lines
    stay.  The market list is a broadcast dimension, so the filter is a map-side
    semi join with no shuffle of the lines.  The columns of ``carry`` are handed on.
    """
    codes = target_markets(markets, only_markets).select(F.col("market").alias("commodity_code"))
    cleaned = clean_lines(lines, carry)
    kept = cleaned.where(_tier_value(F.col("tier")).isin([int(t) for t in tiers])).join(codes, "commodity_code", "left_semi")
    return kept.select(
        "source_file",
        "line_no",
        "effective_date",
        F.col("commodity_code").alias("market"),
        "contract_name",
        "currency",
        F.col("tier").try_cast("int").alias("tier"),
        *[c for c in MARGIN_SCANNING.fieldNames() if c not in (
            "source_file", "line_no", "effective_date", "market", "contract_name", "currency", "tier")],
        *carry,
    )


def notice_counts(scanning: DataFrame) -> DataFrame:
    """Kept lines per market and tier, repeats counted, ordered by market then tier."""
    return scanning.groupBy("market", "tier").agg(F.count(F.lit(1)).alias("n")).orderBy("market", "tier")


def type_notices(scanning: DataFrame, strict: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Typed notices for the batch model: parsed date, numeric margin and contract code.

    Lines with a NULL or blank rate are dropped.  A non-numeric rate stays, with a NULL
    margin.  With ``strict`` a remaining line whose date does not parse fails the job;
    otherwise such lines are dropped.  The columns of ``carry`` are handed on.
    """
    rate = F.col("new_applied_margin_rate")
    rows = scanning.where(rate.isNotNull() & (rate != ""))
    parsed = parse_notice_date("effective_date")
    if strict:
        message = F.concat(
            F.lit("unparseable effective date '"), F.coalesce(F.col("effective_date"), F.lit("NULL")),
            F.lit("' in "), F.col("source_file"), F.lit(" line "), F.col("line_no").cast("string"),
        )
        eff = F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)
    else:
        eff = parsed
    typed = rows.select(
        "source_file",
        "line_no",
        "effective_date",
        eff.alias("eff_date"),
        "market",
        "tier",
        contract_code("market", "tier").alias("contract"),
        parse_rate(rate).alias("initial_margin"),
        rate.alias("rate_text"),
        *carry,
    )
    return typed if strict else typed.where(F.col("eff_date").isNotNull())


def dedup_notices(typed: DataFrame) -> DataFrame:
    """One notice per (market, tier, eff_date).

    The winner has the greatest effective-date text in byte order, then the smallest
    source file, then the smallest line number, so a notice republished in many files
    keeps its first publication.  Two aggregations: copies of one text collapse to
    their first publication (combined map-side), then the few texts of one date are
    ranked.
    """
    payload = ["contract", "initial_margin", "source_file", "line_no"]
    per_text = first_by(typed, ["market", "tier", "eff_date", "effective_date"], ["source_file", "line_no"], payload)
    return last_by(per_text, ["market", "tier", "eff_date"], ["effective_date"], payload).select(
        "market", "tier", "eff_date", "contract", "initial_margin", "source_file", "line_no"
    )


# Columns of a latest-notice table: the dedup columns and the date text they won by.
LATEST_NOTICE_COLUMNS = ["market", "tier", "eff_date", "effective_date", "contract", "initial_margin", "source_file", "line_no"]


def latest_notices(typed: DataFrame) -> DataFrame:
    """``dedup_notices`` keeping the effective-date text each winner won by.

    The winner of a set of rows is the winner among the winners of any split of the
    set, so a stored result merged with new typed rows through this function equals
    the result over all rows: it serves as the state of incremental loads.
    """
    payload = ["contract", "initial_margin", "source_file", "line_no"]
    per_text = first_by(typed, ["market", "tier", "eff_date", "effective_date"], ["source_file", "line_no"], payload)
    return last_by(per_text, ["market", "tier", "eff_date"], ["effective_date"], ["effective_date", *payload]).select(
        *LATEST_NOTICE_COLUMNS
    )


DIGEST_KEYS = ["market", "tier", "effective_date", "has_rate"]


def notice_digest(scanning: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First publication of every distinct notice text, in one pass over the lines.

    One row per (market, tier, effective-date text, whether the rate is non-blank):
    the line with the smallest (source_file, line_no), with all its columns.  Both
    the batch notices and the report's first-published events derive from it, so
    the raw lines are read and shuffled once, already collapsed map-side.  With ``by`` there
    is a digest for each value of these columns; :func:`merge_digests` makes one of them.
    """
    rate = F.col("new_applied_margin_rate")
    rows = scanning.withColumn("has_rate", F.coalesce(rate != "", F.lit(False)))
    return first_by(rows, [*DIGEST_KEYS, *by], ["source_file", "line_no"], DIGEST_COLUMNS)


def merge_digests(digests: DataFrame) -> DataFrame:
    """The digest of all lines from the digests of parts of them."""
    return first_by(digests, DIGEST_KEYS, ["source_file", "line_no"], DIGEST_COLUMNS)


def first_published_from_digest(digest: DataFrame) -> DataFrame:
    """``first_published_notice`` computed from the digest, with the digest's columns."""
    return first_by(digest, ["market", "tier", "effective_date"], ["source_file", "line_no"], DIGEST_COLUMNS).select(
        "source_file", "line_no", "effective_date", "market", "tier",
        "new_applied_margin_rate", "previous_applied_margin_rate", "percentage_change",
    )


def dedup_from_digest(digest: DataFrame, strict: bool = False) -> DataFrame:
    """``dedup_notices`` of ``type_notices`` computed from the digest.

    Every distinct date text with a rate appears in the digest, so strict typing
    fails here exactly when it fails on the lines.
    """
    typed = type_notices(digest.where("has_rate").drop("has_rate"), strict=strict)
    payload = ["contract", "initial_margin", "source_file", "line_no"]
    return last_by(typed, ["market", "tier", "eff_date"], ["effective_date"], payload).select(
        "market", "tier", "eff_date", "contract", "initial_margin", "source_file", "line_no"
    )


def distinct_contracts(dedup: DataFrame) -> DataFrame:
    """Contracts (market, tier) with at least one batch notice."""
    return dedup.select("market", "tier", "contract").distinct()


def first_published_notice(scanning: DataFrame) -> DataFrame:
    """The first published line per (market, tier, raw effective-date text).

    NULL texts form one group; texts denoting the same day in different spellings are
    different groups.  No validation: blank rates and bad dates stay.
    """
    cols = [c for c in scanning.columns if c not in ("market", "tier", "effective_date")]
    return first_by(scanning, ["market", "tier", "effective_date"], ["source_file", "line_no"], cols).select(*scanning.columns)


def parse_notice_dates(scanning: DataFrame) -> DataFrame:
    """Each distinct effective-date text with its parsed date and validity."""
    texts = scanning.select("effective_date").distinct()
    return texts.select(
        "effective_date",
        parse_notice_date("effective_date").alias("eff_date"),
        parse_notice_date("effective_date").isNotNull().alias("valid"),
    )


def parse_margin_rates(scanning: DataFrame) -> DataFrame:
    """Each distinct rate text of either rate column with its numeric value."""
    texts = scanning.select(
        F.explode(F.array("new_applied_margin_rate", "previous_applied_margin_rate")).alias("rate_text")
    ).distinct()
    return texts.select(
        "rate_text",
        parse_rate("rate_text").alias("value"),
        F.coalesce(F.col("rate_text") == "", F.lit(False)).alias("blank"),
    )


def valid_events(first_published: DataFrame) -> DataFrame:
    """First-published notices typed leniently for the refit.

    Keeps rows whose date parses and whose new rate is a positive number; nothing fails.
    """
    typed = first_published.select(
        "*",
        parse_notice_date("effective_date").alias("eff_date"),
        parse_rate("new_applied_margin_rate").alias("initial_margin"),
    )
    return typed.where(F.col("eff_date").isNotNull() & (F.col("initial_margin") > 0))


def direction(new_margin: Column, previous_margin: Column) -> Column:
    """'Increase' when both rates are present and the new one is not lower, else 'Decrease'."""
    return F.when(new_margin.isNotNull() & previous_margin.isNotNull() & (new_margin >= previous_margin), F.lit("Increase")).otherwise(F.lit("Decrease"))


def event_direction(first_published: DataFrame) -> DataFrame:
    """Classify each first-published notice as a margin increase or decrease."""
    new = parse_rate("new_applied_margin_rate")
    prev = parse_rate("previous_applied_margin_rate")
    return first_published.select(
        "source_file", "line_no", "market", "tier",
        new.alias("new_margin"), prev.alias("previous_margin"),
        direction(new, prev).alias("direction"),
    )


def conflicting_notices(typed: DataFrame, dedup: DataFrame) -> DataFrame:
    """Notices republished with different rate texts for one (market, tier, eff_date)."""
    groups = typed.groupBy("market", "tier", "eff_date").agg(
        F.count_distinct("rate_text").alias("n_texts"),
        F.count_distinct("initial_margin").alias("n_values"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    ).where(F.col("n_texts") > 1)
    kept = dedup.select("market", "tier", "eff_date", F.col("initial_margin").alias("kept_margin"))
    return groups.join(kept, ["market", "tier", "eff_date"], "left")


def reject_notice_lines(lines: DataFrame, markets: DataFrame, tiers: Iterable[int] = DEFAULT_TIERS) -> DataFrame:
    """Lines the batch load or lenient typing discards, with the first reason that applies.

    Reasons, tested in order on trimmed values: unknown_market, bad_tier, other_tier,
    blank_rate, bad_date.  Lines with a non-numeric but non-blank rate are kept.
    """
    codes = target_markets(markets).select(F.col("market").alias("commodity_code"), F.lit(True).alias("_known"))
    cleaned = clean_lines(lines).join(codes, "commodity_code", "left")
    tier = F.col("tier")
    rate = F.col("new_applied_margin_rate")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_market"))
        .when(~F.coalesce(is_digits(tier), F.lit(False)), F.lit("bad_tier"))
        .when(~F.coalesce(_tier_value(tier).isin([int(t) for t in tiers]), F.lit(False)), F.lit("other_tier"))
        .when(rate.isNull() | (rate == ""), F.lit("blank_rate"))
        .when(parse_notice_date("effective_date").isNull(), F.lit("bad_date"))
    )
    return cleaned.select("source_file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def notice_change_log(dedup: DataFrame) -> DataFrame:
    """Each notice with its predecessor's margin and the period it stayed in force."""
    w = Window.partitionBy("market", "tier").orderBy("eff_date")
    prev = F.lag("initial_margin").over(w)
    until = F.date_sub(F.lead("eff_date").over(w), 1)
    out = dedup.select("market", "tier", "eff_date", "initial_margin", prev.alias("previous_margin"), until.alias("valid_until"))
    change = F.when(
        F.col("initial_margin").isNotNull() & F.col("previous_margin").isNotNull() & (F.col("previous_margin") != 0),
        (F.col("initial_margin") / F.col("previous_margin") - 1.0) * 100.0,
    )
    return out.select(
        "*",
        (F.datediff("valid_until", "eff_date") + 1).alias("days_in_force"),
        change.alias("change_pct"),
    ).select("market", "tier", "eff_date", "initial_margin", "previous_margin", "valid_until", "days_in_force", "change_pct")


def recover_missed_margins(dedup: DataFrame, digest: DataFrame, typed: DataFrame) -> DataFrame:
    """Periods whose recorded margin contradicts what the next notice says was in force before it.

    Every notice names the previous rate.  Where that is another than the contract's last batch
    notice has, or that one's was unreadable, it is the margin really in force until the day
    before.  ``republished`` tells a notice that some file carries with that very margin from
    one that is missing.
    """
    line = ["market", "tier", "source_file", "line_no"]
    stated = digest.select(*line, parse_rate("previous_applied_margin_rate").alias("recovered_margin"))
    by_date = Window.partitionBy("market", "tier").orderBy("eff_date")
    pairs = dedup.join(stated, line).select(
        "market", "tier",
        F.lag("eff_date").over(by_date).alias("from_date"),
        F.date_sub("eff_date", 1).alias("until_date"),
        F.lag("initial_margin").over(by_date).alias("recorded_margin"),
        "recovered_margin",
    )
    missed = pairs.where(F.col("from_date").isNotNull() & F.col("recovered_margin").isNotNull() & ~F.col("recorded_margin").eqNullSafe(F.col("recovered_margin")))
    published = typed.select("market", "tier", F.col("eff_date").alias("from_date"), F.col("initial_margin").alias("recovered_margin"), F.lit(True).alias("_found")).distinct()
    return missed.join(published, ["market", "tier", "from_date", "recovered_margin"], "left").select(
        "market", "tier", "from_date", "until_date", "recorded_margin", "recovered_margin", F.coalesce("_found", F.lit(False)).alias("republished"))


def margins_in_force_on(dedup: DataFrame, as_of: str | Column) -> DataFrame:
    """Per contract, the notice in force on ``as_of`` and the next announced change.

    One aggregation per contract: the latest notice on or before ``as_of`` and the
    earliest after it.  Contracts with no notice on or before ``as_of`` have no row.
    """
    day = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    note = F.struct("eff_date", "initial_margin")
    g = dedup.groupBy("market", "tier").agg(
        F.max_by(note, F.when(F.col("eff_date") <= day, F.col("eff_date"))).alias("cur"),
        F.min_by(note, F.when(F.col("eff_date") > day, F.col("eff_date"))).alias("nxt"),
        F.max(day).alias("_as_of"),
    )
    return g.where(F.col("cur").isNotNull()).select(
        "market",
        "tier",
        F.col("cur.eff_date").alias("eff_date"),
        F.col("cur.initial_margin").alias("initial_margin"),
        F.datediff(F.col("_as_of"), F.col("cur.eff_date")).alias("days_in_force"),
        F.col("nxt.eff_date").alias("next_eff_date"),
        F.col("nxt.initial_margin").alias("next_margin"),
    )
