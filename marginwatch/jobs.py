"""One function per published analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw inputs as Parquet: ``notice_lines``, ``vendor_quotes``,
``markets`` and ``landed_files``.  Each job composes the plans from those tables and
returns a DataFrame with the analysis's columns; jobs that store tables write them
as new versions under a fresh folder of the session's shared work root (see
``marginwatch.sources.store.work_root``) unless a ``store`` is given.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.plans import accounts, currencies, landing, margins, notices, prices, refit, refresh, report, validation
from marginwatch.sources.clustered import by_contract
from marginwatch.sources.store import TableStore, materialize, work_root
from marginwatch.sources.tables import RawTables, read_table

log = logging.getLogger(__name__)

DEFAULT_AS_OF = landing.DEFAULT_AS_OF
DEFAULT_CHANGES_SINCE = "2026-12-01 00:00:00"
DEFAULT_SNAPSHOT_DAY = "2026-12-31"


def new_store(spark: SparkSession) -> TableStore:
    """A fresh versioned table folder under the session's work root."""
    return TableStore(spark, f"{work_root(spark)}/run-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------- shared inputs

def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.load(spark, data_dir)


def _scanning(raw: RawTables) -> DataFrame:
    return refresh.build_margin_scanning(raw.notice_lines, raw.markets)


def _typed(raw: RawTables) -> DataFrame:
    return notices.type_notices(_scanning(raw), strict=False)


def _digest(raw: RawTables) -> DataFrame:
    return raw.memo("digest", lambda: materialize(notices.notice_digest(_scanning(raw)), "notice_digest"))


def _dedup(raw: RawTables) -> DataFrame:
    return raw.memo("dedup", lambda: notices.dedup_from_digest(_digest(raw)))


def _closes(raw: RawTables) -> DataFrame:
    return prices.upsert_prices(raw.vendor_quotes, raw.markets)


def _prices(raw: RawTables) -> DataFrame:
    return raw.memo("prices", lambda: materialize(prices.build_prices(raw.vendor_quotes, raw.markets), "prices"))


def _margin_var(raw: RawTables) -> DataFrame:
    return raw.memo("margin_var", lambda: materialize(margins.build_margin_var(_prices(raw), _dedup(raw), raw.markets), "margin_var"))


def _model_margin_var(raw: RawTables) -> DataFrame:
    return raw.memo("model_margin_var", lambda: materialize(margins.build_model_margin(_margin_var(raw), _dedup(raw)), "model_margin_var"))


def _refit(raw: RawTables, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    return refit.refit_model(_prices(raw), raw.markets, _first_published(raw), w)


def _first_published(raw: RawTables) -> DataFrame:
    return raw.memo("first_published", lambda: notices.first_published_from_digest(_digest(raw)))


# ---------------------------------------------------------------- notices

def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value of the notice lines trimmed of surrounding white space."""
    raw = _raw(spark, data_dir)
    cols = ["source_file", "line_no", "effective_date", "commodity_code", "contract_name", "currency", "tier",
            "new_applied_margin_rate", "previous_applied_margin_rate", "margin_units", "multiplier"]
    return notices.clean_lines(raw.notice_lines).select(*cols)


def normalise_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept notice lines (target markets, tier 1 or 2) as margin_scanning columns."""
    return _scanning(_raw(spark, data_dir)).select(
        "source_file", "line_no", "effective_date", "market", "tier",
        "new_applied_margin_rate", "previous_applied_margin_rate", "percentage_change",
    )


def notice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept notice lines per market and tier, before deduplication."""
    return notices.notice_counts(_scanning(_raw(spark, data_dir)))


def parse_notice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct effective-date text of the kept lines with its parsed date."""
    return notices.parse_notice_dates(_scanning(_raw(spark, data_dir)))


def parse_margin_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rate text of the kept lines with its numeric value."""
    return notices.parse_margin_rates(_scanning(_raw(spark, data_dir)))


def type_notices(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Kept lines typed for the batch model; a bad date drops its line, or fails a ``strict`` run."""
    return notices.type_notices(_scanning(_raw(spark, data_dir)), strict).drop("rate_text")


def dedup_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch notice per market, tier and effective date."""
    return _dedup(_raw(spark, data_dir))


def distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts with at least one batch notice."""
    return notices.distinct_contracts(_dedup(_raw(spark, data_dir)))


def first_published_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """First published line per market, tier and raw effective-date text."""
    return _first_published(_raw(spark, data_dir)).select(
        "source_file", "line_no", "effective_date", "market", "tier",
        "new_applied_margin_rate", "previous_applied_margin_rate", "percentage_change",
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-published notices with a parsable date and a positive numeric rate."""
    return notices.valid_events(_first_published(_raw(spark, data_dir))).select(
        "source_file", "line_no", "market", "tier", "eff_date", "initial_margin"
    )


def event_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-published notices classified as margin increase or decrease."""
    return notices.event_direction(_first_published(_raw(spark, data_dir)))


def conflicting_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices republished with different rate texts."""
    raw = _raw(spark, data_dir)
    typed = _typed(raw)
    return notices.conflicting_notices(typed, notices.dedup_notices(typed)).select(
        "market", "tier", "eff_date", "n_texts", "n_values", "first_file", "last_file", "kept_margin"
    )


def reject_notice_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Lines the load or typing discards, with the first reason; stored as a quarantine table."""
    raw = _raw(spark, data_dir)
    store = store or new_store(spark)
    store.publish(notices.reject_notice_lines(raw.notice_lines, raw.markets), "rejected_notice_lines")
    return store.read("rejected_notice_lines")


def notice_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch notice with its predecessor and the period it stayed in force."""
    return notices.notice_change_log(_dedup(_raw(spark, data_dir)))


def recover_missed_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods whose recorded margin the next notice contradicts, with the margin really in force."""
    raw = _raw(spark, data_dir)
    return notices.recover_missed_margins(_dedup(raw), _digest(raw), _typed(raw))


def margins_in_force_on(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    """The margin in force per contract on ``as_of`` and the next announced change."""
    return notices.margins_in_force_on(_dedup(_raw(spark, data_dir)), as_of)


def build_margin_scanning(spark: SparkSession, data_dir: str, years: int | None = None, as_of: str = DEFAULT_AS_OF,
                          store: TableStore | None = None) -> DataFrame:
    """Load the kept notice lines and store them as the margin_scanning table."""
    raw = _raw(spark, data_dir)
    return refresh.publish_margin_scanning(store or new_store(spark), refresh.build_margin_scanning(raw.notice_lines, raw.markets, years, as_of))


# ---------------------------------------------------------------- prices

def scan_price_history(spark: SparkSession, data_dir: str, start: str = prices.HISTORY_START, end: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily closes of the markets' index and flat symbols in [start, end]."""
    raw = _raw(spark, data_dir)
    return prices.scan_price_history(raw.vendor_quotes, raw.markets, start, end)


def upsert_prices(spark: SparkSession, data_dir: str, full: bool = False, store: TableStore | None = None) -> DataFrame:
    """Apply the deliveries to the stored daily closes table, newest fetch winning."""
    raw = _raw(spark, data_dir)
    store = store or new_store(spark)
    stored = None if full or not store.exists("closes") else store.read("closes")
    store.publish(prices.merge_closes(stored, prices.delivered_closes(prices.scan_price_history(raw.vendor_quotes, raw.markets)), full), "closes")
    return store.read("closes").select("market", "date", "gsci_close", "flat_close", "fetched_at")


def union_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates per market with a merged index or flat close."""
    return prices.union_calendar(_closes(_raw(spark, data_dir)))


def align_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged closes per market date; markets without any index close dropped."""
    return prices.align_price_series(_closes(_raw(spark, data_dir)))


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return of each index close against the previous available one."""
    return prices.log_returns(prices.align_price_series(_closes(_raw(spark, data_dir))))


def realised_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised volatility per market, index date and window."""
    return prices.realised_vol(prices.align_price_series(_closes(_raw(spark, data_dir))))


def build_prices(spark: SparkSession, data_dir: str, full: bool = False, store: TableStore | None = None) -> DataFrame:
    """Upsert the deliveries into the stored closes; publish daily prices with volatility over five windows."""
    raw = _raw(spark, data_dir)
    return refresh.publish_prices(store or new_store(spark), prices.scan_price_history(raw.vendor_quotes, raw.markets), full)


def custom_window_vol(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Volatility over ``w`` rows of the aligned calendar."""
    return prices.custom_window_vol(_prices(_raw(spark, data_dir)), w).select("market", "date", "rv_win")


def attach_lot_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price row with its market's lot multiplier."""
    raw = _raw(spark, data_dir)
    return prices.attach_lot_multiplier(_prices(raw), raw.markets).select("market", "date", "flat_close", "lot")


def lot_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of one lot at the flat price, rounded to whole units."""
    raw = _raw(spark, data_dir)
    rows = prices.attach_lot_multiplier(_prices(raw), raw.markets)
    return rows.select("market", "date", prices.nominal_value(F.col("flat_close"), F.col("lot")).alias("nominal_value"))


def var_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual VaR per lot for each volatility window."""
    raw = _raw(spark, data_dir)
    rows = prices.with_lot_values(prices.attach_lot_multiplier(_prices(raw), raw.markets))
    return rows.select("market", "date", "var_20", "var_60", "var_120", "var_240", "var_500")


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument days whose delivered close was revised."""
    return prices.price_revisions(_raw(spark, data_dir).vendor_quotes)


# ---------------------------------------------------------------- margin and VaR

def expand_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price row once per contract tier of its market."""
    raw = _raw(spark, data_dir)
    return margins.expand_contracts(_prices(raw), notices.distinct_contracts(_dedup(raw))).select("market", "tier", "date", "contract")


def asof_margin_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notice in force for each contract and price date."""
    raw = _raw(spark, data_dir)
    dedup = _dedup(raw)
    expanded = margins.expand_contracts(_prices(raw).select("market", "date"), notices.distinct_contracts(dedup))
    return margins.asof_margin_in_force(expanded, dedup).select("market", "tier", "date", "eff_date", "initial_margin")


def build_margin_var(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Margin in force and VaR per lot for every contract and trading day, stored by date, market and contract."""
    raw = _raw(spark, data_dir)
    store = store or new_store(spark)
    rows = margins.build_margin_var(_prices(raw), _dedup(raw), raw.markets)
    store.publish(rows, "margin_var", sort_by=["date", "market", "contract"])
    return store.read("margin_var")


def margin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, the days on which the margin held overnight fell short of the next price move."""
    raw = _raw(spark, data_dir)
    return validation.margin_coverage(_margin_var(raw), raw.markets)


def margin_surges(spark: SparkSession, data_dir: str, spans: Sequence[int] = validation.SURGE_SPANS) -> DataFrame:
    """Per contract, the sharpest rises of its margin and its VaR within a few trading days."""
    return validation.margin_surges(_margin_var(_raw(spark, data_dir)), spans)


def convert_margin_var(spark: SparkSession, data_dir: str, target: str = currencies.BASE) -> DataFrame:
    """margin_var in one currency; logs the markets whose prices and margins are in different ones."""
    raw = _raw(spark, data_dir)
    instruments, fx_rates = read_table(spark, data_dir, "instruments"), read_table(spark, data_dir, "fx_rates")
    rows = materialize(currencies.convert_margin_var(_margin_var(raw), _scanning(raw), _dedup(raw), raw.markets, instruments, fx_rates, target), "converted")
    mixed = rows.where("not same_currency").select("market").distinct().orderBy("market").collect()
    log.info("markets with prices and margins in different currencies: %s", ", ".join(r["market"] for r in mixed) or "none")
    return rows


def account_margin_calls(spark: SparkSession, data_dir: str, trades: DataFrame, since: dt.date = dt.date(2026, 1, 1),
                         until: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """The cash, in dollars, that margin changes from ``since`` to ``until`` called from each account of ``trades``."""
    raw = _raw(spark, data_dir)
    fx_rates = read_table(spark, data_dir, "fx_rates")
    log_rows, coded = notices.notice_change_log(_dedup(raw)), currencies.notice_currencies(_scanning(raw))
    changes = materialize(accounts.margin_changes(log_rows, coded, fx_rates, since, until), "margin_changes")
    return accounts.account_margin_calls(trades, changes)


def daily_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily VaR for the 60- and 120-row windows, unrounded and rounded."""
    rows = margins.with_daily_var(_margin_var(_raw(spark, data_dir)))
    return rows.select("market", "tier", "date", "var_daily_60", "var_daily_120", "var_daily_60_r", "var_daily_120_r")


def asof_event_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set of the market model."""
    raw = _raw(spark, data_dir)
    return margins.asof_event_var(_dedup(raw), _margin_var(raw))


def event_var_from_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set of the market model, matched with a margin_var that is stored by contract.

    The stored rows are read where they lie; only the notices are shuffled.  Later runs over
    new notices can read the same table.
    """
    raw = _raw(spark, data_dir)
    table = by_contract(f"{new_store(spark).root}/margin_var_by_contract", buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return margins.asof_event_var(table.gather(_dedup(raw)), table.write(_margin_var(raw)))


def fit_market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares line per market and model window."""
    raw = _raw(spark, data_dir)
    return margins.fit_market_models(margins.asof_event_var(_dedup(raw), _margin_var(raw)))


def score_blended_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended market-model margin for every margin_var row."""
    raw = _raw(spark, data_dir)
    mv = _margin_var(raw)
    models = margins.fit_market_models(margins.asof_event_var(_dedup(raw), mv))
    return margins.score_blended_model(mv, models).select("market", "tier", "date", "raw_model_margin", "model_margin")


def attach_model_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """margin_var with its model margin replaced by the blended scores."""
    raw = _raw(spark, data_dir)
    mv = _margin_var(raw)
    scores = margins.score_blended_model(mv, margins.fit_market_models(margins.asof_event_var(_dedup(raw), mv)))
    return margins.attach_model_margin(mv, scores).select(
        "market", "tier", "date", "contract", "initial_margin", "var_60", "var_120", "model_margin"
    )


def build_model_margin(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Blended model margin on every margin_var row; stores margin_var with it."""
    store = store or new_store(spark)
    raw = _raw(spark, data_dir)
    scored = margins.build_model_margin(_margin_var(raw), _dedup(raw))
    store.publish(scored.withColumn("year", F.year("date")), "margin_var", ["year"], sort_by=["date", "market", "contract"])
    return store.read("margin_var").select("market", "tier", "date", "model_margin")


# ---------------------------------------------------------------- refit

def asof_last_valid_var(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Refit training set: valid events matched to the last day with daily VaR."""
    raw = _raw(spark, data_dir)
    series = refit.refit_series(_prices(raw), raw.markets, w)
    return refit.asof_last_valid_var(notices.valid_events(_first_published(raw)), series)


def fit_contract_models(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """One least-squares line per contract over its full history."""
    raw = _raw(spark, data_dir)
    events = notices.valid_events(_first_published(raw))
    training = refit.asof_last_valid_var(events, refit.refit_series(_prices(raw), raw.markets, w))
    return refit.fit_contract_models(training, events)


def refit_model(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Contract lines refitted at window ``w`` and applied to every price date."""
    return _refit(_raw(spark, data_dir), w)


def score_contract_model(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Refitted model margin per contract and price date."""
    return refit.score_contract_model(_refit(_raw(spark, data_dir), w))


def overlay_refit(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """margin_var rows with the refitted model margin."""
    raw = _raw(spark, data_dir)
    return refit.overlay_refit(_margin_var(raw), refit.score_contract_model(_refit(raw, w))).select(
        "market", "tier", "date", "initial_margin", "model_margin"
    )


def refit_fit_summary(spark: SparkSession, data_dir: str, windows: Sequence[int] = refit.REPORT_WINDOWS) -> DataFrame:
    """Intercept, slope and event count of every contract's line at the windows the report opens with."""
    raw = _raw(spark, data_dir)
    return refit.fit_summary(_prices(raw), raw.markets, _first_published(raw), windows)


def backtest_margin_model(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Every margin notice forecast from the contract's earlier notices only."""
    return validation.backtest_margin_model(asof_last_valid_var(spark, data_dir, w))


def gap_before_changes(spark: SparkSession, data_dir: str, w: int = refit.DEFAULT_WINDOW, horizon: int = 30) -> DataFrame:
    """Whether the gap between margin and model, as known on the day, foretold the next margin change."""
    raw = _raw(spark, data_dir)
    series = materialize(refit.refit_series(_prices(raw), raw.markets, w), "refit_series")
    training = refit.asof_last_valid_var(notices.valid_events(_first_published(raw)), series)
    return validation.gap_before_changes(_margin_var(raw), _dedup(raw), training, series, horizon)


def refit_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract lines for every window from 5 to 750 rows in steps of 5."""
    raw = _raw(spark, data_dir)
    return refit.refit_window_sweep(_prices(raw), raw.markets, _first_published(raw))


# ---------------------------------------------------------------- report

def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date and row count of margin_var."""
    return report.latest_date(_model_margin_var(_raw(spark, data_dir)))


def contract_lookback(spark: SparkSession, data_dir: str, years: int = report.DEFAULT_LOOKBACK_YEARS) -> DataFrame:
    """margin_var rows within the lookback of the table's latest date."""
    rows = report.contract_lookback(_model_margin_var(_raw(spark, data_dir)), years)
    return rows.select("market", "tier", "date", "cutoff", "initial_margin", "model_margin", "flat_close")


def margin_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange margin minus stored model margin per contract day."""
    return report.margin_gap(_model_margin_var(_raw(spark, data_dir)))


def split_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each margin gap split into its parts above and below zero."""
    return report.with_split_gap(report.margin_gap(_model_margin_var(_raw(spark, data_dir)))).select(
        "market", "tier", "date", "gap_above", "gap_below"
    )


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures from each contract's newest stored row."""
    return report.latest_kpis(_model_margin_var(_raw(spark, data_dir)))


def nearest_price_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin change events priced at the nearest margin_var date."""
    raw = _raw(spark, data_dir)
    events = report.parsed_events(_first_published(raw))
    return report.nearest_price_at_event(events, _margin_var(raw)).select(
        "source_file", "line_no", "market", "tier", "eff_date", "matched_date", "flat_at_event"
    )


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """margin_var rows numbered in published order."""
    return report.ordered_history(_model_margin_var(_raw(spark, data_dir)))


def _history(raw: RawTables, years: int, w: int) -> tuple[DataFrame, DataFrame]:
    mv = _margin_var(raw)
    return report.margin_report_history(mv, _refit(raw, w), years), mv


def margin_report_history(spark: SparkSession, data_dir: str, years: int = report.DEFAULT_LOOKBACK_YEARS,
                          w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Lookback history of exchange against refitted model margin, with split gaps."""
    return _history(_raw(spark, data_dir), years, w)[0]


def margin_report_kpis(spark: SparkSession, data_dir: str, years: int = report.DEFAULT_LOOKBACK_YEARS,
                       w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Headline figures per contract from its newest report row."""
    return report.margin_report_kpis(_history(_raw(spark, data_dir), years, w)[0])


def _report_events(raw: RawTables, years: int, w: int) -> DataFrame:
    history, mv = _history(raw, years, w)
    return report.margin_report_events(_first_published(raw), history, report.lookback_cutoff(mv, years))


def margin_report_events(spark: SparkSession, data_dir: str, years: int = report.DEFAULT_LOOKBACK_YEARS,
                         w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """Change events in the lookback, classified and priced at the nearest report date."""
    return _report_events(_raw(spark, data_dir), years, w).select(
        "source_file", "line_no", "market", "tier", "eff_date", "new_margin", "previous_margin", "direction", "flat_at_event"
    )


def recent_events(spark: SparkSession, data_dir: str, k: int = report.DEFAULT_RECENT_EVENTS,
                  years: int = report.DEFAULT_LOOKBACK_YEARS, w: int = refit.DEFAULT_WINDOW) -> DataFrame:
    """The newest ``k`` change events per contract with their published texts."""
    return report.recent_events(_report_events(_raw(spark, data_dir), years, w), k)


# ---------------------------------------------------------------- landing folder

def parse_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue and publication date of every landed file name."""
    return landing.parse_file_dates(_raw(spark, data_dir).landed_files).select(
        "file_name", "matches", "venue", "file_date", "is_weekday"
    )


def prune_files_by_date(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, years: int = 10) -> DataFrame:
    """Notice files dated within the last ``years`` years."""
    return landing.prune_files_by_date(_raw(spark, data_dir).landed_files, as_of, years)


def pending_file_dates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, full: bool = False,
                       years: int | None = None) -> DataFrame:
    """Weekdays per venue whose notice file still has to be fetched."""
    return landing.pending_file_dates(_raw(spark, data_dir).landed_files, as_of, full, years)


def notice_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed, empty, on weekends and missing per venue and year, and delays."""
    return landing.notice_file_coverage(_raw(spark, data_dir).landed_files)


# ---------------------------------------------------------------- stored tables

def export_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write margin_scanning, prices and margin_var by year; rows written per table and year."""
    raw = _raw(spark, data_dir)
    store = store or new_store(spark)
    return refresh.export_tables(store, _scanning(raw), _prices(raw), margins.margin_var_with_model(_prices(raw), _dedup(raw), raw.markets))


def load_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rows and date spans per stored table and market, after a refresh."""
    raw = _raw(spark, data_dir)
    store = store or new_store(spark)
    refresh.export_tables(store, _scanning(raw), _prices(raw), margins.margin_var_with_model(_prices(raw), _dedup(raw), raw.markets))
    return refresh.load_summary(store)


def refresh_tables(spark: SparkSession, data_dir: str, full: bool = False, years: int | None = None,
                   skip_prices: bool = False, strict: bool = True, store: TableStore | None = None) -> DataFrame:
    """The whole batch refresh; returns the exported margin_var.

    A notice line with a rate and an unparseable date fails the run unless ``strict`` is off.
    """
    store = store or new_store(spark)
    mv = refresh.refresh_tables(store, _raw(spark, data_dir), full, years, skip_prices, strict)
    return mv.select("market", "tier", "date", "contract", "initial_margin", "nominal_value", "var_60", "var_120", "model_margin")


def refresh_tables_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch refresh, leaving out notice lines whose date does not parse."""
    return refresh_tables(spark, data_dir, strict=False)


def refresh_from_folder(spark: SparkSession, data_dir: str, folder: str | None = None, full: bool = False, years: int | None = None,
                        skip_prices: bool = False, strict: bool = False, store: TableStore | None = None) -> DataFrame:
    """The whole batch refresh with the notices of the CSV files in ``folder``, by default ``<data_dir>/notices``.

    Deliveries and markets are the tables of ``data_dir``.  Returns the exported margin_var.
    """
    quotes, markets = read_table(spark, data_dir, "vendor_quotes"), read_table(spark, data_dir, "markets")
    landed = refresh.landed_tables(spark, folder or f"{data_dir.rstrip('/')}/notices", quotes, markets, years)
    mv = refresh.refresh_tables(store or new_store(spark), landed, full, years, skip_prices, strict)
    return mv.select("market", "tier", "date", "contract", "initial_margin", "nominal_value", "var_60", "var_120", "model_margin")


def refresh_recent_years(spark: SparkSession, data_dir: str, years: int = 3, store: TableStore | None = None) -> DataFrame:
    """Refresh only the last ``years`` years of notices, with two warm-up years of prices."""
    store = store or new_store(spark)
    mv = refresh.refresh_tables(store, _raw(spark, data_dir), full=True, years=years, strict=False)
    return mv.select("market", "tier", "date", "contract", "initial_margin", "nominal_value", "var_60", "var_120", "model_margin")


def refresh_changes(spark: SparkSession, data_dir: str, since: str = DEFAULT_CHANGES_SINCE, store: TableStore | None = None) -> DataFrame:
    """What the files and deliveries that arrived after ``since`` (UTC) changed in the stored margin_var.

    ``store`` must not hold closes yet; by default it is a fresh one.
    """
    return refresh.refresh_changes(store or new_store(spark), _raw(spark, data_dir), since)


def _refreshed(spark: SparkSession, data_dir: str, store: TableStore | None) -> TableStore:
    """``store``, or a fresh one that a refresh has filled."""
    if store is None:
        store = new_store(spark)
        refresh_tables(spark, data_dir, strict=False, store=store)
    return store


def load_tables(spark: SparkSession, data_dir: str, table: str = "margin_var", store: TableStore | None = None) -> DataFrame:
    """One of the stored margin_scanning, prices and margin_var, with its declared types.

    Fails when any of the three was never published.  Without a ``store`` a refresh fills a new one first.
    """
    names = ("margin_scanning", "prices", "margin_var")
    return dict(zip(names, refresh.load_tables(_refreshed(spark, data_dir, store))))[table]


def report_for_contract(spark: SparkSession, data_dir: str, market: str = "QW", tier: int = 1, years: int = report.DEFAULT_LOOKBACK_YEARS,
                        w: int = refit.DEFAULT_WINDOW, store: TableStore | None = None) -> DataFrame:
    """The margin report of one contract, read from the stored tables.

    The filter on the contract reaches the stored tables; only the lookback's anchor, the
    latest date of all contracts, reads more.  Without a ``store`` a refresh fills a new one first.
    """
    scanning, price_rows, margin_var = refresh.load_tables(_refreshed(spark, data_dir, store))
    markets = _raw(spark, data_dir).markets
    chosen = (F.col("market") == market) & (F.col("tier") == tier)
    published = notices.first_published_from_digest(notices.notice_digest(scanning.where(chosen)))
    model = refit.refit_model(price_rows.where(F.col("market") == market), markets, published, w)
    history = report.margin_report_history(margin_var, model, years).where(chosen)
    events = report.margin_report_events(published, history, report.lookback_cutoff(margin_var, years))
    return report.contract_report(history, events)
