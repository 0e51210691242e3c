"""Vendor deliveries to daily prices with realised volatility, lot value and VaR per lot.

Shuffles: one aggregation on (market, date) merges all deliveries (map-side combined,
so overlapping re-deliveries of the same days collapse early), then one exchange on
``market`` feeds every window.  A market's series has at most one row per day, so
the window partitions stay bounded however many deliveries or markets there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions import SQRT_TRADING_DAYS, nan_to_null, round_half_away
from marginwatch.operators import add_rolling_vol, latest_by, log_return
from marginwatch.plans.dimensions import symbol_roles
from marginwatch.sources.schemas import VOL_WINDOWS

# Default span of the price history the jobs read.
HISTORY_START = "2015-01-01"


def scan_price_history(quotes: DataFrame, markets: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily closes of each market's index and flat symbols, missing closes dropped.

    One row per quote row of a known symbol inside [start, end]; repeats stay.
    """
    roles = symbol_roles(markets)
    q = quotes.select("delivery_id", "fetched_at", "symbol", F.col("trade_date").alias("date"), nan_to_null("close").alias("close"))
    if start is not None:
        q = q.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        q = q.where(F.col("date") <= F.to_date(F.lit(end)))
    q = q.where(F.col("close").isNotNull())
    return q.join(roles, "symbol").select("delivery_id", "fetched_at", "market", "role", "date", "close")


def delivered_closes(history: DataFrame) -> DataFrame:
    """Per (market, date), the closes of the latest-fetched delivery carrying that day.

    A delivery carries a day when it has a close for either symbol.  It then supplies
    both closes, NULL for the symbol it lacks.  Ties in fetch time go to the larger
    delivery id.  All of it is one aggregation: the newest carrying version, and per
    role the newest version having that role with its close; a role's close counts
    only when its version is the newest carrying one.
    """
    ver = F.struct("fetched_at", "delivery_id")

    def role_latest(role: str) -> tuple[Column, Column]:
        v = F.when(F.col("role") == role, ver)
        return F.max(v).alias(f"_{role}_ver"), F.max_by(F.col("close"), v).alias(f"_{role}_close")

    iv, ic = role_latest("index")
    fv, fc = role_latest("flat")
    g = history.groupBy("market", "date").agg(F.max(ver).alias("_ver"), iv, ic, fv, fc)
    return g.select(
        "market",
        "date",
        F.when(F.col("_index_ver") == F.col("_ver"), F.col("_index_close")).alias("gsci_close"),
        F.when(F.col("_flat_ver") == F.col("_ver"), F.col("_flat_close")).alias("flat_close"),
        F.col("_ver.fetched_at").alias("fetched_at"),
        F.col("_ver.delivery_id").alias("delivery_id"),
    )


def merge_closes(stored: DataFrame | None, incoming: DataFrame, full: bool = False) -> DataFrame:
    """Upsert delivered closes into a stored closes table; the newer version wins.

    Both inputs have ``market, date, gsci_close, flat_close, fetched_at, delivery_id``.
    A row is replaced as a whole, even by NULL closes.  Merging is idempotent and does
    not depend on the order deliveries arrive in.  With ``full`` the rows not carried
    by each market's last delivery are discarded.
    """
    cols = ["gsci_close", "flat_close"]
    rows = incoming if stored is None else stored.select(incoming.columns).unionByName(incoming)
    merged = latest_by(rows, ["market", "date"], ["fetched_at", "delivery_id"], cols)
    if full:
        last = incoming.groupBy("market").agg(F.max(F.struct("fetched_at", "delivery_id")).alias("_last"))
        merged = merged.join(last, "market").where(F.struct("fetched_at", "delivery_id") == F.col("_last")).drop("_last")
    return merged.select("market", "date", "gsci_close", "flat_close", "fetched_at", "delivery_id")


def upsert_prices(quotes: DataFrame, markets: DataFrame, stored: DataFrame | None = None, full: bool = False,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Apply vendor deliveries to the daily closes table (see ``merge_closes``)."""
    return merge_closes(stored, delivered_closes(scan_price_history(quotes, markets, start, end)), full)


def union_calendar(closes: DataFrame) -> DataFrame:
    """Dates per market on which a merged index or flat close exists."""
    return closes.where(F.col("gsci_close").isNotNull() | F.col("flat_close").isNotNull()).select("market", "date").distinct()


def _by_market() -> Window:
    return Window.partitionBy("market")


def align_price_series(closes: DataFrame) -> DataFrame:
    """Merged index and flat closes on the union of their dates, gaps left NULL.

    Markets with no index close at all are dropped.  The test is a window count over
    the market, which shares its exchange with the volatility windows that follow.
    """
    has_index = F.count("gsci_close").over(_by_market()) > 0
    return closes.select("market", "date", "gsci_close", "flat_close").withColumn("_has_index", has_index).where("_has_index").drop("_has_index")


def with_volatility(aligned: DataFrame, windows: Sequence[int] = VOL_WINDOWS) -> DataFrame:
    """Add ``rv_<w>`` columns computed on the index's own dates.

    Returns are taken between consecutive non-NULL index closes however many days
    apart; rows without an index close get NULL volatility.  The two halves are
    unioned rather than joined, so no second shuffle is needed.
    """
    order = Window.partitionBy("market").orderBy("date")
    idx = aligned.where(F.col("gsci_close").isNotNull())
    ret = log_return(F.col("gsci_close"), F.lag("gsci_close").over(order))
    idx = add_rolling_vol(idx.withColumn("_r", ret), "_r", ["market"], "date", {f"rv_{w}": w for w in windows})
    idx = idx.select(*aligned.columns, *[f"rv_{w}" for w in windows])
    rest = aligned.where(F.col("gsci_close").isNull()).select(*aligned.columns, *[F.lit(None).cast("double").alias(f"rv_{w}") for w in windows])
    return idx.unionByName(rest)


def changed_closes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Days (market, date) whose closes differ between the ``stored`` prices and the ``merged`` closes, or that one lacks."""
    closes = F.struct("gsci_close", "flat_close")
    old, new = stored.select("market", "date", closes.alias("_old")), merged.select("market", "date", closes.alias("_new"))
    return old.join(new, ["market", "date"], "full").where(~F.col("_old").eqNullSafe(F.col("_new"))).select("market", "date")


def update_prices(stored: DataFrame, closes: DataFrame, changed: DataFrame, windows: Sequence[int] = VOL_WINDOWS) -> DataFrame:
    """The prices table over ``closes``, computed anew only from each market's first ``changed`` day on.

    ``stored`` is the prices table before the change; its earlier rows stay as they are.
    Volatility reaches back as many returns as its longest window has, so the rows that are
    computed anew start with that many earlier index closes and one more.  A market that has
    no stored rows is computed whole, and one whose last index close was withdrawn goes.
    """
    first = changed.groupBy("market").agg(F.min("date").alias("_first"))
    known = stored.select("market", F.lit(True).alias("_known")).distinct()
    first = first.join(known, "market", "left").select("market", F.when(F.col("_known"), F.col("_first")).otherwise(F.lit("0001-01-01").cast("date")).alias("_first"))
    with_index = closes.where("gsci_close is not null").select("market").distinct()

    kept = stored.join(first, "market", "left").where("_first is null or date < _first").select(stored.columns)
    anew = prices_from(closes, first, windows).select(stored.columns)
    return kept.unionByName(anew).join(with_index, "market", "left_semi")


def prices_from(closes: DataFrame, first: DataFrame, windows: Sequence[int] = VOL_WINDOWS) -> DataFrame:
    """The price rows from each market's day ``_first`` on, for the markets in ``first`` (market, _first)."""
    touched = closes.join(first, "market").select("market", "date", "gsci_close", "flat_close", "_first")
    lead = touched.where("date < _first and gsci_close is not null")
    back = F.row_number().over(Window.partitionBy("market").orderBy(F.desc("date")))
    lead = lead.withColumn("_back", back).where(F.col("_back") <= max(windows) + 1).drop("_back")
    return with_volatility(touched.where("date >= _first").unionByName(lead), windows).where("date >= _first").drop("_first")


def log_returns(aligned: DataFrame) -> DataFrame:
    """Log return of each index close against the previous available index close."""
    order = Window.partitionBy("market").orderBy("date")
    idx = aligned.where(F.col("gsci_close").isNotNull())
    return idx.select("market", "date", "gsci_close", log_return(F.col("gsci_close"), F.lag("gsci_close").over(order)).alias("log_return"))


def realised_vol(aligned: DataFrame, windows: Sequence[int] = VOL_WINDOWS) -> DataFrame:
    """Long form of the volatility: one row per (market, index date, window)."""
    vols = with_volatility(aligned, windows).where(F.col("gsci_close").isNotNull())
    pairs = F.array(*[F.struct(F.lit(w).alias("win"), F.col(f"rv_{w}").alias("rv")) for w in windows])
    return vols.select("market", "date", F.inline(pairs))


def build_prices(quotes: DataFrame, markets: DataFrame, stored: DataFrame | None = None, full: bool = False,
                 windows: Sequence[int] = VOL_WINDOWS) -> DataFrame:
    """The prices table: merged closes per (market, date) with volatility over ``windows``.

    With ``stored`` closes, deliveries are upserted into them first and volatility is
    computed over the merged history.
    """
    closes = upsert_prices(quotes, markets, stored, full)
    return with_volatility(align_price_series(closes), windows)


def custom_window_vol(prices: DataFrame, w: int) -> DataFrame:
    """Volatility over ``w`` rows of the aligned calendar, index gaps counting as missing.

    A day without an index close blanks the two returns around it, so the next
    ``w + 1`` volatilities are NULL.
    """
    order = Window.partitionBy("market").orderBy("date")
    ret = log_return(F.col("gsci_close"), F.lag("gsci_close").over(order))
    return add_rolling_vol(prices.withColumn("_r", ret), "_r", ["market"], "date", {"rv_win": w}).drop("_r")


def attach_lot_multiplier(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Each price row with its market's lot multiplier, NULL when unknown."""
    lots = markets.select("market", "lot")
    return prices.join(lots, "market", "left")


def nominal_value(flat_close: Column, lot: Column) -> Column:
    """Value of one lot at the flat price, rounded half away from zero."""
    return round_half_away(flat_close * lot)


def var_per_lot(flat_close: Column, lot: Column, rv: Column) -> Column:
    """Annual VaR per lot: lot value times volatility in percent, rounded half away."""
    return round_half_away(flat_close * lot * rv / 100.0)


def with_lot_values(prices_with_lot: DataFrame, windows: Sequence[int] = VOL_WINDOWS) -> DataFrame:
    """Add ``nominal_value`` and ``var_<w>`` to price rows that carry ``lot``."""
    fc, lot = F.col("flat_close"), F.col("lot")
    return prices_with_lot.withColumns(
        {"nominal_value": nominal_value(fc, lot), **{f"var_{w}": var_per_lot(fc, lot, F.col(f"rv_{w}")) for w in windows}}
    )


def daily_var(annual_var: Column) -> Column:
    """Daily VaR from annual VaR, unrounded."""
    return annual_var / SQRT_TRADING_DAYS


def price_revisions(quotes: DataFrame) -> DataFrame:
    """Instrument days whose close differs between deliveries.

    Per (symbol, trade_date) with at least two distinct non-NULL closes: deliveries
    carrying the pair, distinct closes, the first delivered non-NULL close and the
    close of the latest delivery (possibly NULL).  Exact repeats count once.
    """
    q = quotes.select("delivery_id", "fetched_at", "symbol", "trade_date", nan_to_null("close").alias("close"))
    ver = F.struct("fetched_at", "delivery_id")
    g = q.groupBy("symbol", "trade_date").agg(
        F.count_distinct("delivery_id").alias("n_deliveries"),
        F.count_distinct("close").alias("n_values"),
        F.min_by("close", F.when(F.col("close").isNotNull(), ver)).alias("first_close"),
        F.max_by("close", ver).alias("last_close"),
    )
    return g.where(F.col("n_values") >= 2)
