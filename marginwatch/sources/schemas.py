"""Declared schemas of the raw inputs and of the stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Fetch and landing times are stored as UTC wall-clock values; reading them as
# ``TimestampType`` makes them instants, shown in the session time zone.  The jobs
# take calendar days from them in the session time zone, so sessions run in UTC.
S, L, I, D, DT, TS, B = StringType(), LongType(), IntegerType(), DoubleType(), DateType(), TimestampType(), BooleanType()

# Text columns of a notice line, in the order a notice file usually lists them.
NOTICE_TEXT_COLUMNS = [
    "effective_date",
    "commodity_code",
    "contract_name",
    "currency",
    "tier",
    "new_scanning_range",
    "previous_scanning_range",
    "new_applied_margin_rate",
    "previous_applied_margin_rate",
    "percentage_change",
    "margin_units",
    "multiplier",
]

# Header names of a notice file, mapped to column names.
NOTICE_HEADERS = {
    "Effective Date": "effective_date",
    "Logical Commodity Code": "commodity_code",
    "Contract Name": "contract_name",
    "Currency": "currency",
    "Tier": "tier",
    "New Scanning Range": "new_scanning_range",
    "Previous Scanning Range": "previous_scanning_range",
    "New Applied Margin Rate": "new_applied_margin_rate",
    "Previous Applied Margin Rate": "previous_applied_margin_rate",
    "Percentage Change": "percentage_change",
    "Margin Units": "margin_units",
    "Multiplier": "multiplier",
}

NOTICE_LINES = _s(("source_file", S), ("line_no", L), *[(c, S) for c in NOTICE_TEXT_COLUMNS])

VENDOR_QUOTES = _s(
    ("delivery_id", L), ("fetched_at", TS), ("symbol", S), ("trade_date", DT),
    ("close", D), ("settle", D), ("high", D), ("low", D), ("volume", L),
)

MARKETS = _s(("market", S), ("name", S), ("index_symbol", S), ("flat_symbol", S), ("lot", I))

LANDED_FILES = _s(("file_name", S), ("size_bytes", L), ("landed_at", TS))

# margin_scanning: kept notice lines with trimmed raw values.
MARGIN_SCANNING = _s(
    ("source_file", S), ("line_no", L), ("effective_date", S), ("market", S), ("contract_name", S),
    ("currency", S), ("tier", I), ("new_scanning_range", S), ("previous_scanning_range", S),
    ("new_applied_margin_rate", S), ("previous_applied_margin_rate", S), ("percentage_change", S),
    ("margin_units", S), ("multiplier", S),
)

VOL_WINDOWS = (20, 60, 120, 240, 500)

PRICES = _s(
    ("market", S), ("date", DT), ("gsci_close", D), ("flat_close", D),
    *[(f"rv_{w}", D) for w in VOL_WINDOWS],
)

# Daily closes merged from deliveries, with the version that supplied them.
CLOSES = _s(("market", S), ("date", DT), ("gsci_close", D), ("flat_close", D), ("fetched_at", TS), ("delivery_id", L))

MARGIN_VAR = _s(
    ("market", S), ("tier", I), ("date", DT), ("contract", S),
    ("gsci_close", D), ("flat_close", D), *[(f"rv_{w}", D) for w in VOL_WINDOWS],
    ("initial_margin", L), ("nominal_value", L), *[(f"var_{w}", L) for w in VOL_WINDOWS],
    ("model_margin", L),
)

RAW_SCHEMAS = {
    "notice_lines": NOTICE_LINES,
    "vendor_quotes": VENDOR_QUOTES,
    "markets": MARKETS,
    "landed_files": LANDED_FILES,
}
