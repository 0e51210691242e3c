"""Column helpers shared by the jobs; every helper returns a Spark ``Column``."""

from marginwatch.functions.dates import (
    file_name_date,
    file_name_venue,
    is_weekday,
    notice_file_name,
    parse_notice_date,
    years_before,
)
from marginwatch.functions.numbers import (
    nan_to_null,
    parse_rate,
    round_half_away,
    round_half_even,
    SQRT_TRADING_DAYS,
    TRADING_DAYS,
)
from marginwatch.functions.text import contract_code, is_digits, trim_ws

__all__ = [
    "contract_code",
    "file_name_date",
    "file_name_venue",
    "is_digits",
    "is_weekday",
    "nan_to_null",
    "notice_file_name",
    "parse_notice_date",
    "parse_rate",
    "round_half_away",
    "round_half_even",
    "SQRT_TRADING_DAYS",
    "TRADING_DAYS",
    "trim_ws",
    "years_before",
]
