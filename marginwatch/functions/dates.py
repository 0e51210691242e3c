"""Date helpers: notice dates, notice file names, calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Notice effective dates: day of one or two digits, an English month abbreviation in
# any letter case, and a two-digit year, e.g. '05-Jan-24' or '5-JAN-24'.
_NOTICE_DATE = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"

# Two-digit years from 69 on belong to the 1900s; Spark's ``yy`` reads every
# two-digit year into 2000-2099, so those dates are moved back a century.
_CENTURY_PIVOT_YEAR = 2069

# Notice file names: MARGINSCAN_<venue>_<YYYYMMDD>.CSV, upper-case extension.
NOTICE_FILE_PATTERN = r"^MARGINSCAN_([^_/]+)_([0-9]{8})\.CSV$"
NOTICE_FILE_PREFIX = "MARGINSCAN_"
NOTICE_FILE_SUFFIX = ".CSV"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_notice_date(col: Column | str) -> Column:
    """Parse 'd-Mon-yy' text to a date, or NULL when the text is not a real date.

    The month abbreviation may be in any letter case; years 69 to 99 are 1969 to
    1999.  ISO dates, impossible days such as '31-Jun-23', blanks and NULL give NULL.
    Spark's own parser does the calendar check, guarded by the exact shape.
    """
    c = _c(col)
    parsed = F.try_to_date(c, "d-MMM-yy")
    fixed = F.when(F.year(parsed) >= _CENTURY_PIVOT_YEAR, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(c.rlike(_NOTICE_DATE), fixed)


def file_name_venue(col: Column | str) -> Column:
    """Venue token of a notice file name, NULL when the name is not a dated notice file."""
    c = _c(col)
    return F.when(file_name_date(c).isNotNull(), F.regexp_extract(c, NOTICE_FILE_PATTERN, 1))


def file_name_date(col: Column | str) -> Column:
    """Publication date of a notice file name, NULL unless the name matches exactly."""
    c = _c(col)
    return F.when(
        c.rlike(NOTICE_FILE_PATTERN),
        F.try_to_date(F.regexp_extract(c, NOTICE_FILE_PATTERN, 2), "yyyyMMdd"),
    )


def notice_file_name(venue: Column | str, date: Column | str) -> Column:
    """File name a venue's notice file for ``date`` carries."""
    return F.concat(F.lit(NOTICE_FILE_PREFIX), _c(venue), F.lit("_"), F.date_format(_c(date), "yyyyMMdd"), F.lit(NOTICE_FILE_SUFFIX))


def is_weekday(col: Column | str) -> Column:
    """True for Monday to Friday (``weekday`` counts Monday as 0)."""
    return F.weekday(_c(col)) < 5


def years_before(col: Column | str, years: int | Column) -> Column:
    """The date ``years`` years earlier; 29 February becomes 28 February."""
    n = years if isinstance(years, Column) else F.lit(int(years))
    return F.add_months(_c(col), n * -12)
