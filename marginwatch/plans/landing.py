"""The notice landing folder: file names, pruning, pending downloads and coverage.

Calendars are generated per venue with ``sequence`` and ``explode``; a venue's
calendar is bounded by its span of days, so no step grows faster than the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions import file_name_date, file_name_venue, is_weekday, notice_file_name, years_before

# Default run date and the first day of the notice history.
DEFAULT_AS_OF = "2027-01-08"
HISTORY_START = "2015-01-01"


def parse_file_dates(landed: DataFrame) -> DataFrame:
    """Venue and publication date of every landed file; NULL for other names."""
    d = file_name_date("file_name")
    return landed.select(
        "file_name",
        d.isNotNull().alias("matches"),
        file_name_venue("file_name").alias("venue"),
        d.alias("file_date"),
        F.when(d.isNotNull(), is_weekday(d)).alias("is_weekday"),
        "size_bytes",
        "landed_at",
    )


def notice_files(landed: DataFrame) -> DataFrame:
    """Landed files whose name is a dated notice file name."""
    return parse_file_dates(landed).where("matches")


def prune_files_by_date(landed: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 10) -> DataFrame:
    """Notice files whose name date is on or after ``as_of`` minus ``years`` years.

    Only the name date counts, never the landing time or the contents.
    """
    floor = years_before(F.to_date(F.lit(as_of)), years)
    return notice_files(landed).where(F.col("file_date") >= floor).select("file_name", "file_date", "size_bytes", "landed_at")


def pending_file_dates(landed: DataFrame, as_of: str = DEFAULT_AS_OF, full: bool = False, years: int | None = None,
                       history_start: str = HISTORY_START) -> DataFrame:
    """Per venue, the weekdays whose notice file still has to be fetched.

    From the day after the venue's newest file (``history_start`` with ``full``), but
    not before ``as_of`` minus ``years`` years, up to ``as_of`` inclusive, without a
    file.  Empty files count as present; there is no holiday calendar.
    """
    files = notice_files(landed).select("venue", F.col("file_date").alias("date"))
    day = F.to_date(F.lit(as_of))
    per_venue = files.groupBy("venue").agg(F.max("date").alias("_newest"))
    start = F.to_date(F.lit(history_start)) if full else F.date_add("_newest", 1)
    if years is not None:
        start = F.greatest(start, years_before(day, years))
    span = per_venue.select("venue", start.alias("_start")).where(F.col("_start") <= day)
    days = span.select("venue", F.explode(F.sequence("_start", day)).alias("date")).where(is_weekday("date"))
    pending = days.join(files, ["venue", "date"], "left_anti")
    return pending.select("venue", "date", notice_file_name("venue", "date").alias("file_name"))


def notice_file_coverage(landed: DataFrame) -> DataFrame:
    """Per venue and year: files landed, empty, dated on weekends, missing weekdays, delay."""
    files = notice_files(landed).withColumn("year", F.year("file_date"))
    stats = files.groupBy("venue", "year").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes") == 0, True)).alias("empty_files"),
        F.count(F.when(~F.col("is_weekday"), True)).alias("weekend_files"),
        F.max(F.datediff(F.to_date("landed_at"), F.col("file_date"))).alias("max_delay_days"),
    )
    dated = files.select("venue", F.col("file_date").alias("date"))
    span = dated.groupBy("venue").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    weekdays = span.select("venue", F.explode(F.sequence("_first", "_last")).alias("date")).where(is_weekday("date"))
    missing = (
        weekdays.join(dated, ["venue", "date"], "left_anti")
        .groupBy("venue", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("missing_weekdays"))
    )
    return stats.join(missing, ["venue", "year"], "left").select(
        "venue", "year", "files", "empty_files", "weekend_files",
        F.coalesce(F.col("missing_weekdays"), F.lit(0)).cast("long").alias("missing_weekdays"),
        "max_delay_days",
    )
