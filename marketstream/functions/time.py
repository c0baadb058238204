"""Timestamps on the wire and UTC calendar units, independent of the session zone."""

from pyspark.sql import Column, functions as F

# Date text written by the wire format: 'Mar 3, 2026 1:02:03 PM'; newer writers
# add a comma after the year and put U+202F before AM/PM.
PURCHASE_DATE_PATTERN = "MMM d, yyyy[,] h:mm:ss a"
PURCHASE_DATE_OUTPUT_PATTERN = "MMM d, yyyy h:mm:ss a"
_NARROW_NBSP_BEFORE_MERIDIEM = "\\u202f(?=[AaPp][Mm]\\z)"


def parse_purchase_date(text: Column) -> Column:
    """Parse wire date text as UTC; null when it does not fit the pattern."""
    cleaned = F.regexp_replace(text, _NARROW_NBSP_BEFORE_MERIDIEM, " ")
    return F.try_to_timestamp(F.concat(cleaned, F.lit(" +0000")),
                              F.lit(PURCHASE_DATE_PATTERN + " Z"))


def utc_iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of an instant in UTC, built from epoch seconds,
    so neither the session time zone nor its daylight-saving gaps matter."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    in_day = F.pmod(seconds, F.lit(86400))

    def two(n):
        return F.lpad(n.cast("string"), 2, "0")
    return F.concat(day.cast("string"), F.lit("T"), two(F.floor(in_day / F.lit(3600))),
                    F.lit(":"), two(F.floor(F.pmod(in_day, F.lit(3600)) / F.lit(60))),
                    F.lit(":"), two(F.pmod(in_day, F.lit(60))))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
