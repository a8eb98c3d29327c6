"""Date and time parsing and formatting. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def date_prefix(start_time: Column) -> Column:
    """Return the date portion (first ten characters) of a start time string."""
    return substring(start_time, 1, 10)


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date in ASCII digits, returning null if it is invalid.

    The pattern is checked first because a plain cast also accepts ``2019-1-5``, padding and year 0.
    """
    return when(text.rlike(rf"\A(?!0000){DAY_PATTERN}\z"), text.try_cast("date"))


def start_day(start_time: Column) -> Column:
    """Return the device-local date. The time and UTC offset are ignored, not applied."""
    return parse_iso_date(date_prefix(start_time))


def parse_date_lenient(start_time: Column) -> Column:
    """Parse the date from a start time in any known device format, returning null if none matches.

    Leading spaces are ignored and full-width digits are normalized to ASCII. A string of exactly
    13 digits is treated as epoch milliseconds in UTC.
    """
    text = translate(ltrim(start_time), "０１２３４５６７８９", "0123456789")

    def extract_date(pattern: str, groups: tuple[int, int, int]) -> Column:
        year, month, day = (
            regexp_extract(text, rf"\A{pattern}(?![0-9])", group) for group in groups
        )
        return parse_iso_date(
            concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0"))
        )

    return coalesce(
        extract_date(r"([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})", (1, 3, 4)),
        extract_date(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", (3, 2, 1)),
        when(
            text.rlike(r"\A[0-9]{13}\z"),
            utc_day(timestamp_millis(text.try_cast("long"))),
        ),
    )


def start_year(start_time: Column) -> Column:
    return F.year(start_day(start_time))


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse ``text`` as an integer, returning null for anything else, including decimals and padded values."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def seconds_since_midnight(text: Column, position: int) -> Column:
    """Convert the ``HH:mm:ss`` substring at the 1-based ``position`` to seconds since midnight."""
    hours, minutes, seconds = (
        substring(text, position + 3 * i, 2).try_cast("int") for i in range(3)
    )
    return hours * 3600 + minutes * 60 + seconds


def start_epoch_seconds(start_time: Column) -> Column:
    """Return the device-local time as epoch seconds, or null if the date or time is invalid."""
    midnight = unix_date(start_day(start_time)).cast("long") * SECONDS_PER_DAY
    return when(
        start_time.rlike(rf"\A{DAY_PATTERN}[T ]{CLOCK_PATTERN}"),
        midnight + seconds_since_midnight(start_time, 12),
    )


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert ``instant`` to UTC wall-clock time, as a timestamp without time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_day(instant: Column) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(instant), SECONDS_PER_DAY * MICROS_PER_SECOND).cast("int")
    )


def format_year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def format_epoch_seconds(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return to_utc_timestamp_ntz(timestamp_seconds(seconds)).cast("string")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down even for negative values such as pre-1970 timestamps."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
