"""Helpers for the object keys and contents of the logs that the cluster stores for each job run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    format_string,
    get,
    left,
    length,
    lit,
    replace,
    split,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
)

from forcelake.functions.dates import (
    CLOCK_PATTERN,
    SECONDS_PER_DAY,
    seconds_since_midnight,
)

# Object key of a driver log. The placeholders are application ID, job run ID and log type.
LOG_KEY_FORMAT = "logs/applications/%s/jobs/%s/SPARK_DRIVER/%s.gz"

# Valid yy/MM/dd dates in 2000-2099: days 1-28, days 29-30 except in February, day 31 in long months, and leap days.
_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])/(?:29|30)|(?:0[13578]|1[02])/31"
_DATE_PATTERN = (
    f"(?:[0-9]{{2}}/(?:{_MONTH_DAY_PATTERN})|(?:[02468][048]|[13579][26])/02/29)"
)
ENTRY_HEADER_PATTERN = (
    rf"\A{_DATE_PATTERN} {CLOCK_PATTERN} (?:INFO|WARN|ERROR) [A-Za-z]+: "
)

_KEY_PATTERN = r"\A" + LOG_KEY_FORMAT.replace(".", r"\.").replace("%s", "[^/]+") + r"\z"
_TIMESTAMP_LENGTH = len("yy/MM/dd HH:mm:ss ")


def build_log_key(
    application_id: Column, job_run_id: Column, log_type: Column | str
) -> Column:
    """Build the object key of a job run's driver log, returning null if either ID is null."""
    has_ids = application_id.isNotNull() & job_run_id.isNotNull()
    return when(
        has_ids,
        format_string(LOG_KEY_FORMAT, application_id, job_run_id, lit(log_type)),
    )


def is_driver_log(key: Column) -> Column:
    return key.rlike(_KEY_PATTERN)


def parse_log_key(key: Column) -> dict[str, Column]:
    """Extract the application ID, job run ID and log type from a driver log's object key."""
    segments = split(key, "/")
    file_name = get(segments, 6)
    return {
        "application_id": get(segments, 2),
        "job_run_id": get(segments, 4),
        "log_type": left(file_name, length(file_name) - len(".gz")),
    }


def normalize_line_endings(body: Column) -> Column:
    return replace(replace(body, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_lines(body: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing newline does not produce an extra empty line."""
    lines = split(normalize_line_endings(body), "\n")
    is_last_empty = (body == "") | body.endswith("\n") | body.endswith("\r")
    return F.slice(lines, 1, array_size(lines) - is_last_empty.cast("int"))


def has_line_starting_with(body: Column, prefix: str) -> Column:
    return (
        body.startswith(prefix)
        | body.contains("\n" + prefix)
        | body.contains("\r" + prefix)
    )


def has_entry_header(line: Column) -> Column:
    """Return whether a line starts with ``yy/MM/dd HH:mm:ss LEVEL Logger: `` and the date and time are valid."""
    return line.rlike(ENTRY_HEADER_PATTERN)


def parse_entry_timestamp(line: Column) -> Column:
    """Parse the UTC timestamp in a log entry's header, returning null if the date is invalid."""
    date = concat(
        lit("20"), replace(substring(line, 1, 8), lit("/"), lit("-"))
    ).try_cast("date")
    return timestamp_seconds(
        unix_date(date).cast("long") * SECONDS_PER_DAY
        + seconds_since_midnight(line, 10)
    )


def parse_log_entry(line: Column) -> dict[str, Column]:
    """Extract the level, logger and message from a log entry."""
    header = substring_index(line, ": ", 1)
    level_and_logger = substr(header, lit(_TIMESTAMP_LENGTH + 1))
    return {
        "level": substring_index(level_and_logger, " ", 1),
        "logger": substring_index(level_and_logger, " ", -1),
        "message": substr(line, length(header) + 3),
    }
