"""Post timestamp parsing and time arithmetic.

Every timestamp is a TIMESTAMP_NTZ. Avoid ``date_trunc``, ``date_format`` and ``unix_timestamp`` on these values:
they convert through the session time zone, which shifts times that fall in a daylight saving gap.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamps are formatted like "Tue Mar 05 06:07:09 +0000 2024".
_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_CREATED_AT = rf"^(?:{_WEEKDAYS}) (?:{_MONTHS}) \d\d \d\d:\d\d:\d\d [+-]\d\d\d\d (?!0000)\d\d\d\d\z"

# Regex patterns for the supported strftime directives.
_DIRECTIVES = {
    "%Y": r"(?<year>(?!0000)\d{4})",
    "%m": r"(?<month>\d\d)",
    "%b": rf"(?<month>{_MONTHS})",
    "%d": r"(?<day>\d\d)",
    "%a": rf"(?:{_WEEKDAYS})",
    "%H": r"(?<hour>\d\d)",
    "%M": r"(?<minute>\d\d)",
    "%S": r"(?<second>\d\d)",
    "%f": r"\d{1,9}",
    "%z": r"(?:Z|[+-]\d{4})",
    "%:z": r"(?:Z|[+-]\d\d:\d\d)",
    "%%": "%",
}


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_array_literal(days: Iterable[date]) -> Column:
    """Build an ARRAY<DATE> literal."""
    return F.expr(f"CAST(array({_format_sql_dates(days)}) AS ARRAY<DATE>)")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether ``column`` is in ``days``, using a predicate that allows partition and row group pruning."""
    unique_days = sorted(set(days))
    # Predicate pushdown converts dates to the hybrid Julian/Gregorian calendar, which skips ten days of October 1582.
    if not unique_days or any(day.year == 1582 for day in unique_days):
        return F.array_contains(date_array_literal(unique_days), F.col(column))
    return F.expr(f"{column} IN ({_format_sql_dates(unique_days)})")


def wall_clock_sql(created_at: str) -> str:
    """Return the SQL expression for :func:`wall_clock` with the default feed format."""
    month = f"(instr('{_MONTHS}', substr({created_at}, 5, 3)) + 3) div 4"
    iso = f"concat(substr({created_at}, 27, 4), '-', {month}, '-', substr({created_at}, 9, 11))"
    return f"CASE WHEN {created_at} RLIKE r'{_CREATED_AT}' THEN try_cast({iso} AS TIMESTAMP_NTZ) END"


def wall_clock(created_at: str, time_format: str | None = None) -> Column:
    """Parse the ``created_at`` column as wall-clock time, ignoring the UTC offset; return null if parsing fails.

    Pass ``time_format``, such as ``%Y-%m-%dT%H:%M:%S%:z``, for feeds with a different timestamp format.
    """
    if time_format is None:
        return F.expr(wall_clock_sql(created_at))
    pattern = time_format_to_regex(time_format)
    iso = F.regexp_replace(
        created_at, pattern, "${year}-${month}-${day} ${hour}:${minute}:${second}"
    )
    for month_number, month_name in (
        enumerate(_MONTHS.split("|"), start=1) if "%b" in time_format else ()
    ):
        iso = F.replace(iso, F.lit(month_name), F.lit(str(month_number)))
    return F.when(F.col(created_at).rlike(pattern), iso.try_cast("timestamp_ntz"))


def time_format_to_regex(time_format: str) -> str:
    """Convert a strftime format to a regex. Each field from year to second must appear exactly once."""
    tokens = re.findall(r"%:?.?|[^%]+", time_format)
    if unsupported := [
        token for token in tokens if token.startswith("%") and token not in _DIRECTIVES
    ]:
        raise ValueError(
            f"a time format may use {' '.join(_DIRECTIVES)}, not {unsupported[0]}"
        )
    pattern = "".join(_DIRECTIVES.get(token) or re.escape(token) for token in tokens)
    if any(
        pattern.count(f"(?<{name}>") != 1
        for name in ("year", "month", "day", "hour", "minute", "second")
    ):
        raise ValueError(
            f"the time format {time_format!r} must name each field from year to second once"
        )
    return rf"^{pattern}\z"


def utc_offset(created_at: str) -> Column:
    """Extract the UTC offset of a valid ``created_at`` as an interval, positive when ahead of UTC."""
    hours = f"try_cast(substr({created_at}, 21, 3) AS INT)"
    minutes = f"try_cast(concat(substr({created_at}, 21, 1), substr({created_at}, 24, 2)) AS INT)"
    return F.expr(f"make_dt_interval(0, {hours}, {minutes})")


def day_of(timestamp: str) -> Column:
    """Cast the ``timestamp`` column to a date."""
    return F.expr(f"CAST({timestamp} AS DATE)")


def floor_hour(timestamp: str) -> Column:
    """Truncate the ``timestamp`` column to the hour."""
    return F.expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ))"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(18, 6)")).cast("long")


def period_number(timestamp: str, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains the ``timestamp`` column."""
    return F.expr(
        f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT) div {seconds}"
    )


def hour_number(timestamp: str) -> Column:
    """Return a sequential hour index for the ``timestamp`` column, for range frames and gap detection."""
    return period_number(timestamp, 3600)


def _format_sql_dates(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in days)
