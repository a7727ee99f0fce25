"""Formatting and parsing of the unpadded time labels and keys used for counts in the serving stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats: day label "2024-3-5", hour label "2024-3-5 6:00", day key "tag-----2024-3-5".
DAY_KEY_SEPARATOR = "-----"
_DAY = r"[1-9]\d\d\d-[1-9]\d?-[1-9]\d?"
_TIME_OF_DAY = r"(?:1?\d|2[0-3]):00"


def day_label(day: Column | str) -> Column:
    """Format a date or timestamp as a day label."""
    hyphen = F.lit("-")
    return F.concat(F.year(day), hyphen, F.month(day), hyphen, F.day(day))


def time_of_day(timestamp: Column | str) -> Column:
    """Format a timestamp's hour of day, such as ``6:00``."""
    return F.concat(F.hour(timestamp), F.lit(":00"))


def join_hour_label(day: Column | str, time: Column | str) -> Column:
    """Concatenate a day label and a time of day into an hour label."""
    return F.concat(day, F.lit(" "), time)


def hour_label(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as an hour label."""
    return join_hour_label(day_label(timestamp), time_of_day(timestamp))


def day_of_hour_label(label: Column | str) -> Column:
    """Extract the day label from an hour label."""
    return F.substring_index(label, " ", 1)


def parse_day_label(label: Column) -> Column:
    """Parse a day label; return null unless it matches the format exactly and is a valid date."""
    return F.when(label.rlike(rf"^{_DAY}\z"), label.try_cast("date"))


def parse_hour_label(label: Column) -> Column:
    """Parse an hour label; return null unless it matches the format exactly and is a valid timestamp."""
    return F.when(
        label.rlike(rf"^{_DAY} {_TIME_OF_DAY}\z"), label.try_cast("timestamp_ntz")
    )


def day_key(keyword: Column | str, day: Column | str) -> Column:
    """Build the document key for ``keyword`` and the day label ``day``."""
    return F.concat(keyword, F.lit(DAY_KEY_SEPARATOR), day)


def split_day_key(key: Column) -> tuple[Column, Column]:
    """Split a key into keyword and day label at its last separator; both are null if there is no separator."""
    day = F.when(
        key.contains(DAY_KEY_SEPARATOR), F.substring_index(key, DAY_KEY_SEPARATOR, -1)
    )
    return F.left(key, F.length(key) - F.length(day) - len(DAY_KEY_SEPARATOR)), day
