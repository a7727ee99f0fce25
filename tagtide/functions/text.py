"""Helpers for keywords, search terms and the names of archives and shards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"

# Archives are named "<source>_yyyy_MM_dd.tar", and staged shard names are prefixed with the archive's stem.
_ARCHIVE_EXTENSION = ".tar"
_ARCHIVE_NAME = r"(?s)^(.+)_(\d{4}_\d\d_\d\d)\.tar\z"
_DATE_IN_NAME = r"_(\d{4}_\d\d_\d\d)"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def hashtag_text(hashtag: Column) -> Column:
    """Extract the unmodified keyword from a hashtag struct, or an array of keywords from an array of structs."""
    return hashtag.getField("text")


def clean_search_term(term: Column | str) -> Column:
    """Normalise a search term by trimming spaces, removing a leading ``#`` and lowercasing it."""
    return F.lower(F.regexp_replace(F.trim(term), "^#", ""))


def path_to_flat_name(path: Column | str) -> Column:
    """Flatten a relative path into a file name by replacing slashes with underscores."""
    return F.translate(path, "/", "_")


def flat_shard_name(archive_name: Column | str, member_path: Column | str) -> Column:
    """Build a shard's flat file name from its archive's stem and its path within the archive."""
    stem = F.left(archive_name, F.length(archive_name) - len(_ARCHIVE_EXTENSION))
    return F.concat(stem, F.lit("_"), path_to_flat_name(member_path))


def extract_archive_source(archive_name: Column | str) -> Column:
    """Extract the source from an archive name; return null if the name does not match the expected format."""
    return F.nullif(F.regexp_extract(archive_name, _ARCHIVE_NAME, 1), F.lit(""))


def archive_day(archive_name: Column | str) -> Column:
    """Extract the date from an archive name; return null if the name format or the date is invalid."""
    return _parse_underscored_date(F.regexp_extract(archive_name, _ARCHIVE_NAME, 2))


def extract_shard_day(shard_name: Column | str) -> Column:
    """Extract the first date from a shard name; return null if it is missing or invalid."""
    return _parse_underscored_date(F.regexp_extract(shard_name, _DATE_IN_NAME, 1))


def _parse_underscored_date(text: Column) -> Column:
    return F.when(
        ~text.startswith("0000"), F.translate(text, "_", "-").try_cast("date")
    )
