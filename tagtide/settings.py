"""Load job settings, stored in a JSON file."""

from __future__ import annotations

import json
import posixpath
from dataclasses import asdict, dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.times import time_format_to_regex
from tagtide.operators.posts import LANGUAGE
from tagtide.sources.archives import ArchiveFolder, read_manifest
from tagtide.storage.folder import Folder
from tagtide.storage.tiers import DayTier, HistoryTier, Tiers, WeekTier


@dataclass(frozen=True)
class Settings:
    """Input paths, output paths and logical run time for a job. Jobs never read the system clock.

    ``load_id`` identifies the input being loaded: rerunning a job with the same ID replaces that load.
    ``shards`` is a flat directory of JSON shards, which staging populates from ``manifest`` and ``archives``.
    ``searches`` is a Parquet table of search requests. ``time_format`` is an optional ``strftime`` format for
    feeds that do not use the default timestamp format.
    """

    as_of: datetime
    load_id: str
    history_tier: str
    week_tier: str
    day_tier: str
    shards: str | None = None
    manifest: str | None = None
    archives: str | None = None
    searches: str | None = None
    language: str = LANGUAGE
    time_format: str | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo or self.as_of != self.as_of.replace(
            minute=0, second=0, microsecond=0
        ):
            raise ValueError(
                f"as_of must be a full hour without a time zone, not {self.as_of}"
            )
        if self.time_format is not None:
            time_format_to_regex(self.time_format)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Settings:
        """Load settings from a JSON file on any file system accessible to the session."""
        parent_dir, file_name = posixpath.split(path)
        text = Folder(spark, parent_dir or ".").read_text(file_name)
        if text is None:
            raise FileNotFoundError(path)
        values = json.loads(text)
        if unknown_keys := values.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        if "as_of" in values:
            values["as_of"] = datetime.fromisoformat(values["as_of"])
        return cls(**values)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings to a JSON file that :meth:`load` can read."""
        parent_dir, file_name = posixpath.split(path)
        Folder(spark, parent_dir or ".").write_text(
            file_name, json.dumps(asdict(self), indent=2, default=datetime.isoformat)
        )

    def location(self, name: str) -> str:
        """Return the required input path setting ``name``, raising ``ValueError`` if it is unset."""
        if getattr(self, name) is None:
            raise ValueError(f"this job needs the setting {name!r}")
        return getattr(self, name)

    def downloads(self, spark: SparkSession) -> tuple[DataFrame, ArchiveFolder]:
        """Return the archives listed in the manifest and their download directory."""
        return read_manifest(spark, self.location("manifest")), ArchiveFolder(
            spark, self.location("archives")
        )

    def tiers(self, spark: SparkSession) -> Tiers:
        """Return the history, week and day tiers at their configured paths."""
        return Tiers(
            HistoryTier(spark, self.history_tier),
            WeekTier(spark, self.week_tier),
            DayTier(spark, self.day_tier),
        )
