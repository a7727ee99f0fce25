"""Folders with atomic commits that stay consistent if a job is interrupted.

Every write goes to a new subfolder, and data files are immutable. A small catalogue lists the active subfolders;
writing it commits a change atomically. Commits alternate between two catalogue files, so a partial write leaves
the previous version readable. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from tagtide.storage.folder import Folder

_log = logging.getLogger(__name__)

CATALOGUE_FILES = ("_catalogue-0.json", "_catalogue-1.json")
WRITE_PREFIX = "data"


@dataclass
class Catalogue:
    """Versioned metadata: ``loads`` maps load ID to partition to folder, and ``notes`` holds caller-defined values."""

    version: int = 0
    loads: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def withdraw(self, load_ids: Collection[str]) -> None:
        """Remove the given loads, ignoring unknown IDs."""
        for load_id in load_ids:
            self.loads.pop(load_id, None)

    def keep_days(self, first_day: date, last_day: date = date.max) -> None:
        """Drop partitions outside the inclusive date range. The table must be partitioned by day."""
        for load_id, partitions in self.loads.items():
            self.loads[load_id] = {
                day: folder
                for day, folder in partitions.items()
                if str(first_day) <= day <= str(last_day)
            }

    def folders(self) -> set[str]:
        """Return all folders referenced by the catalogue."""
        return {
            folder
            for partitions in self.loads.values()
            for folder in partitions.values()
        }


class CataloguedFolder:
    """Manages the catalogue under ``root`` and its active and obsolete data folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)
        self._spark = spark

    def catalogue(self) -> Catalogue:
        """Read the latest committed catalogue, or return an empty one if there is none."""
        catalogues = [Catalogue()]
        for name in CATALOGUE_FILES:
            with suppress(json.JSONDecodeError):
                catalogues.append(
                    Catalogue(**json.loads(self.root.read_text(name) or ""))
                )
        return max(catalogues, key=lambda catalogue: catalogue.version)

    @contextmanager
    def change(self) -> Iterator[Catalogue]:
        """Atomically commit the catalogue changes made in a ``with`` block, then release unreferenced folders."""
        catalogue = self.catalogue()
        previous_folders = catalogue.folders()
        try:
            yield catalogue
            catalogue.version += 1
            self.root.write_text(
                CATALOGUE_FILES[catalogue.version % 2], json.dumps(asdict(catalogue))
            )
        finally:
            # After a failure, only the persisted catalogue shows whether the commit succeeded.
            for folder in self._unused(previous_folders | catalogue.folders()):
                self.root.release(folder)
        _log.info(
            "%s is at version %d, with %d loads",
            self.root.uri,
            catalogue.version,
            len(catalogue.loads),
        )

    def obsolete(self) -> list[str]:
        """List unreferenced folders left by earlier runs. They are safe to delete between jobs."""
        stored_folders = {
            *self.root.matching(f"{WRITE_PREFIX}-*"),
            *self.root.matching(f"{WRITE_PREFIX}-*/load=*/part=*"),
        }
        return [
            f"{self.root.uri}/{folder}"
            for folder in sorted(self._unused(stored_folders))
        ]

    def _unused(self, folders: set[str]) -> set[str]:
        """Return the unreferenced ``folders``, collapsed to their top-level folder if nothing in it is referenced."""
        referenced = self.catalogue().folders()
        active_roots = {_top_level_folder(folder) for folder in referenced}
        return {
            (
                folder
                if _top_level_folder(folder) in active_roots
                else _top_level_folder(folder)
            )
            for folder in folders - referenced - active_roots
        }


def _top_level_folder(folder: str) -> str:
    return folder.partition("/")[0]
