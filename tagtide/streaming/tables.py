"""Tables that a stream updates incrementally by writing only each micro-batch's changes.

Each micro-batch is stored as one load, so a replay overwrites it. To limit the number of loads, they are
compacted every ``FOLD_AFTER`` micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.counts import count_mentions
from tagtide.operators.ordering import get_latest_per_key
from tagtide.storage.table import LoadTable, with_load_id
from tagtide.storage.tiers import CountTier

FOLD_AFTER = 100

Transform = Callable[[DataFrame], DataFrame]
Fold = Callable[[list[str], str], None]


class BatchLoads:
    """Manages load IDs and compaction for a stream's micro-batches in a table.

    ``fold`` compacts completed loads into a given target load, whose ID sorts before the stream's other loads.
    If it is omitted, completed loads are concatenated unchanged and never rewritten.
    """

    def __init__(self, table: LoadTable, name: str = "batch", fold: Fold | None = None):
        self._table = table
        self._name = name
        self._fold = fold or self._put_together

    def load_id(self, batch_id: int) -> str:
        """Return the load ID for a micro-batch. IDs sort in batch order."""
        return f"{self._name}.{batch_id:012d}"

    def begin(self, batch_id: int) -> str:
        """Compact earlier loads if there are too many, and return the load ID for this micro-batch.

        Compaction replaces files, so call this before reading the table for the micro-batch.
        """
        current_id = self.load_id(batch_id)
        completed_ids = [
            load_id
            for load_id in self._table.loads()
            if self.load_id(0) <= load_id < current_id
        ]
        if len(completed_ids) >= FOLD_AFTER:
            self._fold(completed_ids, f"{self._name}-folded")
        return current_id

    def _put_together(self, load_ids: list[str], target_id: str) -> None:
        target_id = f"{target_id}-{load_ids[-1]}"
        with self._table.change() as state:
            state.withdraw(load_ids)
            state.loads.update(
                self._table.write(
                    [target_id], with_load_id(self._table.read(load_ids), target_id)
                )
            )


class LiveCounts:
    """Adds each micro-batch's mentions to the hourly counts of a tier."""

    def __init__(self, tier: CountTier, name: str = "batch"):
        self.tier = tier
        self.loads = BatchLoads(tier.table, name, tier.fold)

    def add(self, batch_id: int, mentions: DataFrame) -> DataFrame:
        """Write the micro-batch's hourly counts and return them as read back from storage."""
        load_id = self.loads.begin(batch_id)
        self.tier.add(load_id, count_mentions(mentions, "keyword", "hour_start"))
        return self.tier.loaded(load_id)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as each micro-batch's upserts and tombstones.

    Rows are partitioned by ``part_by``, a function of the keys, and sorted by ``sort_by`` so that updates can skip
    most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        part_by: Column | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._table = LoadTable(
            spark, root, f"{schema}, removed BOOLEAN", part_by, sort_by or keys
        )
        self._keys = list(keys)
        self._loads = BatchLoads(self._table, fold=self._fold)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._standing(self._table.read()).drop("removed", "load_id")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which must not be derived from this table."""
        self._table.put(
            self._loads.begin(batch_id), df.withColumn("removed", F.lit(False))
        )

    def revise(
        self,
        batch_id: int,
        scope: Transform,
        transform: Transform,
        parts: Collection[object] | None = None,
    ) -> None:
        """Replace the rows in ``scope`` with the result of applying ``transform`` to their pre-batch snapshot.

        ``scope`` filters the stored changes before they are merged, and must keep a key's latest change whenever it
        keeps an earlier one. ``parts`` optionally limits the partitions read. Only changed rows are written.
        """
        load_id = self._loads.begin(batch_id)
        partition_filter = bool if parts is None else set(map(str, parts)).__contains__
        existing_df = self._standing(
            scope(self._table.read(without=[load_id], parts=partition_filter))
        ).drop("removed", "load_id")
        values = F.struct(
            *(name for name in existing_df.columns if name not in self._keys)
        )
        before_df = existing_df.select(*self._keys, values.alias("old"))
        after_df = transform(existing_df).select(*self._keys, values.alias("new"))
        changed_df = before_df.join(after_df, self._keys, "full").filter(
            "old IS DISTINCT FROM new"
        )
        self._table.put(
            load_id,
            changed_df.selectExpr(*self._keys, "new.*", "new IS NULL AS removed"),
        )

    def _fold(self, load_ids: list[str], target_id: str) -> None:
        with self._table.change() as state:
            state.withdraw(load_ids)
            snapshot_df = self._standing(self._table.read([target_id, *load_ids]))
            state.loads.update(
                self._table.write([target_id], with_load_id(snapshot_df, target_id))
            )

    def _standing(self, changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, self._keys, ["load_id"]).filter(
            "NOT removed"
        )
