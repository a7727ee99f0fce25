"""Incrementally loaded Parquet tables. Each change is committed atomically through the table's catalogue."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.storage.catalogue import WRITE_PREFIX, CataloguedFolder
from tagtide.storage.outputs import rebalance_and_sort

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9._-]+")
_DEFAULT_PARTITION = "all"


def with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    """Validate ``load_id`` and add it to ``df`` as a column."""
    return df.withColumn("load_id", F.lit(_validate_load_id(load_id)))


class LoadTable(CataloguedFolder):
    """A table with the columns of ``schema`` plus ``load_id``. Each load is partitioned by ``part_by``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        part_by: Column | None = None,
        sort_by: Sequence[str] = (),
        codec: str = "snappy",
    ):
        super().__init__(spark, root)
        self._empty = spark.createDataFrame([], f"{schema}, load_id STRING").limit(0)
        self._part_by = part_by
        self._sort_by = list(sort_by)
        self._codec = codec

    def loads(self) -> list[str]:
        """Return the sorted load IDs."""
        return sorted(self.catalogue().loads)

    def paths(
        self,
        load_ids: Collection[str] | None = None,
        without: Collection[str] = (),
        parts: Callable[[str], bool] = bool,
    ) -> list[str]:
        """List partition paths for ``load_ids`` (default: all) minus ``without``, filtered by the ``parts`` predicate."""
        stored_loads = self.catalogue().loads
        selected_ids = (
            stored_loads.keys() - set(without)
            if load_ids is None
            else stored_loads.keys() & set(load_ids) - set(without)
        )
        selected_paths = (
            path
            for load_id in selected_ids
            for partition, path in stored_loads[load_id].items()
            if parts(partition)
        )
        return sorted(f"{self.root.uri}/{path}" for path in selected_paths)

    def read(
        self,
        load_ids: Collection[str] | None = None,
        without: Collection[str] = (),
        parts: Callable[[str], bool] = bool,
    ) -> DataFrame:
        """Read the partitions selected by :meth:`paths`. No other folder is listed or opened."""
        paths = self.paths(load_ids, without, parts)
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def write(
        self, load_ids: Collection[str], df: DataFrame
    ) -> dict[str, dict[str, str]]:
        """Stage the given loads in one pass and return their catalogue entries. They are invisible until committed."""
        entries = {_validate_load_id(load_id): {} for load_id in load_ids}
        folder = self.root.new_child(WRITE_PREFIX)
        partition_expr = (
            F.lit(_DEFAULT_PARTITION) if self._part_by is None else self._part_by
        )
        output_df = df.filter(F.col("load_id").isin(list(entries))).select(
            *self._empty.columns,
            F.col("load_id").alias("load"),
            partition_expr.alias("part"),
        )
        if self._part_by is None:
            output_df = output_df.sortWithinPartitions("load", "part", *self._sort_by)
        else:
            output_df = rebalance_and_sort(output_df, ["load", "part"], self._sort_by)
        output_df.write.parquet(
            f"{self.root.uri}/{folder}",
            partitionBy=["load", "part"],
            compression=self._codec,
        )
        for path in self.root.matching(f"{folder}/load=*/part=*"):
            load_id, partition = (
                segment.partition("=")[2] for segment in path.split("/")[1:]
            )
            entries[load_id][partition] = path
        if not any(entries.values()):
            self.root.release(folder)
        return entries

    def put(self, load_id: str, df: DataFrame) -> None:
        """Add or overwrite a single load, leaving other loads unchanged."""
        self.put_all([load_id], with_load_id(df, load_id))

    def put_all(self, load_ids: Collection[str], df: DataFrame) -> None:
        """Add or overwrite several loads, identified by the ``load_id`` column."""
        with self.change() as catalogue:
            catalogue.loads.update(self.write(load_ids, df))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must be derived from its existing loads."""
        self.put_all(self.loads(), df)


def _validate_load_id(load_id: str) -> str:
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"a load id may hold only letters, digits, '.', '_' and '-', not {load_id!r}"
        )
    return load_id
