"""Parquet outputs that are atomically overwritten on each job run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagtide.storage.catalogue import CATALOGUE_FILES, WRITE_PREFIX, CataloguedFolder


def rebalance_and_sort(
    df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort within partitions to produce sorted files whose count scales with data volume.

    Rebalancing splits skewed partitions across tasks and coalesces small ones. Without ``partition_by``,
    the rows are not shuffled.
    """
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    sort_columns = [*partition_by, *sort_by]
    return (
        rebalanced_df.sortWithinPartitions(*sort_columns)
        if sort_columns
        else rebalanced_df
    )


class Output(CataloguedFolder):
    """The output of a job's last successful run. It stays readable while the next run writes or if that run fails."""

    def location(self) -> str:
        """Return the URI of the plain Parquet folder holding the current output, for external readers."""
        if not (folders := self.catalogue().folders()):
            raise FileNotFoundError(
                f"no run has completed an output at {self.root.uri}"
            )
        return f"{self.root.uri}/{folders.pop()}"

    def read(self) -> DataFrame:
        """Read the current output using the schema it was written with."""
        location = self.location()
        schema = StructType.fromJson(self.catalogue().notes["schema"])
        return self._spark.read.schema(schema).parquet(location).select(*schema.names)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Atomically overwrite the output with ``df``, which may be derived from the current output.

        Raises ``FileExistsError`` if the folder contains unrelated files, since its path was probably mistyped.
        """
        allowed_prefixes = (*CATALOGUE_FILES, f"{WRITE_PREFIX}-", ".")
        if unexpected_names := [
            name
            for name in self.root.create().matching("*")
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.root.uri} is no earlier output of this job: it holds {unexpected_names[0]}"
            )
        with self.change() as catalogue:
            folder = self.root.new_child(WRITE_PREFIX)
            catalogue.loads, catalogue.notes = {"output": {"all": folder}}, {
                "schema": df.schema.jsonValue()
            }
            df.write.parquet(
                f"{self.root.uri}/{folder}", partitionBy=list(partition_by)
            )


def replace_output(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the :class:`Output` at ``path`` and read it back."""
    output = Output(df.sparkSession, path)
    output.replace(df, partition_by)
    return output.read()
