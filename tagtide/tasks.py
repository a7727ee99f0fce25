"""Helpers for parallelizing work whose cost Spark cannot estimate, such as reading a file for each row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 2_000
# A worker holds several copies of each batch, as Python strings and in Arrow, so flush early on long text.
_CHARS_PER_BATCH = 512 << 10


def task_count(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_work(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows that are small but expensive to process. Spark would go by data size and use too few tasks.

    Rows with the same ``keys`` (all columns by default) go to the same partition.
    """
    # Spark would skip a repartition on the raw columns if an aggregate had just grouped by them.
    return df.repartition(
        task_count(df.sparkSession), F.xxhash64(*(keys or df.columns))
    )


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive parsing if it has too few splits to keep the cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores // 2 else df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently so the cluster stays busy while one plans, commits or finishes its last task.

    Each job inherits the caller's job group and working space. All jobs finish before the first error, in
    submission order, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    for future in futures:
        future.result()


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and stream the output rows back in small batches."""
    return map_partitions(
        df,
        lambda partition: (row for values in partition for row in func(*values)),
        schema,
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each partition's rows and stream the output rows back in small batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in _batched(
            func(tuple(row.values()) for batch in batches for row in batch.to_pylist())
        ):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _batched(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += sum(len(value) for value in row if isinstance(value, str))
        if len(batch) == _ROWS_PER_BATCH or char_count >= _CHARS_PER_BATCH:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
