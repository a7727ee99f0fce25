"""Helpers for processing text in Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.llm.texts import to_row_struct

_SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow slices of ``inputs``.

    The first input must be a non-null text column and determines the slice size. Non-input columns stay in the JVM.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in _iter_slices(columns[0])
        )
        batches = (
            pa.record_batch(list(result), schema=arrow_schema) for result in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    configure_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    computed = F.arrow_udf(process_batch, struct).asNondeterministic()(*inputs)
    passthrough_cols = df.drop(*struct.names).columns
    return df.select(
        to_row_struct(passthrough_cols), computed.alias("computed")
    ).select("row.*", "computed.*")


def map_slices(
    df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Map each partition with ``compute``, which receives slices of bounded ``text`` size and yields column lists."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_slices(batch["text"])
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, struct)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * _SLICE_BYTES)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that computes ``factory(*args)`` once per Python worker and caches it across tasks.

    ``args`` are broadcast, so they must be bounded in size and use only built-in or NumPy types.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = (
        np.flatnonzero(np.diff(end_offsets[:-1] // _SLICE_BYTES, prepend=0)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )
