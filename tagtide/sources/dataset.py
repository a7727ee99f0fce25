"""Dataset readers. A dataset is a directory with one ``<name>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas

BYTES_PER_TRIGGER = 256 << 30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a dataset table as a file stream, with about ``per_trigger`` bytes per micro-batch."""
    reader = spark.readStream.schema(schemas.TABLES[table_name]).option(
        "maxBytesPerTrigger", per_trigger
    )
    # The streaming file source treats a plain path as a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
