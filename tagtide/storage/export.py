"""Export series to external document and key-value stores directly from the executors."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from datetime import datetime
from typing import Protocol, TypedDict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.labels import day_key, day_label, time_of_day
from tagtide.functions.series import encode_object_payload
from tagtide.operators.counts import keyword_series, union_with_label, explode_horizons
from tagtide.operators.ordering import get_latest_per_key
from tagtide.sources.files import TaskFolder
from tagtide.storage.folder import Folder

# Record TTL for each horizon's store. Records in "all" never expire.
TTL_SECONDS = {"day": 86_400, "week": 604_800}
RECORD_COLUMNS = ["store", "record_key", "payload", "ttl_seconds"]


class Record(TypedDict):
    """A key-value record and its target store."""

    store: str
    record_key: str
    payload: str
    ttl_seconds: int | None


class StoreClient(Protocol):
    """A connection to the serving stores. Tasks can be retried, so puts must be idempotent upserts."""

    def put_many(self, records: Sequence[Record]) -> None:
        """Upsert each record by ``store`` and ``record_key``."""

    def close(self) -> None:
        """Close the connection."""


def build_serving_records(counts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build the records that store consumers expect: one per keyword, or one per keyword and day for ``week``."""
    return _build_records(explode_horizons(counts_df, as_of))


def build_store_records(counts_by_horizon: Mapping[str, DataFrame]) -> DataFrame:
    """Build serving records from separate hourly counts for each horizon's store."""
    return _build_records(union_with_label("horizon", counts_by_horizon))


def export_records(
    records_df: DataFrame,
    client_factory: Callable[[], StoreClient],
    records_per_put: int = 5_000,
) -> int:
    """Export all records, opening one client per task with ``client_factory``, and return the record count."""

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client_factory()) as client:
            for batch in batches:
                for offset in range(0, batch.num_rows, records_per_put):
                    client.put_many(batch.slice(offset, records_per_put).to_pylist())
                yield pa.record_batch({"sent": [batch.num_rows]})

    return (
        records_df.select(*RECORD_COLUMNS)
        .mapInArrow(send_batches, "sent BIGINT")
        .agg(F.sum("sent"))
        .first()[0]
        or 0
    )


class FileStoreClient:
    """Client for a :class:`FileStore`. Each put writes a new JSON Lines file."""

    def __init__(self, uri: str, sender: str = ""):
        self._folder = TaskFolder(uri)
        self._sender = sender

    def put_many(self, records: Sequence[Record]) -> None:
        """Write the records with the timestamp and sender of this put."""
        metadata = {"put_at": time.time_ns(), "sender": self._sender}
        with self._folder.create(f"{uuid.uuid4().hex}.json") as file:
            file.write(
                "".join(
                    json.dumps({**record, **metadata}) + "\n" for record in records
                ).encode()
            )

    def close(self) -> None:
        """Do nothing, as no resources stay open between puts."""


class FileStore:
    """A file-backed substitute for the serving stores in dry runs. Each key resolves to its latest write."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root).create()

    def connector(self, sender: str = "") -> Callable[[], StoreClient]:
        """Return a client factory that :func:`export_records` can use to write to this store."""
        uri = self._folder.uri
        return lambda: FileStoreClient(uri, sender)

    def records(self, sender: str | None = None) -> DataFrame:
        """Read the latest record for each key, then optionally filter by ``sender``."""
        schema = "store STRING, record_key STRING, payload STRING, ttl_seconds BIGINT, put_at BIGINT, sender STRING"
        history_df = self._spark.read.schema(schema).json(self._folder.uri)
        latest_df = get_latest_per_key(history_df, ["store", "record_key"], ["put_at"])
        return (
            latest_df if sender is None else latest_df.filter(F.col("sender") == sender)
        ).select(*RECORD_COLUMNS)


def _build_records(counts_df: DataFrame) -> DataFrame:
    store = F.col("horizon")
    is_keyed_by_day = store == "week"
    record_key = F.when(
        is_keyed_by_day, day_key("keyword", day_label("hour_start"))
    ).otherwise(F.col("keyword"))
    series_df = keyword_series(
        counts_df.withColumn("record_key", record_key), ["horizon", "record_key"]
    )
    ttl_by_store = F.create_map(
        *(F.lit(value) for item in TTL_SECONDS.items() for value in item)
    )
    return series_df.select(
        store.alias("store"),
        "record_key",
        F.when(is_keyed_by_day, encode_object_payload("series", time_of_day))
        .otherwise(encode_object_payload("series"))
        .alias("payload"),
        F.try_element_at(ttl_by_store, store).cast("long").alias("ttl_seconds"),
    )
