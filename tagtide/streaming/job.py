"""Base classes for streaming jobs: checkpointing, query startup and the deduplicated mention stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Self

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.operators.posts import LANGUAGE, fingerprint_posts, fingerprinted_mentions

# State grows with the number of posts, so keep it on disk unless the session configures its own state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Every job's writes are
    idempotent, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return a configured writer for each of the job's streaming queries."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._apply_adaptively)
        return [writer.option("checkpointLocation", f"{self.root}/checkpoint")]

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` such as ``"5 minutes"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_rocksdb_state_store(self.spark):
            return [
                writer.trigger(**trigger).start() for writer in self.writers(stream)
            ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop the queries and return the result."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _apply_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query disables adaptive query execution (AQE) in its cloned session. The downstream batch
        # plans need AQE to size output files and split skewed joins.
        conf = batch_df.sparkSession.conf
        aqe_key = "spark.sql.adaptive.enabled"
        previous_value = conf.get(aqe_key)
        conf.set(aqe_key, self.spark.conf.get(aqe_key))
        try:
            self.apply(batch_df, batch_id)
        finally:
            conf.set(aqe_key, previous_value)


class MentionJob(StreamingJob):
    """A job whose micro-batches contain the mentions from deduplicated posts.

    There is no event-time watermark, because it would drop rows depending on read order. The state holds one
    fingerprint per distinct post, retained indefinitely unless :meth:`forgetting_after` sets a TTL.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        language: str = LANGUAGE,
        time_format: str | None = None,
    ):
        super().__init__(spark, root)
        self.language = language
        self.time_format = time_format
        self._memory: timedelta | None = None

    def forgetting_after(self, state_ttl: timedelta | None) -> Self:
        """Bound the deduplication state, retaining each post for at least ``state_ttl`` after it is first read.

        Posts are never dropped for being late, but a duplicate delivered after the TTL may be counted again. Set
        this before the job's first run, since it determines the state schema.
        """
        if state_ttl is not None and state_ttl < timedelta(seconds=1):
            raise ValueError("posts must be remembered for at least a second")
        self._memory = state_ttl
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate posts and return ``keyword``, ``posted_at`` and ``hour_start`` for each mention."""
        posts = fingerprint_posts(stream, self.language, self.time_format)
        locally_deduped_df = posts.mapInArrow(_deduplicate_within_batches, posts.schema)
        if self._memory is None:
            return fingerprinted_mentions(
                locally_deduped_df.dropDuplicates(["fingerprint"])
            )
        # The micro-batch timestamp is checkpointed, so it is stable on replay and never behind the watermark.
        timestamped_df = locally_deduped_df.withColumn("read_at", F.current_timestamp())
        watermarked_df = timestamped_df.withWatermark(
            "read_at", f"{self._memory.total_seconds():f} seconds"
        )
        return fingerprinted_mentions(
            watermarked_df.dropDuplicatesWithinWatermark(["fingerprint"]).drop(
                "read_at"
            )
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow record batch by fingerprint.

    Unlike batch deduplication, streaming deduplication has no map-side combine before the shuffle, so every copy
    of a heavily duplicated post would otherwise go to a single task.
    """
    for batch in batches:
        fingerprints = batch["fingerprint"]
        yield batch.take(compute.index_in(fingerprints.unique(), fingerprints))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
