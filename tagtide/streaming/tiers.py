"""Streaming jobs that incrementally update the hourly counts and the three storage tiers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagtide import schemas
from tagtide.functions.times import day_of, wall_clock
from tagtide.operators.cache import get_latest_writes
from tagtide.operators.counts import build_day_documents
from tagtide.operators.posts import LANGUAGE
from tagtide.spans import DAY, WEEK, Span, midnight
from tagtide.storage.ledger import PostLedger
from tagtide.storage.table import with_load_id
from tagtide.storage.tiers import CountTier, DayTier, HistoryTier, WeekTier
from tagtide.streaming.job import StreamingJob, MentionJob
from tagtide.streaming.tables import BatchLoads, LiveCounts


class LiveHistory(MentionJob):
    """Adds new posts to a history tier, which batch loads may share. Streams sharing a tier need unique names."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: HistoryTier,
        name: str = "stream",
        language: str = LANGUAGE,
        time_format: str | None = None,
    ):
        super().__init__(spark, root, language, time_format)
        self._counts = LiveCounts(history, name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the new mentions as one load."""
        self._counts.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the tier's hourly counts."""
        return self._counts.tier.counts()


class LiveHourlyCounts(MentionJob):
    """Counts posts that arrive within ``allowed_lateness`` of their event time and routes late rows to a side table.

    Lateness is evaluated per row by comparing ``received_at`` with the event time, so a future-dated post does
    not make other posts late as it would with a watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness: timedelta = DAY,
        language: str = LANGUAGE,
    ):
        super().__init__(spark, root, language)
        self._counts = LiveCounts(CountTier(spark, f"{root}/counts"))
        self._lateness = allowed_lateness

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return one writer for the counts and one for the late rows."""
        late_writer = stream.filter(self._is_late()).writeStream.format("parquet")
        late_writer = late_writer.options(
            path=f"{self.root}/late", checkpointLocation=f"{self.root}/late-checkpoint"
        )
        return [*super().writers(stream.filter(~self._is_late())), late_writer]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the new mentions to the counts."""
        self._counts.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the hourly counts of the posts that arrived on time."""
        return self._counts.tier.counts()

    def late_rows(self) -> DataFrame:
        """Return the late rows from the side table."""
        return self.spark.read.schema(schemas.TABLES["posts"]).parquet(
            f"{self.root}/late"
        )

    def _is_late(self) -> Column:
        return F.coalesce(
            F.col("received_at") > wall_clock("created_at") + F.lit(self._lateness),
            F.lit(False),
        )


class LiveWeekTier(StreamingJob):
    """Maintains a week tier covering the seven days up to the feed's latest arrival, plus any later days.

    Posts are deduplicated with a ledger rather than Spark's state store. Entries must expire by event date while
    the cutoff advances with arrival time, and a watermark cannot distinguish the two.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        week: WeekTier,
        name: str = "stream",
        language: str = LANGUAGE,
    ):
        super().__init__(spark, root)
        self.week = week
        self.ledger = PostLedger(spark, f"{root}/posts")
        self._language = language
        self._week_loads = BatchLoads(week.table, name, week.fold)
        self._ledger_loads = BatchLoads(self.ledger.table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the retention window, evict expired days and add the new posts."""
        last_arrival = batch_df.agg(F.max(day_of("received_at"))).first()[0]
        if last_arrival is None:
            return
        retention = Span(
            start=max(
                midnight(last_arrival) + DAY - WEEK,
                self.week.window().start or datetime.min,
            )
        )
        self.week.expire(retention)
        self.ledger.forget_before(retention.first_day)
        ledger_load_id = self._ledger_loads.begin(batch_id)
        self.ledger.claim(ledger_load_id, batch_df, self._language, retention)
        self.week.add(
            self._week_loads.begin(batch_id), self.ledger.counts(ledger_load_id)
        )

    def result(self) -> DataFrame:
        """Return the tier's counts as one document per keyword and day."""
        return build_day_documents(self.week.counts())


class LiveDayCache(StreamingJob):
    """Applies a stream of cache writes to a day tier, using the latest write time seen as the expiry clock.

    The tier is the job's only state. Each micro-batch adds its latest write per keyword, and a day partition is
    dropped once all of its writes have expired.
    """

    def __init__(
        self, spark: SparkSession, root: str, day: DayTier, name: str = "stream"
    ):
        super().__init__(spark, root)
        self.day = day
        self._loads = BatchLoads(day.table, name, day.fold)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the micro-batch's writes and advance the expiry clock."""
        if max_written_at := batch_df.selectExpr(
            "CAST(max(written_at) AS STRING)"
        ).first()[0]:
            clock = max(
                datetime.fromisoformat(max_written_at), self.day.clock() or datetime.min
            )
            load_id = self._loads.begin(batch_id)
            self.day.write(
                [load_id], with_load_id(get_latest_writes(batch_df), load_id), clock
            )

    def result(self) -> DataFrame:
        """Return the unexpired cache entries."""
        return self.day.entries().select("keyword", "write_id", "payload", "expires_at")
