"""The three storage tiers that serve trends: full history, the last week and the last day.

The history and week tiers store flat hourly counts per load and sum them on read. The day tier stores each load's
JSON series and serves the latest per keyword. A load therefore writes only its own rows, and expiry drops whole
partitions.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.times import day_of, is_in_dates
from tagtide.operators import cache
from tagtide.operators.counts import merge_hourly_counts
from tagtide.operators.ordering import get_latest_per_key
from tagtide.spans import ALL_TIME, Span
from tagtide.storage.catalogue import Catalogue
from tagtide.storage.table import LoadTable, with_load_id

COMPACTED_LOAD_ID = "compacted"

_log = logging.getLogger(__name__)

_PERIOD_STARTS = {"day": {}, "month": {"day": 1}, "year": {"month": 1, "day": 1}}


class CountTier:
    """Hourly counts partitioned by load and calendar period of ``grain``, sorted by day and keyword."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str = "month",
        codec: str = "snappy",
    ):
        if grain not in _PERIOD_STARTS:
            raise ValueError(
                f"grain must be one of {', '.join(_PERIOD_STARTS)}, not {grain!r}"
            )
        self.grain = grain
        self.codec = codec
        self.table = LoadTable(
            spark,
            root,
            f"{schemas.HOURLY_COUNTS}, day DATE",
            part_by=F.col("day") if grain == "day" else F.trunc("day", grain),
            sort_by=["day", "keyword", "hour_start"],
            codec=codec,
        )

    def add(self, load_id: str, counts: DataFrame) -> None:
        """Add one load's counts to the tier, overwriting any existing load with the same ID."""
        self.add_all([load_id], with_load_id(counts, load_id))

    def add_all(self, load_ids: Collection[str], counts: DataFrame) -> None:
        """Add multiple loads at once; ``counts`` must have a ``load_id`` column."""
        self.table.put_all(load_ids, _with_day(counts))

    def rows(
        self, span: Span = ALL_TIME, parts: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Return per-load counts within ``span``, reading only the overlapping partitions that match ``parts``."""
        lower_bound = str(self._period(span.first_day))
        upper_bound = str(span.last_day)
        df = self._read(
            parts=lambda period: lower_bound <= period <= upper_bound and parts(period)
        )
        if span.start:
            df = df.filter(f"day >= DATE '{span.first_day}'")
        if span.end:
            df = df.filter(f"day <= DATE '{span.last_day}'")
        return df.filter(span.contains("hour_start"))

    def counts(self, span: Span = ALL_TIME) -> DataFrame:
        """Return the hourly counts within ``span``, summed across loads."""
        return merge_hourly_counts(self.rows(span))

    def counts_with_share(self, load_id: str) -> DataFrame:
        """Return the tier's hourly counts, with the given load's contribution in the ``loaded`` column.

        Each load must have one row per keyword and hour. Periods present in a single load then need no
        aggregation, so only periods shared by multiple loads are shuffled.
        """
        loads_per_period = Counter(
            period
            for periods in self.table.catalogue().loads.values()
            for period in periods
        )
        loaded = F.when(F.col("load_id") == load_id, F.col("mentions")).otherwise(0)
        single_load_df = self.rows(parts=lambda period: loads_per_period[period] == 1)
        multi_load_groups = self.rows(
            parts=lambda period: loads_per_period[period] != 1
        ).groupBy("keyword", "hour_start")
        summed_df = multi_load_groups.agg(
            F.sum("mentions").alias("mentions"), F.sum(loaded).alias("loaded")
        )
        return summed_df.unionByName(
            single_load_df.select(
                "keyword", "hour_start", "mentions", loaded.alias("loaded")
            )
        )

    def loaded(self, load_id: str) -> DataFrame:
        """Return the hourly counts of a single load."""
        return self.table.read([load_id]).select("keyword", "hour_start", "mentions")

    def on_days(
        self, days: Collection[date], without: Collection[str] = ()
    ) -> DataFrame:
        """Return per-load counts for the given days, which need not be contiguous."""
        periods = {str(self._period(day)) for day in days}
        return self._read(without=without, parts=periods.__contains__).filter(
            is_in_dates("day", days)
        )

    def fold(self, load_ids: Collection[str], target_id: str) -> None:
        """Sum the given loads into the load ``target_id``, rewriting only its affected partitions."""
        with self.table.change() as state:
            self._fold(state, load_ids, target_id)

    def _fold(
        self,
        state: Catalogue,
        load_ids: Collection[str],
        target_id: str,
        extra_periods: Collection[str] = (),
    ) -> None:
        periods = {
            *extra_periods,
            *(period for load_id in load_ids for period in state.loads[load_id]),
        }
        summed_df = merge_hourly_counts(
            self._read([*load_ids, target_id], parts=periods.__contains__)
        )
        unchanged = {
            period: path
            for period, path in state.loads.get(target_id, {}).items()
            if period not in periods
        }
        state.withdraw(load_ids)
        state.loads[target_id] = (
            unchanged
            | self.table.write(
                [target_id], _with_day(with_load_id(summed_df, target_id))
            )[target_id]
        )

    def _read(
        self,
        load_ids: Collection[str] | None = None,
        without: Collection[str] = (),
        parts: Callable[[str], bool] = bool,
    ) -> DataFrame:
        return self.table.read(load_ids, without, parts)

    def _period(self, day: date) -> date:
        return day.replace(**_PERIOD_STARTS[self.grain])


class HistoryTier(CountTier):
    """The full history of hourly counts. Heavily compressed because it is large and rarely read."""

    CODEC = "gzip"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "month", self.CODEC)

    def add_all(self, load_ids: Collection[str], counts: DataFrame) -> None:
        """Add or replace multiple loads. Compacted loads are skipped because they are already counted."""
        if skipped_ids := self.compacted_loads() & set(load_ids):
            _log.warning(
                "not loading %s again, since it is compacted",
                ", ".join(sorted(skipped_ids)),
            )
        if ids_to_write := set(load_ids) - skipped_ids:
            super().add_all(ids_to_write, counts)

    def correct(self, load_id: str, counts: DataFrame | None) -> None:
        """Replace a load's counts, or remove the load if ``counts`` is None. Restated spans are unaffected."""
        if load_id in self.compacted_loads():
            raise ValueError(
                f"load {load_id} is compacted, so its days can only be corrected by a backfill"
            )
        if counts is not None:
            self.add(load_id, counts)
            return
        with self.table.change() as state:
            state.withdraw([load_id])

    def restate(self, load_id: str, span: Span, counts: DataFrame) -> None:
        """Replace all data within ``span`` with ``counts``, without rewriting existing files.

        The span is masked in all existing loads and stays masked if one of them is replaced. Later loads add to it.
        """
        with self.table.change() as state:
            masks = state.notes.setdefault("masks", {})
            for existing_id in state.loads.keys() | masks.keys():
                masks[existing_id] = sorted({*masks.get(existing_id, ()), str(span)})
            masks.pop(load_id, None)
            restated_df = with_load_id(
                counts.filter(span.contains("hour_start")), load_id
            )
            state.loads.update(self.table.write([load_id], _with_day(restated_df)))

    def compact(self, load_ids: Collection[str]) -> None:
        """Compact loads into one row per keyword and hour. Rerunning a compacted load is a no-op."""
        with self.table.change() as state:
            if ids_to_compact := state.loads.keys() & set(load_ids) - {
                COMPACTED_LOAD_ID
            }:
                self._fold(state, ids_to_compact, COMPACTED_LOAD_ID)
                state.notes["compacted"] = sorted(
                    ids_to_compact.union(state.notes.get("compacted", ()))
                )

    def compacted_loads(self) -> set[str]:
        """Return the IDs of the loads merged by :meth:`compact`."""
        return set(self.table.catalogue().notes.get("compacted", ()))

    def _fold(
        self,
        state: Catalogue,
        load_ids: Collection[str],
        target_id: str,
        extra_periods: Collection[str] = (),
    ) -> None:
        # The target's masks must not hide the newly merged rows, so its masked partitions are rewritten too.
        masks = state.notes.get("masks", {})
        spans = [Span.parse(text) for text in masks.get(target_id, ())]
        masked_periods = [
            period
            for period in state.loads.get(target_id, ())
            if any(
                str(self._period(span.first_day)) <= period <= str(span.last_day)
                for span in spans
            )
        ]
        super()._fold(state, load_ids, target_id, [*extra_periods, *masked_periods])
        for load_id in (*load_ids, target_id):
            masks.pop(load_id, None)

    def _read(self, *args, **kwargs) -> DataFrame:
        df = super()._read(*args, **kwargs)
        masked_loads = defaultdict(list)
        for load_id, spans in self.table.catalogue().notes.get("masks", {}).items():
            for span in spans:
                masked_loads[span].append(load_id)
        for span, load_ids in masked_loads.items():
            df = df.filter(
                ~(
                    F.col("load_id").isin(load_ids)
                    & Span.parse(span).contains("hour_start")
                )
            )
        return df


class WeekTier(CountTier):
    """Hourly counts for the last seven days. Uncompressed because the tier is small and frequently read."""

    CODEC = "uncompressed"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "day", self.CODEC)

    def window(self) -> Span:
        """Return the tier's retention window."""
        return Span.parse(self.table.catalogue().notes.get("window", str(ALL_TIME)))

    def upsert(
        self,
        load_ids: Collection[str],
        counts: DataFrame,
        as_of: datetime,
        reset: bool = False,
    ) -> None:
        """Upsert loads by ``load_id`` and retain only the week before ``as_of``.

        If the tier has already seen a later ``as_of``, that window is retained, so rerunning a recent load loses no
        data. A load whose entire week precedes that window is rejected. ``reset`` discards the existing loads and
        window instead.
        """
        week = Span.of_horizon("week", as_of)
        current_window = ALL_TIME if reset else self.window()
        if current_window.start and current_window.start >= as_of:
            raise ValueError(
                f"the week tier has moved on to {current_window.start}, past {as_of}; if by mistake, rebuild it"
            )
        week = (
            current_window
            if current_window.start and current_window.start > week.start
            else week
        )
        with self.table.change() as state:
            written_loads = self.table.write(
                load_ids, _with_day(counts.filter(week.contains("hour_start")))
            )
            state.loads = written_loads if reset else state.loads | written_loads
            _apply_retention(state, week)

    def expire(self, retention: Span) -> None:
        """Drop day partitions outside ``retention`` and mask the out-of-range hours on its boundary days."""
        with self.table.change() as state:
            _apply_retention(state, retention)

    def _read(self, *args, **kwargs) -> DataFrame:
        return (
            super()._read(*args, **kwargs).filter(self.window().contains("hour_start"))
        )


class DayTier:
    """A cache of each keyword's latest series, with a TTL of one day from the write."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = LoadTable(
            spark,
            root,
            schemas.CACHE_WRITE,
            day_of("written_at"),
            ["keyword"],
            "uncompressed",
        )

    def clock(self) -> datetime | None:
        """Return the time as of which expiry was last applied, if any."""
        text = self.table.catalogue().notes.get("clock")
        return text and datetime.fromisoformat(text)

    def write(
        self, load_ids: Collection[str], writes: DataFrame, now: datetime | None = None
    ) -> None:
        """Upsert loads of cache writes by ``load_id``, and apply expiry if ``now`` is given.

        An older write never overrides a newer one. Expired writes are filtered out on read and dropped with their
        day partition.
        """
        unexpired_df = cache.filter_unexpired(writes, now) if now else writes
        with self.table.change() as state:
            state.loads.update(self.table.write(load_ids, unexpired_df))
            if now:
                _set_clock(state, now)

    def expire(self, now: datetime) -> None:
        """Rewrite the tier, dropping all writes that have expired by ``now``."""
        with self.table.change() as state:
            state.loads = self.table.write(
                state.loads, cache.filter_unexpired(self.table.read(), now)
            )
            _set_clock(state, now)

    def fold(self, load_ids: Collection[str], target_id: str) -> None:
        """Compact the given loads into the load ``target_id``, dropping superseded writes."""
        with self.table.change() as state:
            state.withdraw(load_ids)
            state.loads.update(
                self.table.write(
                    [target_id],
                    with_load_id(self._last_writes([*load_ids, target_id]), target_id),
                )
            )

    def entries(self) -> DataFrame:
        """Return the latest write for each keyword, with an ``expires_at`` column."""
        return self._last_writes().withColumn("expires_at", cache.expires_at())

    def counts(self, now: datetime) -> DataFrame:
        """Return the hourly counts that the cache serves at ``now``."""
        return cache.writes_to_counts(cache.filter_unexpired(self._last_writes(), now))

    def _last_writes(self, load_ids: Collection[str] | None = None) -> DataFrame:
        writes = self.table.read(load_ids)
        now = self.clock()
        unexpired_df = cache.filter_unexpired(writes, now) if now else writes
        return get_latest_per_key(
            unexpired_df, ["keyword"], [*cache.WRITE_ORDER, "load_id"]
        ).drop("load_id")


@dataclass(frozen=True)
class Tiers:
    """The three tiers of one deployment."""

    history: HistoryTier
    week: WeekTier
    day: DayTier

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Tiers:
        """Return the tiers stored in the ``history``, ``week`` and ``day`` subdirectories of ``root``."""
        return cls(
            HistoryTier(spark, f"{root}/history"),
            WeekTier(spark, f"{root}/week"),
            DayTier(spark, f"{root}/day"),
        )

    def held(self, horizon: str, as_of: datetime) -> DataFrame:
        """Return all hourly counts that the tier for ``horizon`` retains at ``as_of``."""
        if horizon == "day":
            return self.day.counts(as_of)
        return (
            self.week.counts(Span.of_horizon("week", as_of))
            if horizon == "week"
            else self.history.counts()
        )

    def counts(self, horizon: str, as_of: datetime) -> DataFrame:
        """Return the hourly counts within ``horizon`` from the smallest tier that covers it."""
        return self.held(horizon, as_of).filter(
            Span.of_horizon(horizon, as_of).contains("hour_start")
        )

    def obsolete(self) -> list[str]:
        """List the directories that are no longer in use, across all tiers."""
        return [
            path
            for tier in (self.history, self.week, self.day)
            for path in tier.table.obsolete()
        ]


def _with_day(counts: DataFrame) -> DataFrame:
    return counts.withColumn("day", day_of("hour_start"))


def _apply_retention(state: Catalogue, window: Span) -> None:
    state.notes["window"] = str(window)
    state.keep_days(window.first_day, window.last_day)
    state.withdraw(
        [load_id for load_id, partitions in state.loads.items() if not partitions]
    )


def _set_clock(state: Catalogue, now: datetime) -> None:
    state.notes["clock"] = now.isoformat()
    state.keep_days((now - cache.TTL).date())
    state.withdraw(
        [load_id for load_id, partitions in state.loads.items() if not partitions]
    )
