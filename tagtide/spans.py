"""Time intervals and the three trend reporting horizons."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.times import timestamp_ntz_literal

HORIZON_HOURS = {"day": 24, "week": 168, "all": None}
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def midnight(day: date) -> datetime:
    """Return the start of ``day``."""
    return datetime.combine(day, time.min)


@dataclass(frozen=True)
class Span:
    """A half-open time interval ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Span:
        """Create a span of whole days from ``first_day`` to ``last_day``, inclusive."""
        if last_day < first_day:
            raise ValueError(
                f"the range ends on {last_day}, before it starts on {first_day}"
            )
        return cls(midnight(first_day), midnight(last_day) + DAY)

    @classmethod
    def of_horizon(cls, horizon: str, as_of: datetime) -> Span:
        """Create the span of the ``day``, ``week`` or ``all`` horizon, ending at ``as_of`` (exclusive)."""
        if horizon not in HORIZON_HOURS:
            raise ValueError(
                f"unknown horizon {horizon!r}; expected one of {', '.join(HORIZON_HOURS)}"
            )
        hours = HORIZON_HOURS[horizon]
        return cls(as_of - timedelta(hours=hours) if hours else None, as_of)

    @classmethod
    def parse(cls, text: str) -> Span:
        """Parse a span from the format produced by ``str(span)``."""
        return cls(
            *(
                datetime.fromisoformat(bound) if bound else None
                for bound in text.split("/")
            )
        )

    def __str__(self) -> str:
        return "/".join(
            bound.isoformat() if bound else "" for bound in (self.start, self.end)
        )

    @property
    def first_day(self) -> date:
        """The first date that overlaps the span."""
        return self.start.date() if self.start else date.min

    @property
    def last_day(self) -> date:
        """The last date that overlaps the span."""
        return (self.end - timedelta.resolution).date() if self.end else date.max

    def contains(self, column: str) -> Column:
        """Check whether the timestamp in ``column`` falls within the span."""
        after_start = (
            F.col(column) >= timestamp_ntz_literal(self.start)
            if self.start
            else F.lit(True)
        )
        return (
            after_start & (F.col(column) < timestamp_ntz_literal(self.end))
            if self.end
            else after_start
        )


ALL_TIME = Span()
