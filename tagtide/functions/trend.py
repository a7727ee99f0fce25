"""Column expressions for trend metrics: ratio, percent change and direction from baseline and latest counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trend_ratio(baseline: Column, latest: Column) -> Column:
    """Return ``latest / baseline``, or null if the baseline is null or zero."""
    return F.try_divide(latest, baseline)


def percent_change(baseline: Column, latest: Column) -> Column:
    """Return the signed percent change, rounded to one decimal place."""
    return to_one_decimal((trend_ratio(baseline, latest) - 1) * 100)


def to_one_decimal(value: Column) -> Column:
    """Round a double's exact binary value to one decimal place, with ties away from zero and no negative zero.

    Spark's built-in rounding uses the shortest decimal representation, so it treats 0.15 as a tie even though the
    stored value is 0.1499999... This function computes the exact floating-point error of multiplying by ten
    (``10x = 8x + 2x``, and both products are exact) and uses its sign to resolve apparent ties.
    """
    magnitude = F.abs(value)
    tenths = magnitude * 10
    error = magnitude * 2 - (tenths - magnitude * 8)
    fraction = tenths % 1
    round_up = F.when(fraction == 0.5, error >= 0).otherwise(fraction > 0.5)
    return F.signum(value) * (tenths - fraction + round_up.cast("int")) / 10 + 0.0


def trend_direction(
    baseline: Column, latest: Column, report_ties: bool = False
) -> Column:
    """Classify the trend as ``increased`` or ``decreased``.

    A tie or a null baseline counts as ``decreased``. With ``report_ties``, a tie returns ``not changed`` and a null
    baseline returns null.
    """
    direction = F.when(latest > baseline, "increased")
    if report_ties:
        return direction.when(latest < baseline, "decreased").when(
            latest == baseline, "not changed"
        )
    return direction.otherwise("decreased")


def non_decreasing(baseline: Column, latest: Column) -> Column:
    """Return whether ``latest >= baseline``, or false if either is null. This determines the chart colour."""
    return F.coalesce(latest >= baseline, F.lit(False))
