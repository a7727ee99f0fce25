"""Helpers that make Spark evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(expr), func), 0)


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats any parsing for
    each reference. It does not push a filter below the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
