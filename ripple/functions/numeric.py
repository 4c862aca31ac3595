"""Null- and NaN-aware combinators for merging partial aggregates.

Spark orders NaN above every number, so ``min`` skips NaN unless every value
is NaN and ``max`` returns NaN as soon as one occurs. ``least`` and
``greatest`` follow the same ordering and skip nulls, so merging two partial
minimums (or maximums) with them gives the same answer as one ``min`` over all
rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_min(a: Column, b: Column) -> Column:
    """Minimum of two partial minimums; null only when both are null."""
    return F.least(a, b)


def nan_max(a: Column, b: Column) -> Column:
    """Maximum of two partial maximums; null only when both are null."""
    return F.greatest(a, b)


def add_nullable(a: Column, b: Column) -> Column:
    """Sum of two partial sums where null means "no value yet"."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
