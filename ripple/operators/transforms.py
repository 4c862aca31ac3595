"""Row-wise transforms: projections, exact filters and flat-maps.

All are narrow (no shuffle) and stay inside whole-stage code generation, so
they serve tables and streams alike. Matching is exact: case-sensitive,
untrimmed, and a null never matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *columns: str) -> DataFrame:
    """Keep ``columns`` of every row, duplicates included."""
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (a null never matches).

    The comparison is a plain equality, so Spark pushes it into the parquet
    scan as a pushed filter and skips row groups by their statistics.
    """
    return df.filter(F.col(column) == F.lit(value))


def copies_of(column: str | Column, copies: Mapping[str, int]) -> Column:
    """Number of copies a value yields: ``copies[value]`` on an exact match, else 0."""
    c = F.col(column) if isinstance(column, str) else column
    expr = F.lit(0)
    for value, n in reversed(list(copies.items())):
        expr = F.when(c == F.lit(value), F.lit(int(n))).otherwise(expr)
    return expr


def replicate(df: DataFrame, column: str, copies: Mapping[str, int]) -> DataFrame:
    """Flat-map: each row is emitted ``copies[value]`` times (0 for any other value).

    Rows yielding nothing are filtered before the generator, so the filter is
    pushed toward the scan and only matching rows are expanded.
    """
    n = copies_of(column, copies)
    return (
        df.filter(n > 0)
        .select("*", F.explode(F.array_repeat(F.lit(True), n)).alias("_copy"))
        .drop("_copy")
    )


def flatmap_one(df: DataFrame, column: str) -> DataFrame:
    """Flat-map emitting exactly one value per row; equal to projecting ``column``."""
    return df.select(F.explode(F.array(F.col(column))).alias(column))


def flatmap_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Flat-map emitting the row itself where ``predicate`` is true, else nothing.

    Written as a generator over a zero-or-one element array of the row, which
    is the flat-map form of a filter; a null predicate emits nothing.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(predicate, F.array(row))))
