"""Unions and two-input ("connected") transforms.

Connecting two keyed inputs never matches rows: each side keeps its own
function and every row of either side yields output, including keys present
on one side only. So the plan is a union of two narrow projections, with no
join and no shuffle, and it works on streams as well as tables.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate inputs with the same columns (by name), duplicates kept."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def connect(
    left: DataFrame,
    right: DataFrame,
    left_side: str,
    right_side: str,
    side_column: str = "side",
) -> DataFrame:
    """One table holding both inputs' rows with a ``side`` tag.

    Columns missing on one side are null for that side's rows. The key
    columns should share a name on both sides.
    """
    tagged_left = left.withColumn(side_column, F.lit(left_side))
    tagged_right = right.withColumn(side_column, F.lit(right_side))
    return tagged_left.unionByName(tagged_right, allowMissingColumns=True)


def co_map(
    left: DataFrame,
    right: DataFrame,
    left_fn: Column,
    right_fn: Column,
    left_side: str,
    right_side: str,
    output: str = "text",
) -> DataFrame:
    """One output per input row: ``left_fn`` on left rows, ``right_fn`` on right rows."""
    return co_flat_map(left, right, left_fn, right_fn, left_side, right_side, 1, 1, output)


def co_flat_map(
    left: DataFrame,
    right: DataFrame,
    left_fn: Column,
    right_fn: Column,
    left_side: str,
    right_side: str,
    left_copies: int = 1,
    right_copies: int = 1,
    output: str = "text",
) -> DataFrame:
    """Each left row yields ``left_copies`` rows of ``left_fn``, each right row
    ``right_copies`` rows of ``right_fn``; columns ``side`` and ``output``."""

    def side(df: DataFrame, fn: Column, tag: str, copies: int) -> DataFrame:
        out = df.select(F.lit(tag).alias("side"), fn.alias(output))
        if copies != 1:
            out = out.select(
                "side", F.explode(F.array_repeat(F.col(output), int(copies))).alias(output)
            )
        return out

    return side(left, left_fn, left_side, left_copies).unionByName(
        side(right, right_fn, right_side, right_copies)
    )
