"""Tokenizing lines and counting words.

Lines are split with the Java ``split("\\s")`` rules (see
``ripple.functions.text``) by a generator that stays in the JVM. Counts are
partial aggregates before the shuffle, so even the most common words are
combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions.text import split_tokens


def tokenize(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] = ("line_id",),
    token: str = "token",
    drop_empty: bool = False,
) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (int, from 0) and ``token``."""
    out = df.select(*keep, F.posexplode(split_tokens(F.col(line))).alias("pos", token))
    if drop_empty:
        out = out.filter(F.col(token) != F.lit(""))
    return out


def word_counts(tokens: DataFrame, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """``by`` columns, ``word`` and ``count``: tokens per word (and group)."""
    return tokens.groupBy(*by, word).agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, by: Sequence[str], k: int, word: str = "word") -> DataFrame:
    """The ``k`` most frequent words per group, ranked 1..k by count descending,
    ties broken by word in code-point order.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the
    shuffle, so each task forwards at most ``k`` words per group.
    """
    w = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col(word).asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
