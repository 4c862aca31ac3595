"""Keyed time windows: tumbling, sliding and session statistics.

Times are epoch milliseconds in ``long`` columns. Windows are epoch-aligned
and half-open, ``[start, start + size)``; empty windows emit nothing. Tumbling
and sliding windows use Spark's ``window`` over ``timestamp_millis(t)`` so the
same code serves tables and watermarked streams; the bounds come back as epoch
milliseconds. The plan is scan, window projection (an ``Expand`` for sliding
windows), partial aggregate, exchange on (key, window), final aggregate: no
row enters Python, and a hot sensor is spread over its many windows and
pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_time(col: str | Column) -> Column:
    """``timestamp`` column for an epoch-millisecond ``long`` column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def window_column(time_ms: str | Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Spark window struct for ``size_ms`` windows every ``slide_ms`` (tumbling if None)."""
    size = f"{int(size_ms)} milliseconds"
    if slide_ms is None or slide_ms == size_ms:
        return F.window(event_time(time_ms), size)
    return F.window(event_time(time_ms), size, f"{int(slide_ms)} milliseconds")


def window_bounds(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` in epoch milliseconds."""
    return [
        F.unix_millis(F.col(f"{window}.start")).alias("window_start"),
        F.unix_millis(F.col(f"{window}.end")).alias("window_end"),
    ]


def temperature_stats(value: str = "temperature") -> dict[str, Column]:
    """Named aggregate columns over ``value`` used by the window statistics.

    ``rows`` counts every row; ``readings`` the non-null values (NaN counts);
    ``avg_temp`` is their mean, NaN if one is NaN; ``min_temp`` skips NaN
    unless all values are NaN and ``max_temp`` is NaN if any is.
    """
    v = F.col(value)
    return {
        "rows": F.count(F.lit(1)),
        "readings": F.count(v),
        "avg_temp": F.avg(v),
        "min_temp": F.min(v),
        "max_temp": F.max(v),
        "sum_temp": F.sum(v),
    }


def windowed_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    size_ms: int,
    aggregates: dict[str, Column],
    slide_ms: int | None = None,
) -> DataFrame:
    """Aggregate per key and window; returns keys, window_start, window_end, aggregates."""
    grouped = df.groupBy(*[F.col(k) for k in keys], window_column(time_ms, size_ms, slide_ms).alias("window"))
    out = grouped.agg(*[c.alias(n) for n, c in aggregates.items()])
    return out.select(*keys, *window_bounds("window"), *aggregates.keys())


def window_stats(
    df: DataFrame,
    size_ms: int,
    slide_ms: int | None = None,
    key: str = "id",
    time_ms: str = "ts_ms",
    value: str = "temperature",
    stats: Sequence[str] = ("rows", "readings", "avg_temp", "min_temp", "max_temp"),
) -> DataFrame:
    """Per key and window: ``key, window_start, window_end`` and the chosen ``stats``."""
    all_stats = temperature_stats(value)
    return windowed_aggregate(df, [key], time_ms, size_ms, {s: all_stats[s] for s in stats}, slide_ms)


def delivered_window_stats(
    df: DataFrame,
    size_ms: int,
    stats: Sequence[str],
    key: str = "id",
    time_ms: str = "ts_ms",
    value: str = "temperature",
    delivery: str = "seq",
) -> DataFrame:
    """``window_stats`` over short tumbling windows of rows that may be delivered repeatedly.

    Copies have the same key and time, so they meet in their window: rows are
    exchanged once, by key and window, and both dropping copies and aggregating
    happen there. With long windows a hot key would gather in one task; drop the
    copies first then.
    """
    t = F.col(time_ms)
    placed = df.select(delivery, key, value, (t - F.pmod(t, F.lit(int(size_ms)))).alias("window_start"))
    once = placed.repartition(key, "window_start").groupBy(delivery, key, "window_start").agg(F.first(value).alias(value))
    all_stats = temperature_stats(value)
    out = once.groupBy(key, "window_start").agg(*[all_stats[s].alias(s) for s in stats])
    return out.select(key, "window_start", (F.col("window_start") + int(size_ms)).alias("window_end"), *stats)


def delivered_sliding_avg(
    df: DataFrame, size_ms: int, slide_ms: int, key: str = "id", time_ms: str = "ts_ms", value: str = "temperature",
    delivery: str = "seq", stretch_ms: int = 3_600_000,
) -> DataFrame:
    """Mean per key and sliding window of rows that may be delivered repeatedly.

    Rows are added up once, in panes of ``slide_ms``, and windows add up panes. Panes
    of a key and stretch of time are in one task, so rows are exchanged once. Only
    the few rows within a window's length of the next stretch's start go to two.
    """
    def start(t: Column, size: int) -> Column:
        return t - F.pmod(t, F.lit(int(size)))

    pane, reach = start(F.col(time_ms), slide_ms), size_ms - slide_ms
    stretches = F.array_distinct(F.array(start(pane - reach, stretch_ms), start(pane, stretch_ms)))
    placed = df.select(delivery, key, value, pane.alias("_pane"), F.explode(stretches).alias("_stretch"))
    once = placed.repartition(key, "_stretch").groupBy(delivery, key, "_stretch", "_pane").agg(F.first(value).alias(value))
    panes = once.groupBy(key, "_stretch", "_pane").agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    starts = F.explode(F.sequence(F.col("_pane") - reach, "_pane", F.lit(int(slide_ms)))).alias("window_start")
    spread = panes.select(key, "_stretch", "_sum", "_n", starts).where(start(F.col("window_start"), stretch_ms) == F.col("_stretch"))
    found = spread.groupBy(key, "_stretch", "window_start").agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_temp"))
    return found.select(key, "avg_temp", "window_start", (F.col("window_start") + int(size_ms)).alias("window_end"))


def window_reduce_min(
    df: DataFrame,
    size_ms: int,
    slide_ms: int | None = None,
    key: str = "id",
    time_ms: str = "ts_ms",
    value: str = "temperature",
    delivery: str = "seq",
) -> DataFrame:
    """Pairwise-reduction minimum per window: the result of folding
    ``(a, b) -> (a.id, 0, min(a.v, b.v))`` over the window's rows.

    The fold is never called on a window's only row, so a one-row window keeps
    that row's own time; every other window reports time 0. Copies of a row (equal
    in ``delivery``) are one row. Returns
    ``key, window_start, window_end, ts_ms, value``.
    """
    aggs = {
        time_ms: F.when(F.min(delivery) == F.max(delivery), F.min(F.col(time_ms))).otherwise(F.lit(0).cast("long")),
        value: F.min(F.col(value)),
    }
    return windowed_aggregate(df, [key], time_ms, size_ms, aggs, slide_ms)


def session_stats(
    df: DataFrame,
    gap_ms: int,
    key: str = "id",
    time_ms: str = "ts_ms",
    value: str = "temperature",
) -> DataFrame:
    """Event-time sessions per key: a new session starts where a row's time
    exceeds the previous row's by more than ``gap_ms`` (rows exactly one gap
    apart share a session). Returns ``key, window_start`` (first time),
    ``window_end`` (last time + gap), ``rows, readings, avg_temp, min_temp,
    max_temp``.

    Built for skew: see ``session_parts`` and ``joined_sessions``.
    """
    return joined_sessions(session_parts(df, gap_ms, key, time_ms, value), gap_ms, key)


def session_parts(
    df: DataFrame, gap_ms: int, key: str = "id", time_ms: str = "ts_ms", value: str = "temperature"
) -> DataFrame:
    """Rows summed up per key and gap-sized time bucket ``[k*gap, (k+1)*gap)``.

    Any two rows of one bucket are less than a gap apart, so a bucket never
    splits a session. This is a plain partial and final hash aggregate, however
    hot the key.
    """
    t = F.col(time_ms)
    v = F.col(value)
    return (
        df.withColumn("_bucket", t - F.pmod(t, F.lit(int(gap_ms))))
        .groupBy(key, "_bucket")
        .agg(
            F.min(t).alias("_first"),
            F.max(t).alias("_last"),
            F.count(F.lit(1)).alias("_rows"),
            F.count(v).alias("_readings"),
            F.sum(v).alias("_sum"),
            F.min(v).alias("_min"),
            F.max(v).alias("_max"),
        )
    )


def joined_sessions(parts: DataFrame, gap_ms: int, key: str = "id") -> DataFrame:
    """Sessions stitched together from ``session_parts``.

    There are few parts, a gap of time apart or so, and a window over them in
    order of time finds where sessions start. Several parts may share a bucket.
    """
    by_time = Window.partitionBy(key).orderBy("_first", "_last")
    prev_last = F.max("_last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(int(gap_ms))), 1).otherwise(0)
    stitched = parts.withColumn("_starts", starts).withColumn(
        "_session",
        F.sum("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    merged = stitched.groupBy(key, "_session").agg(
        F.min("_first").alias("window_start"),
        (F.max("_last") + F.lit(int(gap_ms))).alias("window_end"),
        F.sum("_rows").alias("rows"),
        F.sum("_readings").alias("readings"),
        F.sum("_sum").alias("_sum"),
        F.min("_min").alias("min_temp"),
        F.max("_max").alias("max_temp"),
    )
    return merged.select(
        key,
        "window_start",
        "window_end",
        "rows",
        "readings",
        F.try_divide(F.col("_sum"), F.col("readings")).alias("avg_temp"),
        "min_temp",
        "max_temp",
    )


def silent_gaps(df: DataFrame, gap_ms: int, key: str = "id", time_ms: str = "ts_ms") -> DataFrame:
    """Per key, every stretch longer than ``gap_ms`` between consecutive
    event times: ``key, gap_start`` (the earlier time), ``gap_end`` (the
    later time) and ``gap_ms``.

    Built like ``session_stats``: times are first reduced to their first and
    last value per key and gap-sized bucket (a longer silence never lies
    inside one bucket), and consecutive buckets are then compared with a
    window ordered by bucket, so no task sorts a whole key's rows.
    """
    t = F.col(time_ms)
    buckets = (
        df.withColumn("_bucket", t - F.pmod(t, F.lit(int(gap_ms))))
        .groupBy(key, "_bucket")
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    )
    by_time = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_time)
    gaps = buckets.select(key, prev_last.alias("gap_start"), F.col("_first").alias("gap_end"))
    return gaps.filter(F.col("gap_end") - F.col("gap_start") > F.lit(int(gap_ms))).select(
        key, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("gap_ms")
    )
