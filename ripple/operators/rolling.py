"""Running (per-row) aggregates per key in arrival order.

A keyed stream emits an updated value for every record: the running sum,
minimum or fold so far. On a table that is an analytic window with the frame
"from the key's first row through this one". Done naively, that frame sorts
each key in one task, and one hot key (a sensor, a common word) can hold a
large share of all rows.

``running_aggregates`` therefore splits every key into chunks: contiguous
ranges of the ordering column, a few per core of the cluster. Each (key, chunk) computes its local running values
with a window; a small table of per-chunk totals gives, through a second
window over chunks, the totals of all earlier chunks of the key; a join on
(key, chunk) combines them. Only associative measures (count, sum, minimum,
maximum, first) are allowed, which is what makes the split exact. The join's
big side is already partitioned on (key, chunk) by the local window, so only
the small totals table is shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions.numeric import add_nullable, nan_max, nan_min

CHUNKS_PER_CORE = 4

_KEY = "_key"
_CHUNK = "_chunk"


def default_chunks(df: DataFrame) -> int:
    """Chunks per key range: a few per core, so even a key holding a third of
    all rows is spread over the whole cluster."""
    return CHUNKS_PER_CORE * max(1, df.sparkSession.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class Running:
    """One running measure: ``kind`` over input column ``column``, output ``name``.

    Kinds: ``count`` (non-null values; every row when ``column`` is None),
    ``sum``, ``min``, ``max`` (Spark's null and NaN rules), ``first`` (the
    value at the key's first row) and ``is_first`` (true on the key's first row).
    """

    name: str
    kind: str
    column: str | None = None


def chunk_column(df: DataFrame, order: str, chunks: int) -> Column:
    """Chunk number in ``[0, chunks)``: ranges of ``order`` of equal width.

    They divide the range between its first and last hundredth; the outer chunks
    take what lies beyond, so a few stray values do not crowd the others together.
    The bounds are one scalar subquery. Any monotone chunking is exact; only the
    balance depends on how evenly ``order`` is spread.
    """
    o = F.col(order)
    bounds = df.agg(F.percentile_approx(o, [0.01, 0.99], 1000).alias("at"))
    low, high = F.col("at")[0].cast("double"), F.col("at")[1].cast("double")
    first = bounds.select(low).scalar()
    width = bounds.select(F.greatest(F.lit(1.0), (high - low + 1.0) / chunks)).scalar()
    place = F.floor((o.cast("double") - first) / width).cast("long")
    return F.coalesce(F.least(F.greatest(place, F.lit(0)), F.lit(chunks - 1)), F.lit(0)).cast("long")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[Running],
    chunks: int | None = None,
    spread: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure holding its running value per key.

    ``order`` must be unique within a key (for example a delivery number after
    dropping repeated deliveries); its first column also defines the chunks.
    Null keys form one group. All input columns are kept. Where ``df`` takes long to
    make, ``spread`` names a table whose ``order[0]`` is spread alike, to find chunks from.
    ``earlier`` holds the last values of keys that had rows before these, to go on from.

    Plan: one exchange on (key, chunk) feeds the local running window; the
    per-chunk totals (one row per key and chunk, partially aggregated before
    their exchange) go through a prefix window by key and are joined back on
    (key, chunk), broadcast when Spark measures them small.
    """
    keys = list(keys)
    order = list(order)
    # A struct of the keys is never null, so null keys group and join as one value.
    base = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).withColumn(
        _CHUNK, chunk_column(df if spread is None else spread, order[0], chunks or default_chunks(df))
    )
    order_cols = [F.col(c) for c in order]
    local_w = Window.partitionBy(_KEY, _CHUNK).orderBy(*order_cols)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    fns = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    local_cols: list[Column] = [F.row_number().over(local_w).alias("_l_rows")]
    chunk_aggs: list[Column] = [F.count(F.lit(1)).alias("_c_rows")]
    for m in measures:
        src = F.col(m.column) if m.column else F.lit(1)
        if m.kind in fns:
            local_cols.append(fns[m.kind](src).over(upto).alias(f"_l_{m.name}"))
            chunk_aggs.append(fns[m.kind](src).alias(f"_c_{m.name}"))
        elif m.kind == "first":
            chunk_aggs.append(F.min_by(src, order_cols[0] if len(order) == 1 else F.struct(*order_cols)).alias(f"_c_{m.name}"))
        elif m.kind != "is_first":
            raise ValueError(f"unknown running measure kind {m.kind!r}")

    local = base.select("*", *local_cols)
    # Per-chunk totals: a partial/final aggregate over the same deduplicated
    # input (Spark reuses its exchange), one row per key and chunk.
    chunks = base.groupBy(_KEY, _CHUNK).agg(*chunk_aggs)
    if earlier is not None:
        last = [F.col(m.name).alias(f"_c_{m.name}") for m in measures if m.kind != "is_first"]
        key = F.struct(*[F.col(k) for k in keys]).alias(_KEY)
        chunks = chunks.unionByName(earlier.select(key, F.lit(-1).cast("long").alias(_CHUNK), F.lit(1).alias("_c_rows"), *last))
    by_chunk = Window.partitionBy(_KEY).orderBy(_CHUNK)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    through = by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_cols: list[Column] = [F.coalesce(F.sum("_c_rows").over(before), F.lit(0)).alias("_p_rows")]
    for m in measures:
        c = f"_c_{m.name}"
        if m.kind == "count":
            prefix_cols.append(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_p_{m.name}"))
        elif m.kind in ("sum", "min", "max"):
            prefix_cols.append(fns[m.kind](c).over(before).alias(f"_p_{m.name}"))
        elif m.kind == "first":
            prefix_cols.append(F.first(c).over(through).alias(f"_p_{m.name}"))
    prefix = chunks.select(F.col(_KEY).alias("_pk"), F.col(_CHUNK).alias("_pc"), *prefix_cols)

    joined = local.join(
        prefix, (F.col(_KEY) == F.col("_pk")) & (F.col(_CHUNK) == F.col("_pc")), "inner"
    )
    out_cols: list[Column] = []
    for m in measures:
        lc, pc = F.col(f"_l_{m.name}"), F.col(f"_p_{m.name}")
        if m.kind == "count":
            out_cols.append((pc + lc).alias(m.name))
        elif m.kind == "sum":
            out_cols.append(add_nullable(pc, lc).alias(m.name))
        elif m.kind == "min":
            out_cols.append(nan_min(pc, lc).alias(m.name))
        elif m.kind == "max":
            out_cols.append(nan_max(pc, lc).alias(m.name))
        elif m.kind == "first":
            out_cols.append(pc.alias(m.name))
        elif m.kind == "is_first":
            out_cols.append(((F.col("_p_rows") == 0) & (F.col("_l_rows") == 1)).alias(m.name))
    return joined.select(*[F.col(c) for c in df.columns], *out_cols)
