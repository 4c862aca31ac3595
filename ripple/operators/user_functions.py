"""Hooks for user-defined functions: row maps and filters, flat-maps,
per-task set-up and tear-down, mergeable accumulators, whole-window functions,
window finishers and running folds.

Built-in Column expressions are always the fast path; these hooks are for
logic a Column cannot express. They exchange data with Python as Arrow record
batches (``mapInArrow``), which keeps nulls and NaN apart
and avoids per-row serialization. Row functions receive each row as a
``dict`` (nulls are ``None``).

Grouped hooks (accumulators, whole-window functions, folds) hash-partition
their input on the group keys and sort each partition by them, then walk the
groups of a partition in one Python call (``mapInArrow``) as runs of equal
keys. That keeps Arrow batches large whatever the number of groups, instead
of one Arrow round trip per group, and Spark's external sort spills when a
partition outgrows memory.

Scale notes: accumulators are combined per partition before the shuffle, so
only one partial per (group, partition) crosses the network; a whole-window
function holds one window's rows at a time; a running fold splits keys with
many rows into ordered chunks when the fold is associative (otherwise a key is
folded in one task, which is inherent to an arbitrary sequential fold).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ripple.operators.rolling import chunk_column, default_chunks
from ripple.operators.windows import window_bounds, window_column

Row = dict[str, Any]

#: Tasks after an exchange for each task that reads the table's files.
TASKS_PER_SPLIT = 8
#: A fold cuts the keys that have more than a chunk's share of all rows, divided by this.
SHARES = 8


def _schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        return T.StructType.fromDDL(schema)
    return schema


def _batch(rows: list[Row], schema: T.StructType) -> pa.RecordBatch:
    arrow_schema = to_arrow_schema(schema)
    return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)


_NO_KEY = object()
_NAN = ("NaN",)


def _same_nan(values: list) -> list:
    """NaN never equals itself in Python; Spark groups all NaN together."""
    return [_NAN if isinstance(v, float) and v != v else v for v in values]


def _run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Where each run of equal keys begins in ``batch``."""
    same = pa.array(np.ones(max(0, batch.num_rows - 1), bool))
    for k in keys:
        before, after = batch.column(k)[:-1], batch.column(k)[1:]
        alike = pc.or_(pc.fill_null(pc.equal(before, after), False), pc.and_(before.is_null(), after.is_null()))
        if pa.types.is_floating(before.type):
            alike = pc.or_(alike, pc.fill_null(pc.and_(pc.is_nan(before), pc.is_nan(after)), False))
        same = pc.and_(same, alike)
    return [0, *(np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1).tolist()]


def key_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive runs of equal ``keys`` in batches sorted by them, as
    ``(key values, rows)``; a run may span several batches. Null keys compare
    equal to each other, and so do NaN keys, as in Spark's grouping. Keys are
    plain values, not arrays or structs."""
    current: tuple = ()
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _run_starts(batch, keys)
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            own = tuple(batch.column(k)[start].as_py() for k in keys)
            if parts and _same_nan(own) != _same_nan(current):
                yield current, pa.Table.from_batches(parts)
                parts = []
            current = own
            parts.append(batch.slice(start, end - start))
    if parts:
        yield current, pa.Table.from_batches(parts)


def in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), delivery: str | None = None) -> DataFrame:
    """``df`` exchanged once by ``keys`` and sorted by ``keys``, then ``order``, in each task.

    Rows that share ``delivery`` are copies. They have the same keys, so they meet in
    one task and all but one are dropped there, without an exchange of their own. Such
    tables get more tasks the larger they are, so that a task's memory does not grow.
    """
    columns = [F.col(k) for k in keys]
    if not delivery:
        return df.repartition(*columns).sortWithinPartitions(*keys, *order)
    # A number of its own, since Spark would merge the usual tasks into a few large ones.
    placed = df.repartition(TASKS_PER_SPLIT * df.rdd.getNumPartitions(), *columns)
    return placed.dropDuplicates([delivery, *keys]).sortWithinPartitions(*keys, *order)


def per_group(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pa.Table], Iterable[Row]],
    schema: T.StructType,
    order: Sequence[str] = (),
    batch_rows: int = 10_000,
    delivery: str | None = None,
) -> DataFrame:
    """Call ``fn(key values, rows)`` once per group of ``keys`` and emit the
    rows (dicts) it returns, in output batches of about ``batch_rows``.

    One exchange on ``keys`` and a sort by ``keys`` then ``order`` inside each
    partition (the plan of a grouped map), after which each task walks its
    groups in a single Python call. A group's rows arrive sorted by ``order``,
    copies of a ``delivery`` once.
    """
    keys, order = list(keys), list(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[Row] = []
        for key, rows in key_runs(batches, keys):
            out.extend(fn(key, rows))
            if len(out) >= batch_rows:
                yield _batch(out, schema)
                out = []
        if out:
            yield _batch(out, schema)

    return in_groups(df, keys, order, delivery).mapInArrow(run, schema)


# Row functions ---------------------------------------------------------------


def map_rows(
    df: DataFrame,
    fn: Callable[[Row], Any],
    output: str,
    return_type: T.DataType,
) -> DataFrame:
    """One value per input row: ``fn(row)`` in column ``output``."""
    schema = T.StructType([T.StructField(output, return_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([{output: fn(r)} for r in batch.to_pylist()], schema)

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, predicate: Callable[[Row], Any]) -> DataFrame:
    """Rows for which ``predicate(row)`` is true; false or None drops the row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array([predicate(r) is True for r in batch.to_pylist()], type=pa.bool_())
            yield batch.filter(mask)

    return df.mapInArrow(run, df.schema)


def flat_map_rows(
    df: DataFrame,
    fn: Callable[[Row], Iterable[Row]],
    schema: T.StructType | str,
) -> DataFrame:
    """Zero or more output rows (dicts) per input row."""
    out_schema = _schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [o for r in batch.to_pylist() for o in fn(r)]
            yield _batch(rows, out_schema)

    return df.mapInArrow(run, out_schema)


def rows_from(df: DataFrame, handler: type, schema: str, arguments: Sequence[str]) -> DataFrame:
    """Each row of ``df`` beside the rows that a user's table function makes of it.

    ``handler`` is a class whose ``eval`` gets the columns ``arguments`` and yields tuples of
    ``schema``. Rows it makes nothing of are dropped. This is a lateral join, so it works on
    tables and streams and exchanges nothing.
    """
    function = F.udtf(handler, returnType=schema)
    return df.lateralJoin(function(*[F.col(a).outer() for a in arguments]))


def rows_from_groups(df: DataFrame, handler: type, schema: str, by: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The rows that a user's table function makes of each group of ``df``.

    Every group gets a ``handler`` of its own. Its ``eval`` gets the group's rows one by one
    in ``order``, and ``terminate`` is called after the last; both may yield tuples of
    ``schema``. Only what the handler keeps is held in memory.
    """
    table = df.asTable().partitionBy(*by)
    return F.udtf(handler, returnType=schema)(table.orderBy(*order) if order else table)


def task_label() -> str:
    """Label of the running Spark task: stage, partition and attempt."""
    ctx = TaskContext.get()
    if ctx is None:
        return "driver"
    return f"stage-{ctx.stageId()}-partition-{ctx.partitionId()}-attempt-{ctx.attemptNumber()}"


def map_with_lifecycle(
    df: DataFrame,
    fn: Callable[[Row, Any], Row],
    schema: T.StructType | str,
    setup: Callable[[], Any],
    teardown: Callable[[Any], None],
) -> DataFrame:
    """Map rows with set-up once per task before its first row and tear-down
    once after its last (also when the task fails).

    ``setup()`` returns a resource handed to ``fn(row, resource)`` and then to
    ``teardown(resource)``. A retried task runs both again, so they must be
    safe to repeat; a task with no rows still runs them.
    """
    out_schema = _schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup()
        try:
            for batch in batches:
                yield _batch([fn(r, resource) for r in batch.to_pylist()], out_schema)
        finally:
            teardown(resource)

    return df.mapInArrow(run, out_schema)


# Mergeable accumulators -------------------------------------------------------


class Accumulator(Protocol):
    """A mergeable aggregate with its own state type.

    ``create`` gives an empty state; ``add`` folds a batch of one group's rows
    (an Arrow table) into it; ``merge`` combines two states; ``result`` turns
    a state into the output values (a dict).
    """

    def create(self) -> Any: ...

    def add(self, state: Any, rows: pa.Table) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, state: Any) -> Row: ...


def _group_slices(table: pa.Table, keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    if table.num_rows == 0:
        return
    indexed = table.append_column("_i", pa.array(range(table.num_rows), type=pa.int64()))
    groups = indexed.group_by(list(keys), use_threads=False).aggregate([("_i", "list")])
    key_values = [groups.column(k).to_pylist() for k in keys]
    for n, idx in enumerate(groups.column("_i_list").to_pylist()):
        yield tuple(kv[n] for kv in key_values), table.take(pa.array(idx, type=pa.int64()))


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    accumulator: Accumulator,
    result_schema: T.StructType | str,
) -> DataFrame:
    """Aggregate ``df`` per ``keys`` with a user accumulator.

    Stage 1 (``mapInArrow``): every task folds its rows into one state per
    group it sees. Stage 2 (after a shuffle on ``keys``, see ``per_group``):
    the few partial states of each group are merged and finished. Returns
    ``keys`` plus the ``result_schema`` columns.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_state", T.BinaryType())])
    out_schema = T.StructType([*key_fields, *_schema(result_schema).fields])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            for key, rows in _group_slices(pa.Table.from_batches([batch]), keys):
                state = states.get(key)
                states[key] = accumulator.add(accumulator.create() if state is None else state, rows)
        out = [{**dict(zip(keys, k)), "_state": pickle.dumps(s)} for k, s in states.items()]
        yield _batch(out, partial_schema)

    def final(key: tuple, table: pa.Table) -> list[Row]:
        state = accumulator.create()
        for blob in table.column("_state").to_pylist():
            state = accumulator.merge(state, pickle.loads(blob))
        return [{**dict(zip(keys, key)), **accumulator.result(state)}]

    partials = df.mapInArrow(partial, partial_schema)
    return per_group(partials, keys, final, out_schema)


def _windowed(df: DataFrame, time_ms: str, size_ms: int, slide_ms: int | None) -> DataFrame:
    """``df`` with the bounds of each row's window, one row per window it lies in."""
    placed = df.withColumn("_w", window_column(time_ms, size_ms, slide_ms))
    return placed.select("*", *window_bounds("_w")).drop("_w")


def aggregate_windows(
    df: DataFrame,
    key: str,
    time_ms: str,
    size_ms: int,
    accumulator: Accumulator,
    result_schema: T.StructType | str,
    slide_ms: int | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """User accumulator per key and time window; returns key, window bounds and results.

    With ``delivery``, rows may be delivered repeatedly and count once. Copies only meet
    after the exchange, so there are no partial states before it and a window is added up
    in one task. For long windows, drop the copies first instead.
    """
    windowed, keys = _windowed(df, time_ms, size_ms, slide_ms), [key, "window_start", "window_end"]
    if not delivery:
        return aggregate_groups(windowed, keys, accumulator, result_schema)

    def whole(group: tuple, rows: pa.Table) -> list[Row]:
        return [{**dict(zip(keys, group)), **accumulator.result(accumulator.add(accumulator.create(), rows))}]

    schema = T.StructType([*[windowed.schema[k] for k in keys], *_schema(result_schema).fields])
    return per_group(windowed, keys, whole, schema, delivery=delivery)


# Whole-window functions and finishers -----------------------------------------


def process_windows(
    df: DataFrame,
    key: str,
    time_ms: str,
    size_ms: int,
    fn: Callable[[Any, int, int, pa.Table], Iterable[Row]],
    schema: T.StructType | str,
    slide_ms: int | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and window
    with all of the window's rows, copies of a ``delivery`` once; it emits zero
    or more rows (dicts).

    A window's rows are held in memory together, bounded by the window length
    times the key's rate.
    """
    out_schema = _schema(schema)
    windowed = _windowed(df, time_ms, size_ms, slide_ms)

    def run(group: tuple, table: pa.Table) -> Iterable[Row]:
        return fn(group[0], group[1], group[2], table)

    return per_group(windowed, [key, "window_start", "window_end"], run, out_schema, delivery=delivery)


def reduce_windows(
    df: DataFrame,
    key: str,
    time_ms: str,
    size_ms: int,
    order: str,
    fn: Callable[[Row, Row], Row],
    slide_ms: int | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Fold each window's rows strictly in ``order`` with ``fn(state, row) -> state``,
    seeded by its first row; returns the last state with the window's bounds. Copies of
    a ``delivery`` count once."""
    bounds = ["window_start", "window_end"]
    windowed = _windowed(df, time_ms, size_ms, slide_ms)

    names = df.columns

    def own(row: Row) -> Row:
        return {n: row[n] for n in names}

    return fold_groups(
        windowed, [key, *bounds], [order], own, lambda state, row: fn(state, own(row)),
        lambda row, state: {**state, **{c: row[c] for c in bounds}}, windowed.schema, every_row=False,
        delivery=delivery,
    )


def finish_windows(
    aggregated: DataFrame,
    fn: Callable[[Row], Iterable[Row]],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to each pre-aggregated window row (key, bounds, value);
    it emits zero or more rows. The aggregation itself stays native."""
    return flat_map_rows(aggregated, fn, schema)


# Running folds ------------------------------------------------------------------


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    begin: Callable[[Row], Any],
    fold: Callable[[Any, Row], Any],
    emit: Callable[[Row, Any], Row | None],
    schema: T.StructType,
    every_row: bool = True,
    delivery: str | None = None,
) -> DataFrame:
    """Fold the rows of each group in ``order`` and emit from the state after
    every row, or only after the last one of each group.

    ``begin`` makes the state from a group's first row, ``emit`` a row to return
    (or None) from a row and the state after it. The state is carried across
    Arrow batches, so memory does not depend on the size of a group.
    """
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: Any = _NO_KEY
        state, last = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                own = _same_nan([row[k] for k in keys])
                if own == group:
                    state = fold(state, row)
                else:
                    if last is not None and not every_row:
                        out.append(emit(last, state))
                    group, state = own, begin(row)
                if every_row:
                    out.append(emit(row, state))
                last = row
            yield _batch([row for row in out if row is not None], schema)
        if last is not None and not every_row:
            yield _batch([emit(last, state)], schema)

    return in_groups(df, keys, order, delivery).mapInArrow(run, schema)


def running_fold(
    df: DataFrame,
    key: str,
    order: str,
    fn: Callable[[Row, Row], Row],
    associative: bool = False,
    chunks: int | None = None,
    earlier: DataFrame | None = None,
    spread: DataFrame | None = None,
) -> DataFrame:
    """Fold each key's rows in ``order`` with ``fn(state, row) -> state``,
    seeded by the key's first row, emitting the state after every row.

    ``earlier`` holds the last states of keys that had rows before these, with the
    columns of ``df``; their folds go on from there.

    Output: ``order`` of each row plus the state's fields (the input schema).
    Without ``associative`` each key is folded sequentially in one task.

    With ``associative=True`` (``fn(fn(a, b), c) == fn(a, fn(b, c))``) each
    key with a large share of all rows is cut into ordered chunks of ``order``
    and spreads over many tasks, in three passes: (1) each of its chunks is
    folded to its total; (2) per key, the totals are folded in chunk order into
    the seed of every following chunk (one small row per key and chunk); (3) the
    seeds are unioned into the rows, sorted first within their chunk, and each
    chunk is folded from its seed. The rows of all other keys only take part in
    the last pass. Where ``df`` takes long to make, ``spread`` names a table with
    ``key`` and ``order`` spread alike, to find large keys and chunks from.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    state_type = T.StructType(fields)
    out_schema = T.StructType([T.StructField("_order", df.schema[order].dataType), *fields])

    def own(row: Row) -> Row:
        return {n: row[n] for n in names}

    def is_seed(row: Row) -> bool:
        return row.get("_flag") == 0

    def from_seeds(rows: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
        return fold_groups(
            rows, keys, by,
            lambda row: row["_seed"] if is_seed(row) else own(row),
            lambda state, row: fn(state, own(row)),
            lambda row, state: None if is_seed(row) else {"_order": row[order], **state},
            out_schema,
        )

    def seeded(rows: DataFrame, seeds: DataFrame) -> DataFrame:
        """Rows, and before them the states that their keys (or chunks of keys) start with."""
        plain = rows.withColumn("_flag", F.lit(1)).withColumn("_seed", F.lit(None).cast(state_type))
        empty = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in seeds.columns}
        return plain.unionByName(seeds.select("*", *empty.values(), F.lit(0).alias("_flag")))

    states = None if earlier is None else earlier.select(key, F.struct(*names).cast(state_type).alias("_seed"))
    if not associative:
        return from_seeds(df, [key], [order]) if states is None else from_seeds(seeded(df, states), [key], ["_flag", order])

    place = [df.schema[key], T.StructField("_chunk", T.LongType())]
    spread, chunks = df if spread is None else spread, chunks or default_chunks(df)
    # Hashes are never null and take little memory. A key that shares one with a large key is cut too, which does no harm.
    hashed = F.xxhash64(key)
    counts = spread.groupBy(hashed.alias("_large")).agg(F.count(F.lit(1)).alias("_rows"))
    # No more than SHARES * chunks keys can be so large, however many there are.
    large = F.broadcast(counts.where(F.col("_rows") * SHARES * chunks > counts.agg(F.sum("_rows")).scalar()).select("_large"))
    is_large = F.col("_large").isNotNull()
    chunk = F.when(is_large, chunk_column(spread, order, chunks)).otherwise(F.lit(0)).cast("long")
    placed = df.join(large, hashed == F.col("_large"), "left").withColumn("_chunk", chunk)
    base = placed.select(*names, "_chunk")
    totals = fold_groups(
        placed.where(is_large).select(*names, "_chunk"), [key, "_chunk"], [order], own, lambda state, row: fn(state, own(row)),
        lambda row, state: {key: row[key], "_chunk": row["_chunk"], "_s": state},
        T.StructType([*place, T.StructField("_s", state_type)]), every_row=False,
    )
    if states is not None:
        totals = totals.unionByName(states.select(key, F.lit(-1).cast("long").alias("_chunk"), F.col("_seed").alias("_s")))
    # The state is the total through a chunk and the one before it, which seeds the chunk.
    seeds = fold_groups(
        totals, [key], ["_chunk"],
        lambda row: (row["_s"], None),
        lambda state, row: (fn(state[0], row["_s"]), state[0]),
        lambda row, state: None if state[1] is None else {key: row[key], "_chunk": row["_chunk"], "_seed": state[1]},
        T.StructType([*place, T.StructField("_seed", state_type)]),
    )
    if states is not None:
        whole = states.join(large, hashed == F.col("_large"), "left_anti")
        seeds = seeds.unionByName(whole.select(key, F.lit(0).cast("long").alias("_chunk"), "_seed"))
    return from_seeds(seeded(base, seeds), [key, "_chunk"], ["_flag", order])
