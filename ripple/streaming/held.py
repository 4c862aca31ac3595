"""Keyed state for streams: rows wait in Spark's state store until their turn.

``with_state`` keeps the rows of a key until the watermark has passed their time
and then hands them, together, to a function with the key's own state. A timeout
wakes a key for which no further row comes. Rows that come later than the
watermark are dropped by Spark, which counts them in the query's progress.
``with_clock`` does the same by the time at which rows are processed.

pandas has one value for null and NaN. Columns of doubles therefore travel with a
second column that says which values are known (``split_nulls``, ``join_nulls``).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripple.operators.rolling import Running

KNOWN = "_known"

#: Gets the key, the rows whose turn it is, the key's state (None at first) and the time
#: before which no more rows can come. Returns rows to emit, or None, and the new state.
Take = Callable[[tuple, pd.DataFrame, Any, int], tuple[pd.DataFrame | None, Any]]


STATE = "waiting binary, own binary"
#: Waiting rows are compressed in parts of about so many.
PART_ROWS = 20_000
#: A part says where its rows lie by one in so many of them.
STEP = 1_000
#: A function gets about so many rows of a key at a time.
AT_ONCE = 50_000
#: Before all times.
NEVER = -(1 << 62)


class Part(NamedTuple):
    """Waiting rows of a key: how many, when the first and the last are free, places in their order, and the rows, compressed."""

    rows: int
    first: int
    last: int
    places: np.ndarray
    size: int
    data: bytes

    @staticmethod
    def of(frames: list[pd.DataFrame], at: str, order: str) -> Part:
        rows = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
        times, raw = rows[at].to_numpy(), pickle.dumps(rows, 5)
        places = np.sort(rows[order].to_numpy())
        places = np.append(places[::STEP], places[-1])
        return Part(len(rows), int(times.min()), int(times.max()), places, len(raw), pa.compress(raw, "zstd", asbytes=True))

    def frame(self) -> pd.DataFrame:
        return pickle.loads(pa.decompress(self.data, self.size, "zstd", asbytes=True))


def in_stretches(parts: list[Part], order: str) -> Iterator[tuple[pd.DataFrame, bool]]:
    """The rows of ``parts`` in stretches of ``order``, and whether a stretch is the last. Only one is in memory at a time."""
    places = np.sort(np.concatenate([p.places for p in parts]))
    cuts = np.unique(places[:: AT_ONCE // STEP])[1:].tolist() if sum(p.rows for p in parts) > AT_ONCE else []
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        found = []
        for part in parts:
            if (high is None or part.places[0] < high) and (low is None or part.places[-1] >= low):
                rows = part.frame()
                if cuts:
                    place = rows[order].to_numpy()
                    rows = rows[(place >= (place.min() if low is None else low)) & ((place < high) if high is not None else True)]
                found.append(rows)
        yield pd.concat(found, ignore_index=True), high is None


def taken(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState, now: int, at: str, order: str,
          take: Take) -> Generator[pd.DataFrame, None, int | None]:
    """Hand on the rows whose time ``at`` is up to ``now``, in stretches of ``order``. Emits what ``take`` does and returns when
    the next row's turn is."""
    waiting, own = state.get if state.exists else (None, None)
    parts, own = pickle.loads(waiting) if waiting else [], own and pickle.loads(own)
    new = [parts.pop().frame()] if parts and parts[-1].rows < PART_ROWS else []
    for frame in rows:
        if len(frame):
            new.append(frame)
        if sum(map(len, new)) >= PART_ROWS:
            parts.append(Part.of(new, at, order))
            new = []
    if new:
        parts.append(Part.of(new, at, order))
    free, later = [], []
    for part in parts:
        if part.first <= now < part.last:
            frame = part.frame()
            due = frame[at] <= now
            free.append(Part.of([frame[due]], at, order))
            later.append(Part.of([frame[~due]], at, order))
        else:
            (free if part.last <= now else later).append(part)
    del parts, waiting
    if free:
        for stretch, last in in_stretches(free, order):
            out, own = take(key, stretch, own, now if last else NEVER)
            if out is not None and len(out):
                yield out
    state.update((pickle.dumps(later, 5) if later else None, None if own is None else pickle.dumps(own, 5)))
    return min((part.first for part in later), default=None)


def doubles(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]


def split_nulls(df: DataFrame) -> DataFrame:
    """Add a column for each column of doubles that says which values are known."""
    return df.select("*", *[F.col(c).isNotNull().alias(c + KNOWN) for c in doubles(df.schema)])


def join_nulls(df: DataFrame) -> DataFrame:
    """Undo ``split_nulls``: missing values that are known were NaN."""
    nan = F.lit(float("nan"))

    def value(c: str) -> Column:
        return F.when(F.col(c + KNOWN), F.coalesce(c, nan)).alias(c) if c + KNOWN in df.columns else F.col(c)

    return df.select(*[value(c) for c in df.columns if not c.endswith(KNOWN)])


def with_state(df: DataFrame, keys: Sequence[str], take: Take, at: str, order: str, schema: str) -> DataFrame:
    """Apply ``take`` to the rows of each key of a stream once its watermark has reached their time ``at`` (milliseconds).

    Many rows are handed on in several calls, by ascending ``order``; rows that are equal in it stay together.
    """

    def run(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        timeless = (r.drop(columns="event_time") for r in rows)
        turn = yield from taken(key, timeless, state, state.getCurrentWatermarkMs(), at, order, take)
        if turn is not None:
            state.setTimeoutTimestamp(turn)

    grouped = split_nulls(df).groupBy(*keys)
    return join_nulls(grouped.applyInPandasWithState(run, schema, STATE, "append", GroupStateTimeout.EventTimeTimeout))


def with_clock(df: DataFrame, keys: Sequence[str], take: Take, size_ms: int, schema: str) -> DataFrame:
    """Apply ``take`` to the rows of each key that are processed in the same window of the clock, once it is over.

    Rows get the end of that window as ``window_end``.
    """

    def run(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        placed = (r.assign(window_end=now - now % size_ms + size_ms) for r in rows)
        turn = yield from taken(key, placed, state, now, "window_end", "window_end", take)
        if turn is not None:
            state.setTimeoutDuration(turn - now)

    grouped = split_nulls(df).groupBy(*keys)
    return join_nulls(grouped.applyInPandasWithState(run, schema, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout))


# Running values --------------------------------------------------------------------------


def in_order(rows: pd.DataFrame, order: Sequence[str]) -> pd.DataFrame:
    """Rows in ``order``, copies of a row once."""
    return rows.drop_duplicates(list(order)).sort_values(list(order), ignore_index=True)


def running(key: str, order: Sequence[str], measures: Sequence[Running]) -> tuple[Take, str]:
    """Running values of each key's rows, and their columns: ``order``, the key and the measures."""

    def values(rows: pd.DataFrame, m: Running, old: Any) -> tuple[np.ndarray, np.ndarray, Any]:
        """Running values, which of them are known, and the last one with the number of values so far."""
        before, last = old or (0, np.nan)
        known = rows[m.column + KNOWN].to_numpy(bool) if m.column and m.column + KNOWN in rows else np.ones(len(rows), bool)
        count = before + np.cumsum(known)
        if m.kind == "count":
            return count, count >= 0, (int(count[-1]), np.nan)
        if m.kind == "first":
            first = last if before else rows[m.column].iloc[0]
            return np.full(len(rows), first), count >= 0, (1, first)
        v = rows[m.column].to_numpy(float)
        if m.kind == "min":
            now = np.fmin.accumulate(np.append(last, np.where(known, v, np.nan)))[1:]
        elif m.kind == "max":
            now = np.maximum.accumulate(np.append(last if before else -np.inf, np.where(known, v, -np.inf)))[1:]
        else:
            now = np.cumsum(np.append(last if before else 0.0, np.where(known, v, 0.0)))[1:]
        return now, count > 0, (int(count[-1]), float(now[-1]))

    def take(keys: tuple, rows: pd.DataFrame, own: Any, watermark: int) -> tuple[pd.DataFrame, Any]:
        rows = in_order(rows, order)
        own = own or {}
        out = {**{c: rows[c] for c in order}, key: rows[key]}
        with np.errstate(invalid="ignore"):
            for m in measures:
                out[m.name], known, own[m.name] = values(rows, m, own.get(m.name))
                if m.kind in ("min", "max", "sum"):
                    out[m.name + KNOWN] = known
        return pd.DataFrame(out), own

    kinds = {"count": "{0} long", "first": "{0} long"}
    return take, ", ".join(kinds.get(m.kind, "{0} double, {0}" + KNOWN + " boolean").format(m.name) for m in measures)


def arrow_table(rows: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    """Columns of ``rows`` as an Arrow table, with null and NaN kept apart."""
    known = {c: ~rows[c + KNOWN].to_numpy(bool) for c in schema.names if c + KNOWN in rows}
    return pa.table([pa.array(rows[f.name].to_numpy(), f.type, mask=known.get(f.name)) for f in schema], schema=schema)


# Lateness ----------------------------------------------------------------------------------

#: Rows that arrive in the same stretch of so many milliseconds are judged by one task.
STRETCH_MS = 240_000
#: Groups of stretches; each has a state of its own.
SLICES = 512


def with_marks(df: DataFrame, arrival: str, time: str) -> DataFrame:
    """Place rows in slices by arrival, and tell the slices the highest ``time`` of the rows in earlier stretches.

    Each task tells it once, after its rows. A slice only hears of the last stretch before each
    of its own, so there are about as many marks as stretches and slices together.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("slice", T.IntegerType()), T.StructField("mark", T.BooleanType()),
                           T.StructField("at", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest: dict[int, int] = {}
        for batch in batches:
            if not len(batch):
                continue
            arrived, times = batch.column(arrival).to_numpy(), batch.column(time).to_numpy()
            stretch = arrived // STRETCH_MS
            own = [pa.array((stretch % SLICES).astype(np.int32)), pa.array(np.zeros(len(batch), bool)), pa.array(arrived)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], names=schema.names)
            order = np.argsort(stretch, kind="stable")
            firsts = np.flatnonzero(np.diff(stretch[order], prepend=stretch[order[0]] - 1))
            for n, top in zip(stretch[order][firsts].tolist(), np.maximum.reduceat(times[order], firsts).tolist(), strict=True):
                highest[n] = max(top, highest.get(n, top))
        if not highest:
            return
        stretches = np.array(sorted(highest))
        upto = np.maximum.accumulate([highest[n] for n in stretches.tolist()])
        # The slices of the stretches after each one, up to the next; after the last one all slices.
        slices = np.minimum(np.diff(stretches, append=stretches[-1] + SLICES), SLICES)
        told = np.repeat(np.arange(len(stretches)), slices)
        nth = np.arange(len(told)) - np.repeat(np.cumsum(slices) - slices, slices)
        marks = {arrival: stretches[told] * STRETCH_MS, time: upto[told], "slice": ((stretches[told] + 1 + nth) % SLICES).astype(np.int32),
                 "mark": np.ones(len(told), bool), "at": np.full(len(told), -1)}
        types = {**{f.name: f.type for f in batch.schema}, "slice": pa.int32(), "mark": pa.bool_(), "at": pa.int64()}
        # Whole numbers stay filled, since pandas would turn a column with nulls into doubles. Marks come before all rows.
        columns = [pa.array(marks[c], t) if c in marks else pa.array(np.full(len(told), NEVER)) if t == pa.int64() else pa.nulls(len(told), t)
                   for c, t in types.items()]
        yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)


def judged(order: str, arrival: str, time: str) -> Take:
    """Add ``behind_ms``: how far a row's time is below the highest of all rows before it in ``order``.

    Earlier stretches count by their marks, the row's own stretch by its rows.
    """

    def take(keys: tuple, rows: pd.DataFrame, own: Any, watermark: int) -> tuple[pd.DataFrame | None, Any]:
        own = own or {"marks": {}, "top": None, "stretch": None, "highest": None}
        told = rows["mark"].to_numpy(bool)
        marks, top = own["marks"], own["top"]
        for stretch, highest in (rows.loc[told, time].groupby(rows.loc[told, arrival] // STRETCH_MS).max()).items():
            marks[int(stretch)] = max(int(highest), marks.get(int(stretch), int(highest)))
        rows = in_order(rows[~told], [order])
        out = None
        if len(rows):
            none = np.iinfo(np.int64).min
            stretch, times = (rows[arrival] // STRETCH_MS).to_numpy(np.int64), rows[time].to_numpy(np.int64)
            numbers = sorted(marks)
            upto = np.maximum.accumulate([none if top is None else top, *(marks[n] for n in numbers)])
            before = upto[np.searchsorted(numbers, stretch)] if numbers else np.full(len(rows), upto[0])
            same = pd.Series(times).groupby(stretch).cummax().groupby(stretch).shift(1)
            inside = np.where(same.isna(), none, same.fillna(0)).astype(np.int64)
            if own["stretch"] is not None:
                before = np.where(stretch == own["stretch"], np.maximum(before, own["highest"]), before)
            highest = np.maximum(before, inside)
            out = rows.drop(columns=["slice", "mark", "at"]).assign(behind_ms=np.where(highest == none, 0, highest - times))
            last = stretch == stretch[-1]
            carried = own["highest"] if own["stretch"] == stretch[-1] else none
            own = own | {"stretch": int(stretch[-1]), "highest": int(max(times[last].max(), carried))}
        passed = [n for n in marks if n < watermark // STRETCH_MS]
        tops = [marks.pop(n) for n in passed] + ([] if top is None else [top])
        return out, own | {"marks": marks, "top": max(tops, default=None)}

    return take
