"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and stored by bit: one bitmap over all rows of
a block for each bit of each component. A query adds the bitmaps that its own
bits select, with carry-save adders, into the bitmaps of the scores. The k best
rows are then read off from the highest score bit downward, and rows that are
still equal after the last bit are taken by id.

Row blocks meet blocks of queries in one equi-join, so neither side has to fit
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ripple.llm.tables import stored

#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 256
#: Longest vector. Inner products of quantised vectors up to it fit in 64 bits.
LONGEST = 2.0**31 / SCALE - 1
#: Stands for a null id, before all others.
NO_ID = -(1 << 63)
ROWS = 16_384
QUERIES = 256


def usable(vector: Column) -> Column:
    """Whether a vector exists, all of its components are numbers and it is no longer than ``LONGEST``."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double"), 2))
    # Null and NaN stay what they are in the sum; NaN is above every number.
    return F.coalesce(squares <= LONGEST**2, F.lit(False))


def quantised(column: pa.Array) -> np.ndarray:
    """One row of integers per vector; shorter vectors are filled up with zeros."""
    bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), int(np.diff(bounds).max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    out[row, np.arange(len(flat)) - bounds[row]] = np.floor(SCALE * flat)
    return out


def collected(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and quantised vectors of up to ``rows`` rows at a time, in the order of their ids."""
    held: list[pa.RecordBatch] = []
    for batch in [*_cut(batches, rows), None]:
        if held and (batch is None or sum(map(len, held)) + len(batch) > rows):
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table["vec_id"].cast(pa.int64()).fill_null(NO_ID)
            table = table.set_column(0, "vec_id", ids).sort_by("vec_id")
            yield table["vec_id"].to_numpy(), quantised(table["embedding"].combine_chunks())
            held = []
        if batch is not None:
            held.append(batch)


def _cut(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def sliced(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of ``values`` by component and bit (as 64-bit words), and the least value of each component."""
    low = values.min(axis=0)
    above = (values - low).T
    bits = max(1, int(above.max(initial=0)).bit_length())
    padded = np.zeros((len(above), bits, -(-len(values) // 64) * 64), bool)
    for bit in range(bits):
        padded[:, bit, : len(values)] = above >> bit & 1
    return np.packbits(padded, axis=2, bitorder="little").view(np.uint64), low


def added(slices: np.ndarray, low: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of the inner products with ``query``, lowest bit first, and a constant to add to them.

    A negative factor selects the complement of its component, which turns the
    sum into one of positive terms.
    """
    _, bits, words = slices.shape
    size, negative = np.abs(query), query < 0
    shift = sum(map(int.__mul__, query.tolist(), low.tolist())) - int(size[negative].sum()) * ((1 << bits) - 1)
    terms = slices ^ np.where(negative, ~np.uint64(0), np.uint64(0))[:, None, None]
    chosen = [np.flatnonzero(size >> bit & 1) for bit in range(int(size.max(initial=0)).bit_length())]
    out: list[np.ndarray] = []
    carried = np.zeros((0, words), np.uint64)
    place = 0
    while place < len(chosen) + bits or len(carried):
        parts = [terms[rows, place - bit] for bit, rows in enumerate(chosen) if 0 <= place - bit < bits]
        column = np.concatenate([carried, *parts])
        carries = []
        while len(column) > 1:
            third = len(column) // 3
            if third:
                a, b, c = (column[k * third : (k + 1) * third] for k in range(3))
                either = a ^ b
                total, carry = either ^ c, a & b | either & c
            else:
                total, carry = column[:1] ^ column[1:], column[:1] & column[1:]
            carries.append(carry)
            column = np.concatenate([total, column[3 * third :]]) if third else total
        out.append(column[0] if len(column) else np.zeros(words, np.uint64))
        carried = np.concatenate(carries) if carries else np.zeros((0, words), np.uint64)
        place += 1
    return out, shift


def highest(scores: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` allowed rows with the highest scores; of equal ones, the first."""
    sure, equal = np.zeros_like(allowed), allowed
    for bits in scores[::-1]:
        with_bit = equal & bits
        found = sure | with_bit
        count = int(np.bitwise_count(found).sum())
        if count > k:
            equal = with_bit
        else:
            sure, equal = found, equal & ~bits
            if count == k:
                return _rows(sure)
    best = _rows(sure)
    return np.concatenate([best, _rows(equal)[: k - len(best)]])


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def build_index(vectors: DataFrame) -> DataFrame:
    """The bit-sliced index of ``vectors`` (vec_id, embedding), one row per block of rows."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in collected(batches, ROWS):
            slices, low = sliced(values)
            row = [ids.tobytes(), slices.tobytes(), low.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], ["ids", "slices", "low"])

    return vectors.select("vec_id", "embedding").mapInArrow(build, "ids binary, slices binary, low binary")


def query_blocks(queries: DataFrame) -> DataFrame:
    """Queries (vec_id, embedding) as blocks of quantised vectors."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in collected(batches, QUERIES):
            row = [ids.tobytes(), values.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], ["query_ids", "queries"])

    return queries.select("vec_id", "embedding").mapInArrow(build, "query_ids binary, queries binary")


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product, for every query.

    Returns query_id, rank (from 1), vec_id and score; equal scores rank by
    vec_id. A query never finds rows with its own id. Null ids are one id, before
    all others. Vectors that are null, hold a null or non-finite component or are
    longer than ``LONGEST`` take no part; missing components of shorter vectors count
    as 0, so empty vectors score 0 with all; a query without candidates has no row.
    Equal queries are one; repeated rows are candidates each; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, low = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["low"], np.int64)
                words = -(-len(ids) // 64)
                bits = len(row["slices"]) // (8 * words * max(1, len(low)))
                slices = np.frombuffer(row["slices"], np.uint64).reshape(len(low), bits, words)
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                asked = np.frombuffer(row["queries"], np.int64)
                asked = asked.reshape(len(query_ids), len(asked) // len(query_ids))
                shared = min(len(low), asked.shape[1])
                everyone = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
                found = []
                for query_id, query in zip(query_ids, asked[:, :shared], strict=True):
                    scores, shift = added(slices[:shared], low[:shared], query)
                    allowed = everyone.copy()
                    for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                        allowed[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                    best = highest(scores, allowed, k)
                    # Parts of a score may need more than 64 bits; their sum does not, and is right without the rest.
                    score = np.full(len(best), shift % (1 << 64), np.uint64)
                    for bit, bitmap in enumerate(scores[:64]):
                        score += (bitmap[best // 64] >> (best % 64).astype(np.uint64) & np.uint64(1)) << np.uint64(bit)
                    found.append(np.column_stack([np.full(len(best), query_id), ids[best], score.view(np.int64)]))
                table = np.concatenate(found)
                columns = [pa.array(c, mask=c == NO_ID) for c in table.T[:2]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(table.T[2])], ["query_id", "vec_id", "score"])

    index = stored(build_index(vectors.where(usable(F.col("embedding")))), "bit-slices")
    groups = max(1, index.count())
    asked = query_blocks(queries.where(usable(F.col("embedding"))).select("vec_id", "embedding").distinct()).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    placed = index.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    # Queries are repeated for every place, which Spark's estimate of their size leaves out. A broadcast would take
    # all of them through the driver, so both sides are exchanged.
    met = asked.repartition(groups, "place").join(placed.repartition(groups, "place").hint("merge"), "place")
    found = met.select("ids", "slices", "low", "query_ids", "queries").mapInArrow(
        find, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
