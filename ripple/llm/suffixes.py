"""Remove long byte strings that a corpus holds more than once.

Spans of text that share a gram are compared by their common prefixes. These come
from the Burrows-Wheeler transform of the spans, without comparing any suffixes:
extending all strings found so far by one letter to the left, breadth first, gives
the places where neighbouring suffixes part after 0, 1, 2, ... letters. The search
stops at the wanted length. Neighbours that have not parted by then repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.llm.repeats import Unit, repeated_windows
from ripple.llm.texts import blocks

LENGTH = 400
GRAMS = (200, 300, 360, 400)


def suffix_order(letters: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``letters`` (16-bit, fewer than 2**21) in the order of their first ``depth`` letters at least."""
    padded = np.append(letters, np.zeros(3, np.uint16)).astype(np.uint64)
    key = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
    sorted_to = 4
    while True:
        order = np.argsort(key)
        if sorted_to >= depth:
            return order
        ordered = key[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        if new.all():
            return order
        rank = np.zeros(len(key) + 2 * sorted_to, np.uint64)
        rank[order] = np.cumsum(new)
        second, third = rank[sorted_to:-sorted_to], rank[2 * sorted_to :]
        key = rank[: len(key)] << np.uint64(42) | second << np.uint64(21) | third
        sorted_to *= 3


def parted(order: np.ndarray, letters: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``length`` letters with the one before it in ``order``.

    Two neighbours that begin with the same letter share one letter more than the
    suffixes after that letter do. If those are neighbours too, the two part one
    step after them; else one step after any pair between them has parted.
    """
    transform = letters[order - 1]
    preceded = np.argsort(transform, kind="stable")
    extended = np.empty_like(preceded)
    extended[preceded] = np.arange(len(preceded))
    done = np.append(True, transform[preceded[1:]] != transform[preceded[:-1]])
    runs = np.append(False, transform[1:] == transform[:-1])
    apart = np.flatnonzero(~done)
    apart = apart[preceded[apart] - preceded[apart - 1] > 1]
    low, high = preceded[apart - 1], preceded[apart]
    latest = np.flatnonzero(done)
    for _ in range(1, length):
        upto = np.cumsum(done, dtype=np.int32)
        found = upto[high] > upto[low]
        latest = extended[latest[runs[latest]]]
        latest = np.concatenate([latest[~done[latest]], apart[found]])
        if not len(latest):
            break
        done[latest] = True
        rest = ~found
        apart, low, high = apart[rest], low[rest], high[rest]
    return done


def repeated_starts(letters: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` letters from each place on also start at another place."""
    order = suffix_order(letters, length)
    apart = parted(order, letters, length)
    out = np.empty(len(letters), bool)
    out[order] = ~apart | ~np.append(apart[1:], True)
    return out


def match_spans(texts: list[bytes], group: np.ndarray, window: int, gram: int, before: np.ndarray) -> np.ndarray:
    """Runs of windows that occur more than once, as rows of span, first and last window and 0.

    The gram that a group shares counts as one letter of its own, so strings are
    shorter by it, and only spans of one group can match.
    """
    length = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    firsts = np.concatenate([[0], np.cumsum(length + 1)])
    letters = data.astype(np.uint16) + np.uint16(1)
    letters[firsts[1:] - 1] = 0
    at = firsts[:-1] + before
    letters[at] = group + 257
    hidden = np.zeros(len(letters) + 1, np.int8)
    hidden[at + 1] += 1
    hidden[at + gram] -= 1
    letters = letters[np.cumsum(hidden[:-1]) == 0]
    firsts -= np.arange(len(firsts)) * (gram - 1)
    repeats = repeated_starts(letters, window - gram + 1)
    # Only windows that lie in a span as a whole start before its last gram place.
    inside = np.zeros(len(letters) + 1, np.int8)
    inside[firsts[:-1]] += 1
    inside[firsts[:-1] + length - window + 1] -= 1
    marked = np.append(repeats & (np.cumsum(inside[:-1]) > 0), False).astype(np.int8)
    edges = np.diff(marked, prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    span = np.searchsorted(firsts, starts, "right") - 1
    return np.column_stack([span, starts - firsts[span], ends - firsts[span], np.zeros_like(span)])


def covered(ranges: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` items lie in any of the ``ranges`` (first, and last plus one)."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, ranges[:, 0], 1)
    np.add.at(change, ranges[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


#: Stands for a null id, and comes before all others.
NO_ID = -(1 << 63)


def identified(docs: DataFrame, *more: Column) -> DataFrame:
    """Rows as ``row`` (a hash of id and text, equal for repeated rows), ``doc``, ``text`` and ``more``."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), doc.alias("doc"), "text", *more)


def named(found: DataFrame) -> DataFrame:
    """``found`` with its null ids back in doc_id."""
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def with_ranges(texts: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Add to each row of ``texts`` the ranges of items that its ``windows`` cover, as ``ranges``."""
    pair = F.array("first", F.col("last") + width)
    ranges = windows.groupBy("row").agg(F.collect_set(pair).alias("ranges"))
    return texts.join(ranges, "row", "left")


def repeated_bytes(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add to ``texts`` (row, doc, text) the byte ranges that strings of ``length`` bytes found elsewhere cover."""
    grams = tuple(max(1, length * g // LENGTH) for g in GRAMS)
    unit = Unit(words=False, window=length, grams=grams)
    return with_ranges(texts, repeated_windows(texts, unit, Matching(length)), length)


@dataclass(frozen=True)
class Matching:
    """Matches spans by their bytes; which document comes first does not matter."""

    window: int

    def __call__(self, texts: list[bytes], group: np.ndarray, least: np.ndarray, before: np.ndarray, gram: int) -> np.ndarray:
        return match_spans(texts, group, self.window, gram, before)


def kept_bytes(block: pa.RecordBatch) -> Iterator[tuple[bytes, int, int]]:
    """For each row of text and ranges: the bytes outside all ranges, how many lie inside, and in how many runs."""
    texts = block.column("text").cast(pa.binary()).to_pylist()
    for text, ranges in zip(texts, block.column("ranges").to_pylist(), strict=True):
        text = text or b""
        if not ranges:
            yield text, 0, 0
            continue
        gone = covered(np.array(ranges), len(text))
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        yield np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def repeated_byte_counts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeated strings leaves of every document.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept_sha256. A
    byte goes if a string of ``length`` bytes around it also starts anywhere else,
    in the same text or another. Null and empty texts have 0 bytes; equal rows are
    copies of each other; other columns are ignored.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            kept = [(len(k), gone, runs, hashlib.sha256(k).hexdigest()) for k, gone, runs in kept_bytes(block)]
            left, gone, runs, digest = zip(*kept, strict=True)
            columns = [np.add(left, gone), np.array(gone), np.array(runs), pa.array(digest)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), *[pa.array(c) for c in columns]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    found = repeated_bytes(identified(docs), length).select("doc", "text", "ranges")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return named(found.mapInArrow(summarise, schema))


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` without the strings of ``length`` bytes that occur more than once.

    Characters of which only some bytes are left go too; ``n_chars``, where there
    is one, follows the text. Null texts stay null, all other columns stay as they
    are, and a text may become empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            left = [kept.decode("utf-8", "ignore") for kept, _, _ in kept_bytes(block)]
            yield pa.RecordBatch.from_arrays([block.column("record"), pa.array(left, pa.string()), block.column("missing")], ["record", "left", "missing"])

    # The record goes without its text, which is carried once.
    record = F.struct(*[F.lit(None).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns])
    texts = identified(docs, record.alias("record"), F.col("text").isNull().alias("missing"))
    found = repeated_bytes(texts, length)
    schema = T.StructType([found.schema["record"]]).add("left", "string").add("missing", "boolean")
    text = F.when(~F.col("missing"), F.col("left"))
    own = {"text": text, "n_chars": F.when(~F.col("missing"), F.length("left").cast("long"))}
    return found.mapInArrow(cut, schema).select(
        *[own.get(c, F.col("record")[c]).alias(c) for c in docs.columns]
    )
