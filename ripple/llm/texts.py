"""Whole columns of text as numpy arrays: blocks, words, lines and hashes.

Functions here run inside tasks. They look at the UTF-8 bytes of many texts at
once, so no Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True

BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class Texts:
    """The texts of one block: ``data`` holds their bytes end to end, text i from ``offsets[i]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[ends[0] : ends[-1]]
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text at most, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        upto = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(upto):
            before = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def lowered(data: np.ndarray) -> np.ndarray:
    """``data`` with A to Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, kept for the process and grown as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, BLOCK_BYTES * 5 // 4)
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            up, down = np.full(size, BASE), np.full(size, inverse)
            up[0] = down[0] = 1
            cls.up, cls.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return cls.up[: n + 1], cls.down[: n + 1]


class Hashes:
    """64-bit hashes of any ranges of items, from one pass over them.

    Items are bytes or hashes of words. Equal sequences have equal hashes wherever
    they stand.
    """

    def __init__(self, items: np.ndarray):
        values = BYTE_VALUES[items] if items.dtype == np.uint8 else items
        up, self.down = _Powers.upto(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every range of ``width`` items, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[width:] - self.sums[:n]) * self.down[:n])


def word_bounds(texts: Texts, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text (and the end) its first word's number."""
    data = texts.data if data is None else data
    word = ~IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = np.flatnonzero(np.diff(texts.offsets))
    heads, tails = texts.offsets[filled], texts.offsets[filled + 1] - 1
    first[heads], last[tails] = word[heads], word[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets)


def owners(firsts: np.ndarray) -> np.ndarray:
    """For runs that begin at ``firsts`` (the last entry is the end): each item's run."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def sums(values: np.ndarray, bounds: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``values`` in each run between bounds (or from ``bounds`` to ``ends``); empty runs give 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]] if ends is None else total[ends] - total[bounds]


def line_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines (without their line feeds), and each text's first line's number.

    Every text has at least one line, if only an empty one.
    """
    feeds = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([texts.offsets[:-1], feeds + 1])
    kind = np.concatenate([np.zeros(len(texts), np.int8), np.ones(len(feeds), np.int8)])
    text = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.offsets, feeds, "right") - 1])
    order = np.lexsort((kind, starts, text))
    starts, text = starts[order], text[order]
    firsts = np.searchsorted(text, np.arange(len(texts) + 1))
    ends = np.append(starts[1:] - 1, 0)
    ends[firsts[1:] - 1] = texts.offsets[1:]
    return starts, ends, firsts
