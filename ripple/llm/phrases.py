"""Remove passages that an earlier document of the corpus has too.

Windows of 50 words that several spans of text share are confirmed first and
compiled into Aho-Corasick automata, one for each shard of spans. Every span of
the shard is then streamed through its automaton, which finds every occurrence.
Spans of all documents whose windows might match come to the same shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ripple.llm.repeats import Unit, repeated_windows
from ripple.llm.suffixes import covered, identified, named, with_ranges
from ripple.llm.texts import Hashes, blocks

WORDS = 50
GRAMS = (25, 40, 50)
#: Words become letters from here on; the code points of surrogates lie below.
FIRST_LETTER = 0xE000


@dataclass(frozen=True)
class Automata:
    """Matches spans by their words and finds the least document that has each window."""

    window: int

    def __call__(self, texts: list[bytes], group: np.ndarray, least: np.ndarray, before: np.ndarray, gram: int) -> np.ndarray:
        numbers: dict[bytes, int] = {}
        words = [[numbers.setdefault(w, len(numbers)) for w in text.split()] for text in texts]
        firsts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        ids = np.concatenate(words).astype(np.uint32)
        letters = (ids + np.uint32(FIRST_LETTER)).tobytes().decode("utf-32-le")
        phrases = self.recurring(ids, firsts, least)
        if not phrases:
            return np.zeros((0, 4), np.int64)
        automaton = ahocorasick.Automaton()
        for start, document in phrases:
            automaton.add_word(letters[start : start + self.window], document)
        automaton.make_automaton()
        found = []
        for span, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
            own = int(least[span])
            for end, document in automaton.iter(letters[a:b]):
                if document < own:
                    found.append((span, end - self.window + 1, document))
        return joined(np.array(found, np.int64).reshape(-1, 3))

    def recurring(self, ids: np.ndarray, firsts: np.ndarray, least: np.ndarray) -> list[tuple[int, int]]:
        """Place and least document of each different window that spans of several documents have."""
        count = np.maximum(np.diff(firsts) - self.window + 1, 0)
        span = np.repeat(np.arange(len(count)), count)
        starts = np.arange(len(span)) - np.repeat(np.cumsum(count) - count - firsts[:-1], count)
        hashes = Hashes(ids.astype(np.uint64) * np.uint64(2) + np.uint64(1)).windows(self.window)[starts]
        order = np.lexsort((least[span], hashes))
        hashes, document = hashes[order], least[span][order]
        heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        tails = np.append(heads[1:], len(hashes)) - 1
        several = document[heads] != document[tails]
        return list(zip(starts[order][heads[several]].tolist(), document[heads[several]].tolist(), strict=True))


def joined(found: np.ndarray) -> np.ndarray:
    """Rows of span, window and document as runs of windows: span, first, last, document."""
    if not len(found):
        return np.zeros((0, 4), np.int64)
    new = np.append(True, (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 1) | (np.diff(found[:, 2]) != 0))
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(found)) - 1
    return np.column_stack([found[heads, 0], found[heads, 1], found[tails, 1], found[heads, 2]])


def repeated_words(texts: DataFrame, length: int = WORDS) -> DataFrame:
    """Add to ``texts`` (row, doc, text) the ranges of words in windows that an earlier document has."""
    grams = tuple(max(1, length * g // WORDS) for g in GRAMS)
    windows = repeated_windows(texts, Unit(words=True, window=length, grams=grams), Automata(length))
    return with_ranges(texts, windows.where("least < doc"), length)


def repeated_word_counts(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """What removing passages of earlier documents leaves of every document.

    Returns doc_id, n_words, n_removed and kept_sha256 (of the words left, joined
    by spaces). A word goes if a window of ``length`` words around it also starts
    in a document with a smaller doc_id. Null and empty texts have no words; rows
    with equal ids do not count as earlier than each other, and a null id comes
    first of all; other columns are ignored.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            texts = block.column("text").cast(pa.binary()).to_pylist()
            for text, ranges in zip(texts, block.column("ranges").to_pylist(), strict=True):
                words = (text or b"").split()
                kept = words
                if ranges:
                    kept = [words[i] for i in np.flatnonzero(~covered(np.array(ranges), len(words)))]
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"]
            )

    found = repeated_words(identified(docs), length).select("doc", "text", "ranges")
    return named(found.mapInArrow(summarise, "doc_id long, n_words long, n_removed long, kept_sha256 string"))
