"""Quality rules for documents: counts with fixed limits, then a classifier.

The counts find texts that are too short or repeat themselves. The rest is
judged by a logistic regression over hashed words, word pairs and character
n-grams, trained on labelled documents and calibrated, against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm import linear
from ripple.llm.texts import Hashes, Texts, blocks, line_bounds, mixed, owners, sums, word_bounds

ORDERS = (1, 3)
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Documents whose calibrated probability of being good is lower are dropped.
THRESHOLD = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their group, and which of them are not the first."""
    order = np.lexsort((value, group))
    same = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    later, any_copy = np.zeros(len(value), bool), np.zeros(len(value), bool)
    later[order[1:][same]] = True
    any_copy[order[1:][same]] = any_copy[order[:-1][same]] = True
    return any_copy, later


def counts(texts: Texts) -> tuple[dict[str, np.ndarray], list[linear.View]]:
    """The counts of each text, and its views of words and word pairs."""
    starts, ends, firsts = word_bounds(texts)
    hashes = Hashes(texts.data)
    words = hashes.of(starts, ends)
    first, last = firsts[:-1], firsts[1:]
    inner = (texts.data & 0xC0) != 0x80
    out = {"n_words": last - first, "n_symbols": sums(SYMBOLS[texts.data], texts.offsets)}
    out["word_chars"] = sums(sums(inner, starts, ends), firsts)

    opens, closes, lines = line_bounds(texts)
    filled = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    line_hash = hashes.of(opens[filled], closes[filled])
    text = owners(lines)[filled]
    out["n_dup_lines"] = np.bincount(text[repeated(text, line_hash)[1]], minlength=len(texts))

    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= 3:
        triples = pairs[:-1] * np.uint64(5) + words[2:]
        owner = owners(firsts)
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        at = whole[repeated(owner[whole], triples[whole])[0]]
        covered[at] += 1
        covered[at + 3] -= 1
    out["n_repeat_words"] = sums(np.cumsum(covered)[:-1] > 0, firsts)
    return out, [
        (linear.bucket(words), first, last),
        (linear.bucket(pairs), first, np.maximum(first, last - 1)),
    ]


def _views(column: pa.Array) -> list[linear.View]:
    return counts(Texts(column))[1] + linear.character_views(column.fill_null("").to_pylist(), ORDERS)


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> linear.Model:
    """Fit a model of ``labels.quality`` on about ``sample`` labelled documents that are not held out."""
    labelled = labels.where(~linear.held_out() & F.col("quality").isNotNull())
    chosen = linear.sampled(labelled.select("doc_id", F.col("quality").alias("label")), sample)
    # The sample has a fixed expected size, so it can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return linear.fit(linear.sparse_rows(rows, _views), 2 + len(ORDERS))


def judge(docs: DataFrame, model: linear.Model) -> DataFrame:
    """Counts and verdict for every document.

    Returns doc_id, the counts of whole texts (null counts as empty), base_failed
    (fewer than 50 words, or more than half of them in repeated three-word
    windows) and kept: false where base_failed, else whether the classifier finds
    the text good. A model trained on no row keeps all the others. Repeated rows
    are judged each; other columns are ignored.
    """

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = block.column("text")
            found, views = counts(Texts(column))
            views += linear.character_views(column.fill_null("").to_pylist(), ORDERS)
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEATED * found["n_words"]
            )
            chance = model.probabilities(views)
            good = chance[:, model.classes.index(1)] if 1 in model.classes else np.full(len(block), float(model.classes == [None]))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    *[pa.array(found[c].astype(np.int64)) for c in COUNTS],
                    pa.array(failed),
                    pa.array(~failed & (good >= THRESHOLD)),
                    pa.array(good),
                ],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"],
            )

    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        decide, f"doc_id long, {kinds}, base_failed boolean, kept boolean, score double"
    )
