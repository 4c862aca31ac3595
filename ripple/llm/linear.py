"""Linear text classifiers over hashed n-grams.

A text has one or more views: runs of hashed n-grams (characters or words). Its
features are the shares that each bucket has of a view, so a score is the mean
of the buckets' weights and needs one table look-up per position.

Training uses a sample of labelled rows whose expected size is a parameter.
Tasks reduce the sampled texts to sparse rows; the driver fits the weights with
follow-the-regularised-leader steps under L1 and L2 penalties and then divides
the scores by a temperature fitted on a fifth of the sample kept aside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.llm.texts import blocks, sums

#: Buckets of one view.
BITS = 16
#: Shares are small; this factor brings features near 1.
SCALE = 50.0

#: One view: bucket of each position, and where each text's positions start and end.
View = tuple[np.ndarray, np.ndarray, np.ndarray]


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def sampled(labelled: DataFrame, rows: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``rows`` of ``labelled``, chosen by a hash of the id; all of them, if they are fewer."""
    total = labelled.count()
    chance = F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.where(chance < rows / max(total, 1))


def bucket(hashes: np.ndarray) -> np.ndarray:
    """Buckets of 32-bit or 64-bit products, from their upper bits."""
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def character_views(texts: list[str], orders: tuple[int, ...]) -> list[View]:
    """A view of the n-grams of characters for each n in ``orders``."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    views, grams = [], np.zeros(len(codes), np.uint64)
    for n in range(1, max(orders) + 1):
        grams = (grams[: len(codes) - n + 1] if n > 1 else grams) * np.uint64(0x100000001B3) + codes[n - 1 :]
        if n in orders:
            ends = np.maximum(bounds[:-1], bounds[1:] - n + 1)
            views.append((bucket(grams * np.uint64(0x9E3779B97F4A7C15)), bounds[:-1], ends))
    return views


@dataclass
class Model:
    """Class names, and per view and bucket the weight of each class against the first one."""

    classes: list
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, views: list[View]) -> np.ndarray:
        """One row per text, one column per class."""
        logits = np.zeros((len(views[0][1]), len(self.classes)))
        for k in range(1, len(self.classes)):
            logits[:, k] = self.bias[k - 1]
            for table, (buckets, starts, ends) in zip(self.weights[k - 1], views, strict=True):
                logits[:, k] += SCALE * sums(table[buckets], starts, ends) / np.maximum(ends - starts, 1)
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def sparse_rows(labelled: DataFrame, views: Callable[[pa.Array], list[View]]) -> list[tuple]:
    """Label, buckets and shares of every row of ``labelled`` (text, label), in a fixed order."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = views(block.column("text"))
            rows: list[list[bytes]] = [[], []]
            for i in range(len(block)):
                parts = [np.unique(b[s[i] : e[i]], return_counts=True) for b, s, e in found]
                at = [u + (k << BITS) for k, (u, _) in enumerate(parts)]
                share = [c * (SCALE / max(1, c.sum())) for _, c in parts]
                rows[0].append(np.concatenate(at).astype(np.int32).tobytes())
                rows[1].append(np.concatenate(share).astype(np.float32).tobytes())
            columns = [block.column("label"), pa.array(rows[0], pa.binary()), pa.array(rows[1], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "at", "share"])

    kind = labelled.schema["label"].dataType.simpleString()
    table = labelled.select("text", "label").mapInArrow(reduce, f"label {kind}, at binary, share binary")
    return sorted((r.label, bytes(r.at), bytes(r.share)) for r in table.collect())


def fit(
    rows: list[tuple],
    n_views: int,
    inverse_frequency: bool = False,
    epochs: int = 6,
    batch: int = 32,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
) -> Model:
    """Fit a model to ``rows`` of ``sparse_rows``.

    With ``inverse_frequency`` shares are weighted by the inverse document
    frequency of their buckets. One class, or no row at all, gives a model that
    always returns that class (or None).
    """
    classes = sorted({r[0] for r in rows})
    size = n_views << BITS
    if len(classes) < 2:
        return Model(classes or [None], np.zeros((0, n_views, 1 << BITS), np.float32), np.zeros(0))
    order = np.random.default_rng(5).permutation(len(rows))
    at = [np.frombuffer(rows[i][1], np.int32) for i in order]
    share = [np.frombuffer(rows[i][2], np.float32).astype(np.float64) for i in order]
    label = np.searchsorted(classes, [rows[i][0] for i in order])
    weight = np.ones(size)
    if inverse_frequency:
        weight = np.log((1 + len(rows)) / (1 + np.bincount(np.concatenate(at), minlength=size)))

    k = len(classes)
    # The last row is the bias.
    z, n, w = (np.zeros((size + 1, k)) for _ in range(3))
    l1_of = np.append(np.full(size, l1), 0)[:, None]

    def packed(which: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(which)), [len(at[i]) + 1 for i in which])
        where = np.concatenate([np.append(at[i], size) for i in which])
        return owner, where, np.concatenate([np.append(share[i] * weight[at[i]], 1) for i in which])

    def logits(owner: np.ndarray, where: np.ndarray, value: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(owner, value * w[where, c]) for c in range(k)], axis=1)

    aside = max(1, len(rows) // 5)
    steps = [packed(range(i, min(i + batch, len(rows)))) for i in range(aside, len(rows), batch)]
    firsts = range(aside, len(rows), batch)
    for _ in range(epochs):
        for first, step in zip(firsts, steps, strict=True):
            owner, where, value = step
            error = softmax(logits(*step))
            error[np.arange(len(error)), label[first : first + len(error)]] -= 1
            touched, back = np.unique(where, return_inverse=True)
            g = np.stack([np.bincount(back, value * error[owner, c]) for c in range(k)], axis=1)
            grown = n[touched] + g * g
            z[touched] += g - (np.sqrt(grown) - np.sqrt(n[touched])) / alpha * w[touched]
            n[touched] = grown
            shrunk = np.sign(z[touched]) * np.maximum(np.abs(z[touched]) - l1_of[touched], 0)
            w[touched] = -shrunk / ((beta + np.sqrt(grown)) / alpha + l2)

    kept = logits(*packed(range(aside)))
    loss = {t: -np.log(softmax(kept / t)[np.arange(aside), label[:aside]] + 1e-12).mean() for t in np.geomspace(0.2, 5, 41)}
    against = (w[:, 1:] - w[:, :1]).T
    tables = (against[:, :size] * weight).reshape(k - 1, n_views, 1 << BITS).astype(np.float32)
    return Model(classes, tables, against[:, size], float(min(loss, key=loss.get)))


def text_list(column: pa.Array) -> list[str]:
    """The texts of a column in lower case; null becomes empty."""
    return [t.lower() for t in pc.fill_null(column, "").to_pylist()]
