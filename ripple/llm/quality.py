"""Classify documents by quality from the labels of their lines.

A linear-chain conditional random field says how likely each line is good. The
mean over a document's lines, weighted by length, becomes its quality score
after a logistic calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm import crf
from ripple.llm.linear import held_out, sampled
from ripple.llm.texts import Texts, blocks, owners


@dataclass
class Model:
    """A chain over lines, and the calibration of a document's share of good text."""

    chain: crf.Chain
    slope: float
    centre: float

    def score(self, texts: Texts) -> np.ndarray:
        features, length, firsts = crf.line_features(texts)
        share = crf.document_share(self.chain.marginals(features, firsts)[0], length, firsts)
        return 1 / (1 + np.exp(-self.slope * (share - self.centre)))


def calibration(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and centre of the logistic curve, on a grid, with the least mean log loss."""
    best = (np.inf, 1.0, 0.5)
    for slope in (4.0, 6.0, 8.0, 12.0, 16.0, 24.0):
        for centre in np.linspace(0.02, 0.98, 49):
            chance = 1 / (1 + np.exp(-slope * (share - centre)))
            loss = -np.log(np.where(good, chance, 1 - chance) + 1e-9).mean()
            best = min(best, (loss, slope, float(centre)))
    return best[1], best[2]


def relabelled(
    chain: crf.Chain, features: np.ndarray, length: np.ndarray, firsts: np.ndarray, good: np.ndarray
) -> np.ndarray:
    """Labels of lines: those of bad documents are good if they look so and are not its worst half."""
    own = features.shape[1] // 3
    alone = features[:, :own] @ chain.weights[:own]
    usual = np.median(alone[good[owners(firsts)]]) if good.any() else 0.0
    out = np.ones(len(features), bool)
    for i in np.flatnonzero(~good):
        lines = np.arange(firsts[i], firsts[i + 1])
        worst = lines[np.argsort(alone[lines], kind="stable")]
        before = np.cumsum(length[worst] + 1) - length[worst] - 1
        out[worst[(before < (length[lines] + 1).sum() / 2) | (alone[worst] < usual - 2)]] = False
    return out


def train(docs: DataFrame, labels: DataFrame, sample: int = 1500) -> Model:
    """Fit a model of ``labels.quality`` on about ``sample`` labelled documents that are not held out.

    Only documents are labelled. Their labels go to all their lines at first. Then
    lines of bad documents that look good on their own are relabelled, except the
    worst lines that make up half of the document, and the chain is fitted again.
    Without any labelled row every text scores the same.
    """
    labelled = labels.where(~held_out() & F.col("quality").isNotNull())
    chosen = sampled(labelled.select("doc_id", F.col("quality").cast("int").alias("label")), sample)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            features, length, firsts = crf.line_features(Texts(block.column("text")))
            table = np.column_stack([length, features]).astype(np.float32)
            rows = [table[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])

    # The sample has a fixed expected size, so it can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = sorted((r.label, bytes(r.lines)) for r in rows.mapInArrow(reduce, "label int, lines binary").collect())
    width = 3 * len(crf.FEATURES)
    if not found:
        return Model(crf.Chain(np.zeros(width), 0.0, np.zeros((2, 2))), 1.0, 0.5)
    tables = [np.frombuffer(lines, np.float32).reshape(-1, width + 1) for _, lines in found]
    firsts = np.concatenate([[0], np.cumsum([len(t) for t in tables])])
    together = np.concatenate(tables).astype(np.float64)
    length, features = together[:, 0], together[:, 1:]
    good = np.array([label for label, _ in found]) == 1
    line_good = good[owners(firsts)]
    chain = crf.fit(features, firsts, line_good.astype(float))
    for _ in range(2):
        line_good = relabelled(chain, features, length, firsts, good)
        chain = crf.fit(features, firsts, line_good.astype(float))
    share = crf.document_share(chain.marginals(features, firsts)[0], length, firsts)
    return Model(chain, *calibration(share, good))


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """Quality of every whole text.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 if the score is 0.5
    or more). Null counts as empty text, which is one empty line. Repeated rows
    are scored each; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            score = model.score(Texts(block.column("text")))
            found = pa.array(score), pa.array((score >= 0.5).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"), *found],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, score double, predicted int")


def without_bad(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that the model finds good, with all their columns unchanged.

    Null counts as empty text. Repeated rows are judged each and alike; an empty table
    gives an empty result.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.filter(pa.array(model.score(Texts(block.column("text"))) >= 0.5))

    return docs.mapInArrow(choose, docs.schema)
