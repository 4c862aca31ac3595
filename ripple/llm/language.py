"""Identify the language of documents.

A sparse multinomial logistic regression over TF-IDF weighted character n-grams
(one to three characters), trained with follow-the-regularised-leader steps and
an elastic-net penalty, then calibrated with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm import linear
from ripple.llm.texts import blocks

ORDERS = (1, 2, 3)
#: What documents without a letter get.
UNDETERMINED = "und"


def _views(column: pa.Array) -> list[linear.View]:
    return linear.character_views(linear.text_list(column), ORDERS)


def train(docs: DataFrame, sample: int = 2000) -> linear.Model:
    """Fit a model on about ``sample`` rows of ``docs`` (doc_id, text, lang) that are not held out."""
    labelled = docs.where(~linear.held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = linear.sampled(labelled.select("doc_id", "text", F.col("lang").alias("label")), sample)
    return linear.fit(linear.sparse_rows(rows, _views), len(ORDERS), inverse_frequency=True)


def identify(docs: DataFrame, model: linear.Model) -> DataFrame:
    """The language of every text, from all of its characters.

    Returns doc_id, held_out, lang_pred and score, the calibrated probability of
    that language. A null text, a text without a letter, and any text if the
    model has seen no language, give ``und`` with score 0. Repeated rows are
    answered each; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = linear.text_list(block.column("text"))
            chance = model.probabilities(linear.character_views(texts, ORDERS))
            best = chance.argmax(axis=1)
            known = np.array([model.classes[0] is not None and any(map(str.isalpha, t)) for t in texts])
            language = [model.classes[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)]
            score = np.where(known, chance.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"), pa.array(language, pa.string()), pa.array(score)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = docs.select("doc_id", linear.held_out().alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
