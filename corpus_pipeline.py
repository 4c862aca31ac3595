"""Turn a raw corpus into packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that go on, with
the columns of ``documents``; the last one returns the pieces of the sequences.
Between stages the documents are written to the shared checkpoint folder, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.llm import jaccard, mixing, packing, quality, suffixes
from ripple.llm.tables import read, stored

#: Strings that are cut when they repeat: about fifty words of five bytes.
PASSAGE_BYTES = 250


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones finds good."""
    return quality.without_bad(docs, quality.train(docs, read(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return jaccard.one_of_each_group(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of about fifty words and more that occur more than once."""
    return suffixes.without_repeated_bytes(docs, PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in the wanted proportions, some more than once."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences that hold all documents."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
