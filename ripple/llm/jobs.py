"""Jobs over the tables of a text corpus. Each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm import (
    bitslice, jaccard, language, manifest, mixing, packing, phrases, quality, ranking, rules, sharding, suffixes,
)
from ripple.llm.tables import read


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    return mixing.mix_plan(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on two thirds of them."""
    docs = read(spark, folder, "documents")
    return language.identify(docs, language.train(docs))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    docs = read(spark, folder, "documents")
    return rules.judge(docs, rules.train(docs, read(spark, folder, "labels")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model trained on two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    return quality.classify(docs, quality.train(docs, read(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(read(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all the others."""
    vectors = read(spark, folder, "embeddings")
    return bitslice.search(vectors.where("vec_id % 50 = 0"), vectors)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return suffixes.repeated_byte_counts(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier documents."""
    return phrases.repeated_word_counts(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word sequences."""
    return jaccard.similar_documents(read(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against a copy in which every second
    document, drawn by id, has lost its line feeds."""
    docs = read(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    drawn = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    recorded = manifest.record_digest(*fields, F.col("text"))
    altered = manifest.record_digest(*fields, F.translate("text", "\n", ""))
    return manifest.check(docs, recorded, F.when(drawn, altered).otherwise(recorded))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 16 shards, and its shard among 17."""
    return sharding.shard_plan(read(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranking.search(read(spark, folder, "benchmark"), read(spark, folder, "documents"))
