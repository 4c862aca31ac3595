"""Pack documents into training sequences together with their lexical neighbours.

For the document that opens a sequence, a BM25 index returns the most similar
documents not used yet, and they fill the sequence in this order. The document
that overflows it is cut, and the rest opens the next sequence.

The index is sharded. Cluster centres are fitted on a bounded sample, every
document goes to its nearest centre, and a cluster that is too large for one
task is split evenly. A task then indexes and packs one shard at a time, so work
grows with the corpus, not with its square, and the driver only sees the sizes of
clusters. The price is that a document finds neighbours in its own shard only;
``neighbours_in_reach`` measures how many of the best ones of the whole corpus
are there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ripple.llm.tables import stored
from ripple.llm.texts import blocks, owners
from ripple.llm.tokens import encode, tokenizer_folder

WINDOW = 2048
#: Id that ends every document.
END = 1
#: Token ids are below this.
TERMS = 1 << 16
#: Tokens of one shard.
SHARD_TOKENS = 8_000_000
#: Centres are fitted on so many documents at most, and there are so many centres at most.
SAMPLE_DOCS, CENTRES = 20_000, 1024
#: Terms are added up in so many columns to compare documents with centres.
COLUMNS = 512
ROUNDS = 10
#: Neighbours asked for at a time.
NEIGHBOURS = 16
#: More occurrences of a term in a document count as this; by then its weight has stopped growing.
MOST = (1 << 16) - 1
#: A term is common if more than one in so many documents of a shard has it.
COMMON = 24
#: Used documents leave the index when less than this share of it is unused.
KEPT = 0.8
#: Weights are worked out for so many terms of documents at a time.
WEIGHED = 1 << 18
K1, B = 1.2, 0.75

CODED = "row long, doc_id long, tokens long, ids binary, terms binary, counts binary"
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class Corpus:
    """Document frequencies and the mean length, which give terms their BM25 weights."""

    def __init__(self, frequency: np.ndarray, size: int, tokens: int):
        self.tokens, self.mean = tokens, tokens / max(1, size)
        self.rarity = np.log1p((size - frequency + 0.5) / (frequency + 0.5))
        # All documents have the last token.
        self.rarity[END] = 0

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        norm = K1 * (1 - B + B * lengths / self.mean)
        return self.rarity[terms] * counts * (K1 + 1) / (counts + norm)


class Index:
    """BM25 inverted index over the documents of a shard, from the distinct terms of each.

    Terms that many of them have are kept as whole rows of weights, which add up
    faster than postings.
    """

    def __init__(self, corpus: Corpus, firsts: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        self.size, self.terms, self.firsts = len(lengths), terms, firsts
        self.numbers = np.arange(self.size)
        doc = owners(firsts).astype(np.int32)
        weights = np.empty(len(terms), np.float32)
        for first in range(0, len(terms), WEIGHED):
            own = slice(first, first + WEIGHED)
            weights[own] = corpus.weights(terms[own], counts[own], lengths[doc[own]])
        order = np.argsort(terms, kind="stable").astype(np.int32)
        self.docs, self.weights = doc[order], weights[order]
        self.posting = np.append(0, np.cumsum(np.bincount(terms, minlength=TERMS)))
        frequency = np.diff(self.posting)
        common = np.flatnonzero(frequency > self.size // COMMON)
        self.place = np.full(TERMS, -1)
        self.place[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.size), np.float32)
        for row, t in enumerate(common.tolist()):
            own = slice(self.posting[t], self.posting[t + 1])
            self.rows[row, self.docs[own]] = self.weights[own]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Similarity of every document to one with these distinct terms."""
        place = self.place[terms]
        score = np.zeros(self.size, np.float32)
        for row in place[place >= 0].tolist():
            score += self.rows[row]
        rare = [slice(self.posting[t], self.posting[t + 1]) for t in terms[place < 0].tolist()]
        if rare:
            docs, weights = np.concatenate([self.docs[s] for s in rare]), np.concatenate([self.weights[s] for s in rare])
            score += np.bincount(docs, weights, self.size).astype(np.float32)
        return score

    def neighbours(self, doc: int, unused: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
        """The ``k`` unused documents most similar to ``doc``, best first."""
        left = unused[self.numbers]
        if left.sum() < KEPT * self.size:
            self._keep(left)
            left = np.ones(self.size, bool)
        score = np.where(left, self.scores(self.terms[self.firsts[doc] : self.firsts[doc + 1]]), 0)
        best = np.argpartition(-score, k)[:k] if self.size > k else np.arange(self.size)
        best = best[score[best] > 0]
        return self.numbers[best[np.lexsort((best, -score[best]))]]

    def _keep(self, left: np.ndarray) -> None:
        """Take documents that are not ``left`` out of the index."""
        own = left[self.docs]
        self.posting = np.append(0, np.cumsum(own))[self.posting]
        self.docs, self.weights = (np.cumsum(left) - 1)[self.docs[own]], self.weights[own]
        self.numbers = self.numbers[left]
        self.size = len(self.numbers)
        # Rows move to the front of their own memory, which saves a second copy of them.
        kept, memory = self.rows, self.rows.reshape(-1)
        for row in range(len(kept)):
            memory[row * self.size : (row + 1) * self.size] = kept[row][left]
        self.rows = memory[: len(kept) * self.size].reshape(len(kept), self.size)


def flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of binary arrays, and where each array begins."""
    arrays = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *arrays]), np.cumsum([0, *map(len, arrays)])


def distinct(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the distinct ids of each document begin, the distinct ids, and how often each occurs."""
    terms, counts = [], []
    for own in ids:
        t, n = np.unique(own, return_counts=True)
        terms.append(t)
        counts.append(n.astype(np.int32))
    return np.cumsum([0, *map(len, terms)]), np.concatenate(terms), np.concatenate(counts)


def coded(docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their distinct ids and how often each occurs."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for block in blocks(batches):
            ids = [x.astype(np.uint16) for x in encode(block.column("text"), folder, END)]
            found = [np.unique(x, return_counts=True) for x in ids]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(ids))), block.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array([t.tobytes() for t, _ in found], pa.binary()),
                pa.array([np.minimum(n, MOST).astype(np.uint16).tobytes() for _, n in found], pa.binary()),
            ], ["row", "doc_id", "tokens", "ids", "terms", "counts"])
            row += len(ids)

    return stored(docs.select("doc_id", "text").mapInArrow(code, CODED), "tokens")


def whole_corpus(docs: DataFrame) -> Corpus:
    """Count all documents and tokens, and in how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS, np.int64)
        for batch in batches:
            found += np.bincount(flat(batch.column("terms"), np.uint16)[0], minlength=TERMS)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "docs"])

    frequency = np.zeros(TERMS, np.int64)
    for term, n in docs.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        frequency[term] = n
    size, tokens = docs.agg(F.count(F.lit(1)), F.sum("tokens")).first()
    return Corpus(frequency, size, tokens or 0)


# Shards --------------------------------------------------------------------------------


def vectors(corpus: Corpus, terms: pa.Array, counts: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """A vector of length 1 for each document: the weights of its terms, added up in ``COLUMNS`` columns."""
    own, firsts = flat(terms, np.uint16)
    doc = owners(firsts)
    weights = corpus.weights(own, flat(counts, np.uint16)[0], lengths[doc])
    column = own.astype(np.int64) * 40_503 % 65_521 % COLUMNS
    out = np.bincount(doc * COLUMNS + column, weights, len(lengths) * COLUMNS).reshape(-1, COLUMNS)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def centres(docs: DataFrame, corpus: Corpus, shard_tokens: int) -> np.ndarray:
    """One centre for each shard that the corpus fills, by k-means over a sample of ``SAMPLE_DOCS`` documents."""
    wanted = min(CENTRES, -(-corpus.tokens // shard_tokens))
    if wanted <= 1:
        return np.ones((1, COLUMNS))
    rows = docs.select("tokens", "terms", "counts", F.xxhash64("row").alias("drawn"), "row")
    table = rows.orderBy("drawn", "row").limit(SAMPLE_DOCS).toArrow().combine_chunks()
    sample = vectors(corpus, *(table[c].combine_chunks() for c in ("terms", "counts")), table["tokens"].to_numpy())
    # Each centre starts far from those before it, so that languages part first.
    first, nearest = [0], sample @ sample[0]
    for _ in range(1, min(wanted, len(sample))):
        first.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[first[-1]])
    found = sample[first]
    for _ in range(ROUNDS):
        nearest = (sample @ found.T).argmax(axis=1)
        total = np.zeros_like(found)
        np.add.at(total, nearest, sample)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(size > 0, total / np.maximum(size, 1e-9), found)
    return found


def in_shards(docs: DataFrame, corpus: Corpus, shard_tokens: int) -> DataFrame:
    """``docs`` with ``shard``: the nearest centre, and a part of its cluster if that is too large."""
    near = centres(docs, corpus, shard_tokens)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "terms"):
            own = vectors(corpus, batch.column("terms"), batch.column("counts"), batch.column("tokens").to_numpy())
            yield batch.append_column("cluster", pa.array((own @ near.T).argmax(axis=1)))

    def placed(df: DataFrame) -> DataFrame:
        return df.mapInArrow(place, StructType([*df.schema, StructField("cluster", LongType())]))

    # Clusters are found twice, which costs less than writing and joining them.
    sizes = dict(placed(docs.select("tokens", "terms", "counts")).groupBy("cluster").agg(F.sum("tokens")).collect())
    parts = F.array(*[F.lit(-(-sizes.get(c, 0) // shard_tokens) or 1) for c in range(len(near))])
    part = F.pmod(F.xxhash64("row"), F.element_at(parts, F.col("cluster").cast("int") + 1))
    return placed(docs).withColumn("shard", F.shiftleft("cluster", 20) + part).drop("cluster")


def followed(index: Index, lengths: np.ndarray, window: int) -> list[int]:
    """All documents in order: those that open a sequence are followed by their neighbours."""
    unused, order, used, following = np.ones(len(lengths), bool), [], 0, 0
    waiting: list[int] = []
    while len(order) < len(lengths):
        while waiting and not unused[waiting[-1]]:
            waiting.pop()
        if not waiting:
            while not unused[following]:
                following += 1
            waiting = [following]
        doc = waiting.pop()
        unused[doc] = False
        order.append(doc)
        opened = used == 0 or used + lengths[doc] >= window
        used = int(used + lengths[doc]) % window
        if opened or not waiting:
            waiting = index.neighbours(doc, unused)[::-1].tolist() if used else []
    return order


def pack(docs: DataFrame, tokenizers: str | None = None, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids (32-bit little-endian), doc_tokens, sequence_id and offset (its
    place in the sequence). Only the last sequence of each shard of about
    ``shard_tokens`` is padded. Null and empty texts are one end-of-document id;
    repeated rows are packed each; an empty table gives an empty result; other
    columns are ignored. ``tokenizers`` is the folder of the vocabulary.
    """
    table = coded(docs, tokenizer_folder(tokenizers))
    corpus = whole_corpus(table)

    def packed(shard: int, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks().sort_by([("doc_id", "ascending"), ("row", "ascending")]).to_batches()[0]
        held.clear()
        ids = [np.frombuffer(x, np.uint16) for x in rows.column("ids").to_pylist()]
        doc_ids, lengths = rows.column("doc_id"), rows.column("tokens").to_numpy()
        del rows
        index = Index(corpus, *distinct(ids), lengths)
        order = np.array(followed(index, lengths, window))
        begin = np.zeros(len(order), np.int64)
        begin[order] = np.cumsum(lengths[order]) - lengths[order]
        for first in range(0, len(order), 1000):
            own = order[first : first + 1000]
            at, size = begin[own], lengths[own]
            pieces = (at + size - 1) // window - at // window + 1
            doc = np.repeat(np.arange(len(own)), pieces)
            sequence = at[doc] // window + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * window - at[doc], 0)
            end = np.minimum((sequence + 1) * window - at[doc], size[doc])
            raw = [ids[own[d]][a:b].astype("<u4").tobytes() for d, a, b in zip(doc.tolist(), start.tolist(), end.tolist(), strict=True)]
            columns = [start, end - start, pa.array(raw, pa.binary()), size[doc], (shard << 32) + sequence, (at[doc] + start) % window]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(own[doc])), *[c if isinstance(c, pa.Array) else pa.array(c) for c in columns]],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in blocks(batches, "ids"):
            shards = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and shards[a] != current:
                    yield from packed(current, held)
                    held = []
                current = int(shards[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield from packed(current, held)

    placed = in_shards(table, corpus, shard_tokens).select("shard", "row", "doc_id", "tokens", "ids")
    return placed.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, SCHEMA)


def neighbours_in_reach(docs: DataFrame, tokenizers: str | None = None, shard_tokens: int = SHARD_TOKENS, seeds: int = 400,
                        best: int = 4) -> float:
    """The share of the ``best`` neighbours in the whole corpus that lie in a document's own shard.

    It is measured for ``seeds`` documents, each compared with all others.
    """
    table = coded(docs, tokenizer_folder(tokenizers))
    corpus = whole_corpus(table)
    placed = stored(in_shards(table, corpus, shard_tokens).drop("ids"), "shards")
    asked = placed.select("row", "shard", "terms").orderBy(F.xxhash64("row"), "row").limit(seeds).collect()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "terms", 1 << 23):
            (terms, firsts), counts = flat(batch.column("terms"), np.uint16), flat(batch.column("counts"), np.uint16)[0]
            index = Index(corpus, firsts, terms, counts, batch.column("tokens").to_numpy())
            rows, shards = batch.column("row").to_numpy(), batch.column("shard").to_numpy()
            for seed in asked:
                score = np.where(rows == seed["row"], 0, index.scores(np.frombuffer(seed["terms"], np.uint16)))
                top = np.argsort(-score, kind="stable")[:best]
                columns = [np.full(len(top), seed["row"]), score[top].astype(float), shards[top] == seed["shard"]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "score", "near"])

    found = placed.mapInArrow(compare, "seed long, score double, near boolean")
    every = found.groupBy("seed").agg(F.sort_array(F.collect_list(F.struct("score", "near")), asc=False).alias("found"))
    nearest = every.select(F.explode(F.slice("found", 1, best)).alias("one"))
    return nearest.agg(F.avg(F.col("one.near").cast("double"))).first()[0] or 0.0
