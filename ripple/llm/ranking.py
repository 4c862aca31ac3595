"""Rank all documents for a set of queries by weighted terms, exactly.

Documents are reduced to the terms that queries have. Each task indexes its own
documents and answers all queries from them by MaxScore: terms are added in order
of the most they can give, and once those that are left cannot lift a document
into the best ``k``, only documents found so far are looked up.

The most that two terms can give together is often well below the sum of their
own maxima. The index therefore holds a list for each pair of common terms of a
query: the documents that have both, and the highest joint score. Bounds of pairs
take the place of bounds of terms, so searches end earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ripple.llm.tables import stored
from ripple.llm.texts import Hashes, Texts, blocks, lowered, owners, word_bounds

#: Bytes of terms: digits, letters and everything outside ASCII.
IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Bytes of query text that are answered in one pass over the documents.
QUERY_BYTES = 1 << 24
#: Documents and postings of one index, at least; tasks with fewer have one index.
INDEX_DOCS, INDEX_POSTINGS = 1 << 16, 1 << 22
#: A query's commonest terms are paired, up to so many pairs.
PAIRS = 4
#: Stands for a null id, before all others.
NO_ID = -(1 << 63)

CODED = "n_docs long, n_terms long, ids binary, lengths binary, docs binary, terms binary, counts binary"


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A to Z in lower case, and each text's first term's number."""
    texts = Texts(column)
    data = lowered(np.where(IS_TERM[texts.data], texts.data, np.uint8(32)))
    starts, ends, firsts = word_bounds(texts, data)
    return Hashes(data).of(starts, ends), firsts


class Queries:
    """A block of queries: their ids, distinct terms (numbers in ``vocabulary``) and repeats."""

    def __init__(self, rows: Sequence[Row]):
        self.ids = [r[0] for r in rows]
        hashes, firsts = term_hashes(pa.array([r[1] for r in rows], pa.string()))
        # The hash 0 keeps the vocabulary from being empty.
        self.vocabulary = np.unique(np.append(hashes, np.uint64(0)))
        own = np.searchsorted(self.vocabulary, hashes)
        self.terms = [np.unique(own[a:b], return_counts=True) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]

    def pairs(self, frequency: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each query, its commonest terms in pairs."""
        found = []
        for terms, _ in self.terms:
            common = terms[np.argsort(-frequency[terms], kind="stable")][: 2 * PAIRS].tolist()
            found.append([(min(p), max(p)) for p in zip(common[::2], common[1::2])])
        return found


class Index:
    """Postings of some documents (in the order of their ids) with the score that each gives."""

    def __init__(self, size: int, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, vocabulary: int,
                 pairs: set[tuple[int, int]], k: int):
        order = np.lexsort((docs, terms))
        self.size, self.k = size, k
        self.docs, self.scores = docs[order], scores[order]
        self.firsts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)
        held = np.flatnonzero(np.diff(self.firsts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.scores, self.firsts[held])
        self.sure: dict[int, int] = {}
        self.joint = self._joint(pairs)

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.firsts[term], self.firsts[term + 1])
        return self.docs[own], self.scores[own]

    def _joint(self, pairs: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
        """For each pair, the highest joint score of documents with both, and one that ``k`` of them reach."""
        found, dense, last = {}, np.zeros(self.size, np.int64), -1
        for a, b in sorted(pairs):
            if a != last:
                dense[:] = 0
                docs, scores = self.list(a)
                dense[docs] = scores
                last = a
            docs, scores = self.list(b)
            both = dense[docs]
            joint = (both + scores)[both > 0]
            found[a, b] = int(joint.max(initial=0)), self.reached(joint)
        return found

    def reached(self, scores: np.ndarray) -> int:
        """The ``k``-th highest of ``scores``, 0 if there are fewer."""
        return int(np.partition(scores, -self.k)[-self.k]) if len(scores) >= self.k else 0

    def best(self, terms: np.ndarray, repeats: np.ndarray, pairs: Sequence[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, and their scores; of equal ones, the first."""
        times = {t: n for t, n in zip(terms.tolist(), repeats.tolist(), strict=True) if self.most[t]}
        alone = {t: n * int(self.most[t]) for t, n in times.items()}
        units, floor = [], 0
        for a, b in pairs:
            if a in times and b in times:
                most, sure = self.joint[a, b]
                together = max(times[a], times[b]) * most
                units.append((min(alone[a] + alone[b], max(alone[a], alone[b], together)), (a, b)))
                floor = max(floor, min(times[a], times[b]) * sure)
                del alone[a], alone[b]
        for t in alone:
            if t not in self.sure:
                self.sure[t] = self.reached(self.list(t)[1])
            floor = max(floor, times[t] * self.sure[t])
        units = sorted([*units, *((most, (t,)) for t, most in alone.items())], reverse=True)
        left = np.cumsum([0, *(most for most, _ in units[::-1])])[::-1]

        score, at = np.zeros(self.size, np.int64), 0
        while at < len(units) and left[at] >= floor:
            for t in units[at][1]:
                docs, scores = self.list(t)
                score[docs] += times[t] * scores
            at += 1
            if at < len(units):
                floor = max(floor, self.reached(score))
        found = np.flatnonzero(score)
        score = score[found]
        for i in range(at, len(units)):
            able = score + left[i] >= floor
            found, score = found[able], score[able]
            for t in units[i][1]:
                docs, scores = self.list(t)
                place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                score += np.where(docs[place] == found, times[t] * scores[place], 0)
            floor = max(floor, self.reached(score))
        top = np.lexsort((found, -score))[: self.k]
        return found[top], score[top]


def coded(docs: DataFrame, queries: Queries) -> DataFrame:
    """Blocks of documents: ids, numbers of terms, and how often each term of the queries occurs in each."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for block in blocks(batches):
            hashes, firsts = term_hashes(block.column("text"))
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            cells, counts = np.unique(owners(firsts)[hit] * len(known) + place[hit], return_counts=True)
            lengths = np.diff(firsts)
            arrays = [block.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(), lengths.astype(np.int64),
                      (cells // len(known)).astype(np.int32), (cells % len(known)).astype(np.int32), counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
                 *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                ["n_docs", "n_terms", "ids", "lengths", "docs", "terms", "counts"],
            )

    return stored(docs.select("doc_id", "text").mapInArrow(code, CODED), "postings")


def frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the queries occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                found += np.bincount(np.frombuffer(terms, np.int32), minlength=size)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "docs"])

    out = np.zeros(size, np.int64)
    counted = postings.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs"))
    for term, docs in counted.collect():
        out[term] = docs
    return out


def answered(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """For each query (its number and id), the best ``k`` documents of every index."""
    postings, size = coded(docs, queries), len(queries.vocabulary)
    frequency = frequencies(postings, size)
    n_docs, n_terms = postings.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 1
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    pairs = queries.pairs(frequency)
    shared = docs.sparkSession.sparkContext.broadcast((queries.ids, queries.terms, pairs, weights))

    def answers(held: list[dict]) -> pa.RecordBatch:
        ids, asked, own_pairs, weight = shared.value
        doc_ids, lengths = (np.concatenate([np.frombuffer(r[c], np.int64) for r in held]) for c in ("ids", "lengths"))
        terms, counts = (np.concatenate([np.frombuffer(r[c], np.int32) for r in held]).astype(np.int64) for c in ("terms", "counts"))
        first = np.cumsum([0, *(len(r["ids"]) // 8 for r in held)])
        numbers = np.concatenate([np.frombuffer(r["docs"], np.int32) + a for r, a in zip(held, first, strict=False)])
        by_id = np.argsort(doc_ids, kind="stable")
        place = np.empty_like(by_id)
        place[by_id] = np.arange(len(by_id))
        longness = 75 + 25 * lengths * n_docs // n_terms
        scores = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * longness[numbers]))
        index = Index(len(doc_ids), terms, place[numbers], scores, size, {p for own in own_pairs for p in own}, k)
        found = [index.best(*t, p) for t, p in zip(asked, own_pairs, strict=True)]
        query = np.repeat(np.arange(len(ids)), [len(d) for d, _ in found])
        best = doc_ids[by_id[np.concatenate([d for d, _ in found])]]
        return pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array([ids[q] for q in query.tolist()], pa.int64()), pa.array(best, mask=best == NO_ID),
             pa.array(np.concatenate([s for _, s in found]))],
            ["query", "item_id", "doc_id", "score"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, entries = [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                n, entries = n + len(row["ids"]) // 8, entries + len(row["terms"]) // 4
                if n >= INDEX_DOCS or entries >= INDEX_POSTINGS:
                    yield answers(held)
                    held, n, entries = [], 0, 0
        if held:
            yield answers(held)

    return postings.drop("n_docs", "n_terms").mapInArrow(run, "query long, item_id long, doc_id long, score long")


def search(queries: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest score for every query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id. A
    document's score sums over a query's terms, repeats included, a weight that falls
    with the number of documents that have the term, times its saturated frequency in
    the document, which long documents need more of. Scores are integers.

    Null and empty texts have no terms: such a query has no rows, and such a document
    is never found. Repeated queries are answered each, though under one id; repeated
    documents are found each; a null doc_id comes before others; other columns are
    ignored. Queries are answered in blocks of bounded size, each in one pass.
    """
    found, held, size = [], [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        held.append(row)
        size += len(row["text"] or "")
        if size >= QUERY_BYTES:
            found.append(answered(docs, Queries(held), k).withColumn("block", F.lit(len(found))))
            held, size = [], 0
    if held or not found:
        found.append(answered(docs, Queries(held or [Row(None, None)]), k).withColumn("block", F.lit(len(found))))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("block", "query").orderBy(F.col("score").desc(), "doc_id")
    best = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
