"""Odd rows in vector search, mixes, groups of copies and the choice of good documents."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ripple.llm import bitslice, jaccard, mixing, quality
from tests.llm.conftest import ODD, words

VECTORS = "vec_id long, embedding array<double>"


def plain_search(queries, rows, k):
    """Exact scores with whole numbers of any size."""
    def whole(v):
        return [int(np.floor(256 * x)) for x in v]

    out = []
    for q, v in queries:
        scores = [(-sum(a * b for a, b in zip(whole(v), whole(w))), i is not None, i or 0, i) for i, w in rows if i != q]
        out += [(q, n + 1, s[3], -s[0]) for n, s in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def test_search_over_large_values_null_ids_and_empty_vectors(spark):
    rows = [(1, [70_000.0, 1.0]), (2, [80_000.0, -1.0]), (3, [-4e6, 4e6]), (None, [5.0]), (5, []), (6, [0.1, 0.2, 0.3]), (6, [0.1, 0.2, 0.3])]
    out = [(7, [9e6]), (8, [float("nan")]), (9, [1.0, None]), (10, None), (11, [float("-inf")])]
    table = spark.createDataFrame([*rows, *out], VECTORS).withColumn("score", F.lit("own"))
    got = sorted((tuple(x) for x in bitslice.search(table.where("vec_id <=> 6 or vec_id in (2, 3, 5) or vec_id is null"), table).collect()), key=str)
    assert got == plain_search([rows[1], rows[2], rows[3], rows[4], rows[5]], rows, 5)


def test_search_over_empty_tables(spark):
    empty = spark.createDataFrame([(i, []) for i in range(3)], VECTORS)
    assert [tuple(x) for x in bitslice.search(empty.where("vec_id = 1"), empty).orderBy("rank").collect()] == [(1, 1, 0, 0), (1, 2, 2, 0)]
    assert bitslice.search(empty.limit(0), empty).count() == 0
    assert bitslice.search(empty, empty.limit(0)).count() == 0


def test_search_never_broadcasts_queries_or_index(spark):
    rows = [(i, [float(i % 7), 1.0, -0.5]) for i in range(300)]
    table = spark.createDataFrame(rows, VECTORS)
    found = bitslice.search(table.where("vec_id % 50 = 0"), table)
    assert sorted((tuple(x) for x in found.collect()), key=str) == plain_search(rows[::50], rows, 5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_small_sources_meet_their_targets(corpus):
    r = random.Random(2)
    docs, left = [], 0
    for source in range(600):
        left = r.randint(1, 30)
        while left:
            n = r.randint(1, left)
            docs.append((len(docs), " ".join(words(len(docs), n)), "xx", f"site {source}"))
            left -= n
    found = defaultdict(list)
    table = corpus(docs)
    for row in mixing.mix_plan(table).join(table.select("doc_id", "source"), "doc_id").collect():
        found[row["source"]].append(row)
        assert row["taken"] <= 2 * row["size"]
    assert len(found) == 600
    assert all(abs(sum(x["taken"] for x in own) - own[0]["target"]) <= 1 for own in found.values())


def test_mix_of_odd_rows(corpus):
    docs = corpus(ODD).withColumn("size", F.lit("own")).drop("n_chars")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = mixing.mix_plan(docs).agg(F.sum("taken")).first()[0]
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_document_without_id_stands_for_its_copies(corpus):
    text = " ".join(words(3, 40))
    docs = corpus([(7, text, "xx", "a"), (None, text, "xx", "a"), (8, "other", "xx", "a"), (9, None, "xx", "a")])
    assert {r["doc_id"] for r in jaccard.one_of_each_group(docs).collect()} == {None, 8, 9}
    assert jaccard.one_of_each_group(docs.limit(0)).count() == 0


def test_good_documents_are_those_that_are_predicted_good(spark, corpus, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    odd = corpus(ODD).unionByName(docs.select("doc_id", "text", "lang", "source", "n_chars")).withColumn("score", F.lit("own"))
    kept = quality.without_bad(odd, model)
    assert kept.columns == odd.columns
    wanted = [r["doc_id"] for r in quality.classify(odd, model).where("predicted = 1").collect()]
    assert sorted(map(str, wanted)) == sorted(str(r["doc_id"]) for r in kept.collect())
    assert quality.without_bad(odd.limit(0), model).count() == 0
