"""Manifests, shards and ranked search against plain versions, on small made-up corpora."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ripple.llm import manifest, ranking, sharding
from tests.llm.conftest import ODD, words

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def proved(nodes):
    """The top of ``nodes``, and for each the texts before and after it on every level."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i - i % 3
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        at = [i // 3 for i in at]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_manifest(rows):
    by_source = defaultdict(dict)
    for row in rows:
        by_source[row["source"]][row["doc_id"]] = row
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        own = [by_source[source][i] for i in sorted(by_source[source], key=lambda i: (i is not None, i or 0))]
        trees[source] = own, *proved([leaf(*[r[f] for f in FIELDS]) for r in own])
    root, above = proved([trees[s][1] for s in order])
    out = {}
    for source, upper in zip(order, above):
        own, subroot, ways = trees[source]
        for row, way in zip(own, ways):
            folded = leaf(*[row[f] for f in FIELDS[:4]], row["text"] and row["text"].replace("a", ""))
            for before, after in way + upper:
                folded = sha(before, folded, after)
            proof = sha(*[x for pair in way + upper for x in pair])
            out[source, row["doc_id"]] = (leaf(*[row[f] for f in FIELDS]), subroot, root, proof, folded, folded == root)
    return out


def checked(docs, **options):
    own = [F.col(f) for f in FIELDS[:4]]
    altered = manifest.record_digest(*own, F.translate("text", "a", ""))
    return manifest.check(docs, manifest.record_digest(*own, F.col("text")), altered, **options)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest(corpus, levels):
    # Small blocks make several rounds of them. Ids lie far apart, and some are negative.
    rows = [(i**3 * 997 - 40_000, t, "xx", s) for i, (t, s) in enumerate(zip(words(1, 90), ["a"] * 60 + ["b", "é", None, "", "z"] * 6))]
    docs = corpus([*rows, (None, None, None, "a"), (5, "", "xx", None)]).repartition(5)
    want = plain_manifest(docs.collect())
    got = {r["doc_id"]: tuple(r)[1:] for r in checked(docs, levels=levels).collect()}
    assert got == {i: v for (_, i), v in want.items()}


def test_manifest_of_odd_rows(corpus):
    docs = corpus(ODD)
    rows = checked(docs.withColumn("tree", F.lit(1)).withColumn("node", F.lit("own"))).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r[0] for r in ODD)
    want = {i: v for (_, i), v in plain_manifest(docs.collect()).items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want
    assert checked(docs.limit(0)).count() == 0


# Shards ---------------------------------------------------------------------------------


def test_shards_have_gapless_slots_and_grow_by_themselves(corpus):
    docs = corpus([*[(i, f"text {i % 7}", "xx", "a") for i in range(10, 3000)], *ODD])
    rows = sharding.shard_plan(docs.withColumn("shard", F.lit("own"))).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]]))
        assert r["grown_shard"] in (r["shard"], 16)
    assert set(slots) == set(range(16))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert 100 < sum(r["grown_shard"] == 16 for r in rows) < 260
    assert sharding.shard_plan(docs.limit(0)).count() == 0


def test_shards_follow_their_weights(spark, scratch):
    docs = spark.range(8000).withColumn("shard", F.lit("own"))
    sharding.write_shards(docs, f"{scratch}/shards", [1, 0, 2, 5], key="id", files=2)
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.where("shard_ = 'own'").select("id").distinct().count() == 8000
    share = {r["shard"]: r["count"] / 8000 for r in written.groupBy("shard").count().collect()}
    assert set(share) == {0, 2, 3}
    assert all(abs(share[s] - w / 8) < 0.03 for s, w in ((0, 1), (2, 2), (3, 5)))


# Ranked search ----------------------------------------------------------------------------


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(items, docs, k):
    found = [(i, Counter(terms(t))) for i, t in docs]
    size = {id(c): sum(c.values()) for _, c in found}
    n, total = sum(bool(c) for _, c in found), sum(size.values())
    frequency = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in found:
            m = 75 + 25 * size[id(c)] * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("index_docs", [30, 1 << 16])
def test_ranked_search(spark, corpus, monkeypatch, index_docs):
    monkeypatch.setattr(ranking, "INDEX_DOCS", index_docs)
    monkeypatch.setattr(ranking, "blocks", lambda batches, size=500, own=ranking.blocks: own(batches, size=size))
    r = random.Random(5)
    known = words(9, 60)
    # Common terms come first; some texts are equal, and some repeat a term.
    texts = [" ".join(known[min(int(r.expovariate(0.15)), 59)] for _ in range(r.randint(1, 60))) for _ in range(300)]
    texts += [*texts[:20], "Été, ÉTÉ été-x_y", None, "", "...", known[0] + "," + known[0].upper()]
    docs = corpus([*[(i, t, "xx", "a") for i, t in enumerate(texts)], (None, texts[0], "xx", "a")])
    items = [(i, " ".join(r.choices(known, k=r.randint(1, 25)))) for i in range(40)]
    items += [(50, "été"), (51, None), (52, "?"), (53, "unknownterm"), (None, known[1]), (54, texts[0])]
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit(1))
    got = sorted((tuple(x) for x in ranking.search(asked, docs, k=7).collect()), key=str)
    assert got == plain_search(items, [(x["doc_id"], x["text"]) for x in docs.collect()], 7)


def test_ranked_search_of_odd_rows(spark, corpus):
    asked = spark.createDataFrame([(1, "word WORD id")], "item_id long, text string")
    docs = corpus(ODD)
    got = [tuple(x) for x in ranking.search(asked, docs).collect()]
    assert sorted(got, key=str) == plain_search([(1, "word WORD id")], [(x["doc_id"], x["text"]) for x in docs.collect()], 20)
    assert ranking.search(asked, docs.limit(0)).count() == 0
    assert ranking.search(asked.limit(0), docs).count() == 0
