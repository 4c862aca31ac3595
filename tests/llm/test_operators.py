"""Every operator against a plain version of it, on small made-up corpora."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ripple.llm import bitslice, jaccard, language, mixing, packing, phrases, quality, repeats, rules, suffixes
from ripple.llm.crf import Chain
from ripple.llm.token_files import count_tokens
from tests.llm.conftest import ODD, words


def rows_by_id(df):
    return {r[0]: tuple(r) for r in df.collect()}


def spliced(seed, n):
    """Texts that share passages of different lengths, copy each other and repeat themselves."""
    r = random.Random(seed)
    shared = [words(100 + i, k) for i, k in enumerate((20, 60, 90, 150))]
    texts = [" ".join(words(i, 40) + r.choice(shared) + words(50 + i, r.randint(0, 80)) + r.choice(shared)) for i in range(n)]
    return [*texts, texts[0], texts[1] + " end", "na " * 400, "na " * 300 + "x"]


# Removal of repeated strings and passages -------------------------------------------


def left_of_bytes(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most", [repeats.GROUP_SPANS, 2])
def test_repeated_strings(corpus, monkeypatch, most):
    # With at most two spans in a group, all larger groups are split by longer grams.
    monkeypatch.setattr(repeats.repeated_windows, "__defaults__", (0, most))
    texts = spliced(1, 12)
    got = rows_by_id(suffixes.repeated_byte_counts(corpus(texts)))
    assert [got[i][1:] for i in range(len(texts))] == left_of_bytes(texts, 400)


@pytest.mark.parametrize("most", [repeats.GROUP_SPANS, 2])
def test_repeated_passages(corpus, monkeypatch, most):
    monkeypatch.setattr(repeats.repeated_windows, "__defaults__", (0, most))
    texts = spliced(2, 12)
    first, want = {}, []
    for i, text in enumerate(texts):
        own = text.split()
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    for i, text in enumerate(texts):
        own = text.split()
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        want.append((len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = rows_by_id(phrases.repeated_word_counts(corpus(texts)))
    assert [got[i][1:] for i in range(len(texts))] == want


def test_pipeline_cuts_passages_of_over_fifty_words(spark, corpus):
    passage, own = " ".join(words(1, 52)), [" ".join(words(i, 60)) for i in (2, 3, 4)]
    assert 250 < len(passage) < 400
    docs = corpus([f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", own[2]])
    left = rows_by_id(corpus_pipeline.cut_repeated_strings(spark, docs, "").select("doc_id", "text"))
    assert {i: text.strip() for i, (_, text) in left.items()} == dict(enumerate(own))


def test_text_without_repeated_strings_keeps_its_columns(corpus):
    docs = corpus([*spliced(3, 4), None]).withColumn("record", F.lit("own"))
    left = suffixes.without_repeated_bytes(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert {r["record"] for r in rows} == {"own"} and [r["text"] for r in rows].count(None) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)


# Near duplicates -----------------------------------------------------------------------


def shingles(text):
    own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return frozenset(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()


def test_near_duplicates(corpus):
    r = random.Random(4)
    texts = ["", "one two", "One TWO", "one two three"]
    for size in (6, 15, 40, 200):
        base = words(size, size)
        for _ in range(12):
            copy = list(base)
            for _ in range(r.randint(0, max(1, size // 20))):
                copy[r.randrange(size)] = r.choice(["new", "other", "edit"])
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = rows_by_id(jaccard.similar_documents(corpus(texts)))
    assert got == {i: (i, len(s), group[i], links[i]) for i, s in enumerate(sets)}
    kept = jaccard.one_of_each_group(corpus(texts)).select("doc_id").collect()
    assert {r[0] for r in kept} == set(group)


# Classifiers -----------------------------------------------------------------------------


def test_chain_marginals_equal_enumeration():
    r = np.random.default_rng(0)
    firsts = np.array([0, 1, 5])
    features = r.normal(size=(5, 3))
    chain = Chain(r.normal(size=3), 0.3, r.normal(size=(2, 2)))
    got, _ = chain.marginals(features, firsts)
    score = features @ chain.weights + chain.bias
    for a, b in ((0, 1), (1, 5)):
        total, good = 0.0, np.zeros(b - a)
        for code in range(1 << (b - a)):
            y = np.array([code >> i & 1 for i in range(b - a)])
            weight = np.exp(score[a:b] @ y + sum(chain.pairs[y[i - 1], y[i]] for i in range(1, b - a)))
            total, good = total + weight, good + weight * y
        assert np.allclose(got[a:b], good / total)


@pytest.fixture(scope="module")
def judged(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return docs, labels


def test_quality_of_held_out_documents(judged):
    docs, labels = judged
    found = quality.classify(docs, quality.train(docs, labels)).where("held_out").join(labels, "doc_id")
    right = found.where("quality is not null").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_rules_on_held_out_documents(judged):
    docs, labels = judged
    found = rules.judge(docs, rules.train(docs, labels)).join(labels, "doc_id").where("not base_failed")
    found = found.where("crc32(cast(doc_id as string)) % 3 = 1 and quality is not null")
    assert found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_language_of_held_out_documents(judged):
    docs, _ = judged
    found = language.identify(docs, language.train(docs)).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def plain_counts(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = defaultdict(list)
    for i in range(len(own) - 2):
        windows[tuple(own[i : i + 3])].append(i)
    again = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(again)


def test_counts_of_the_quality_rules(corpus):
    texts = ["a b c a b c\na b c\n\n \n$ \na b c", "é è\n*é è*\r\né è\n", None, "", "\n\n", "x", *spliced(5, 3)]
    docs = corpus(texts)
    labels = docs.select("doc_id").withColumn("quality", F.lit(1))
    got = rows_by_id(rules.judge(docs, rules.train(docs, labels)))
    for i, text in enumerate(texts):
        want = plain_counts(text)
        assert got[i][1:6] == want
        assert got[i][6] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


# Mixing and packing ---------------------------------------------------------------------------


def test_mix_meets_every_target(corpus):
    r = random.Random(6)
    docs = corpus([(i, " ".join(words(i, r.randint(0, 90))), "xx", r.choice(["a", "b", "c", "d", None])) for i in range(300)])
    rows = mixing.mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    per = defaultdict(list)
    for row in rows:
        per[row["source"]].append(row)
        assert row["taken"] <= 2 * row["size"]
    size = {s: sum(x["size"] for x in own) for s, own in per.items()}
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(size.values())
    free = set(size)
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * size[s]}
        if not full:
            break
        left -= sum(2 * size[s] for s in full)
        target |= {s: 2.0 * size[s] for s in full}
        free -= full
    target |= {s: level * weight[s] for s in free}
    for source, own in per.items():
        assert own[0]["target"] == pytest.approx(target[source])
        assert sum(x["taken"] for x in own) == pytest.approx(target[source], abs=1)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    total = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert total == sum(x["taken"] for x in rows)


def test_packed_sequences_hold_every_token_once(corpus):
    texts = [" ".join(words(i, 40 * i)) for i in range(40)] + [None, "", "a <|endoftext|> b", "it's  14\n\n été 漢字"]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(corpus(texts).coalesce(2)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        found = sorted(by_doc[i], key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in found]).tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in found] == np.cumsum([0, *[p["length"] for p in found]])[:-1].tolist()
        assert {p["doc_tokens"] for p in found} == {len(ids)}
    for found in by_sequence.values():
        found.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in found] == np.cumsum([0, *[p["length"] for p in found]])[:-1].tolist()
        assert sum(p["length"] for p in found) <= packing.WINDOW
    assert sum(sum(p["length"] for p in s) < packing.WINDOW for s in by_sequence.values()) <= 2


def test_sequences_are_filled_with_similar_documents(corpus):
    # Two kinds of documents with words of their own, in turn.
    kinds = [words(1, 30), words(2, 30)]
    r = random.Random(7)
    docs = corpus([" ".join(r.choices(kinds[i % 2], k=120)) for i in range(40)]).coalesce(1)
    together = packing.pack(docs).groupBy("sequence_id").agg(F.collect_set(F.col("doc_id") % 2).alias("kinds")).collect()
    assert sum(len(s["kinds"]) == 1 for s in together) >= len(together) - 2


def test_similar_documents_meet_from_any_part_of_the_corpus(corpus):
    # Pairs of documents with words of their own; the two of a pair are in different partitions.
    docs = corpus([" ".join(words(i % 30, 150)) for i in range(60)])
    docs = docs.repartitionByRange(2, "doc_id")
    begins = {p["doc_id"]: p["sequence_id"] * packing.WINDOW + p["offset"] for p in packing.pack(docs).where("start = 0").collect()}
    order = sorted(begins, key=begins.get)
    place = {doc: i for i, doc in enumerate(order)}
    assert sum(abs(place[i] - place[i + 30]) == 1 for i in range(30)) >= 10


def test_languages_are_packed_apart_and_neighbours_stay_in_reach(corpus):
    # Two kinds of documents with words of their own, and shards for half of the corpus each.
    kinds = [words(1, 300), words(2, 300)]
    r = random.Random(8)
    docs = corpus([" ".join(r.choices(kinds[i % 2], k=100)) for i in range(200)])
    tokens = packing.pack(docs).agg(F.sum("length")).first()[0]
    assert packing.neighbours_in_reach(docs, shard_tokens=tokens * 6 // 10) > 0.95
    packed = packing.pack(docs, shard_tokens=tokens * 6 // 10)
    assert packed.agg(F.sum("length")).first()[0] == tokens
    together = packed.groupBy("sequence_id").agg(F.collect_set(F.col("doc_id") % 2).alias("kinds")).collect()
    assert all(len(s["kinds"]) == 1 for s in together)


# Search and token files ---------------------------------------------------------------------------


def test_packing_index_needs_little_memory_beside_its_postings():
    draw = np.random.default_rng(1)
    docs, each = 4_000, 250
    terms = np.concatenate([np.sort(draw.choice(20_000, each, replace=False)) for _ in range(docs)]).astype(np.uint16)
    known = packing.Corpus(np.bincount(terms, minlength=packing.TERMS), docs, docs * 500)
    tracemalloc.start()
    try:
        index = packing.Index(known, np.arange(docs + 1) * each, terms, np.ones(len(terms), np.int32), np.full(docs, 500))
        assert tracemalloc.get_traced_memory()[1] < 40 * len(terms)
    finally:
        tracemalloc.stop()
    assert 7 in index.neighbours(7, np.ones(docs, bool))


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bitslice, "ROWS", 70)
    r = np.random.default_rng(8)
    vectors = np.round(r.normal(size=(300, 6)), 1)
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6)]
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(vectors)], *odd], "vec_id long, embedding array<float>")
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 300, 25):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:4]
        want |= {(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)}
    got = bitslice.search(table.where("vec_id % 25 = 0"), table, k=4)
    assert {tuple(x) for x in got.collect()} == want


def test_token_files_are_counted_across_blocks(spark, scratch):
    r = random.Random(9)
    want = set()
    for name in ("a", "b", "c"):
        lengths = [r.choice([0, 1, 5, 300]) for _ in range(60)]
        ids = [i for n in lengths for i in [*[7] * n, 9]]
        ids += [7] * 3 * (name == "b")
        np.array(ids if name != "c" else [], "<u2").tofile(os.path.join(scratch, name))
        lengths += [3] * (name == "b")
        want |= {(name, k, n) for k, n in enumerate(lengths) if name != "c"}
    for block in (64, 1 << 20):
        got = count_tokens(spark, scratch, end=9, block_bytes=block).collect()
        assert {(x["file"].rpartition("/")[2], x["document"], x["n_tokens"]) for x in got} == want


# Odd rows ---------------------------------------------------------------------------------------


def test_odd_rows_and_empty_tables(corpus, spark):
    docs = corpus(ODD).withColumn("key", F.lit(1)).withColumn("size", F.lit("own")).withColumn("score", F.lit(None))
    labels = spark.createDataFrame([(2, 1), (3, 0), (None, None)], "doc_id long, quality int")
    for table in (docs, docs.limit(0)):
        expected = table.count()
        for run in (
            lambda d: quality.classify(d, quality.train(d, labels)),
            lambda d: rules.judge(d, rules.train(d, labels)),
            lambda d: language.identify(d, language.train(d)),
            suffixes.repeated_byte_counts,
            phrases.repeated_word_counts,
            jaccard.similar_documents,
            mixing.mix_plan,
        ):
            assert run(table).count() == expected
        assert packing.pack(table).select("doc_id").distinct().count() == table.select("doc_id").distinct().count()
        for stage in (jaccard.one_of_each_group, suffixes.without_repeated_bytes, mixing.mix):
            assert stage(table).columns == table.columns
            stage(table).write.format("noop").mode("overwrite").save()


def test_checksums_follow_the_ids(corpus):
    piece = packing.pack(corpus(["plain text"])).select("ids", F.crc32("ids").alias("sum")).first()
    assert piece["sum"] == zlib.crc32(np.frombuffer(piece["ids"], "<u4").tobytes())
