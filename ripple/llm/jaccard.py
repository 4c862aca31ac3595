"""Link documents whose sets of word n-grams are similar, and find the groups they form.

The order of all n-grams is that of their hashes, and it is cut into fragments.

1. Every set sends the first 30 % of its n-grams to their fragments. There the ones
   that several sets have are counted, and the counts are summed per set. A set
   with too few of them is like no other and drops out.
2. The sets left do the same with all of their n-grams. Those of which others do not
   have enough drop out.
3. The rest are cut into so many segments of the order that two similar sets must
   have an equal segment. Sets connected by equal segments form clusters.
4. Within a cluster, blocks of sets meet in pairs. Overlaps are counted fragment by
   fragment and summed per pair. Only the links needed to connect the sets leave the
   task, along with the number of links of each set.

Equal sets count once throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.components import components
from ripple.llm.suffixes import NO_ID, identified
from ripple.llm.tables import stored
from ripple.llm.texts import Hashes, Texts, blocks, lowered, mixed, word_bounds

GRAM = 5
#: Least similarity in percent.
SIMILARITY = 80
#: Share of a set, in percent, whose n-grams are compared first.
FIRST = 30
#: N-grams held by a task before they are sent to their fragments.
TASK_GRAMS = 1_000_000
#: Documents per fragment of the first comparison.
FRAGMENT_DOCUMENTS = 12_288
#: Sets of a block, and n-grams whose overlaps are counted at a time.
BLOCK_SETS = 512
FRAGMENT_GRAMS = 2048


def gram_sets(column: pa.Array, gram: int = GRAM) -> list[np.ndarray]:
    """Sorted hashes of the different n-grams of each text, A to Z in lower case.

    A text of fewer words has one, made of all its words; one without words has none.
    """
    texts = Texts(column)
    texts.data = lowered(texts.data)
    starts, ends, firsts = word_bounds(texts)
    words = Hashes(Hashes(texts.data).of(starts, ends))
    grams = words.windows(gram)
    out = []
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= gram:
            out.append(np.unique(grams[first : last - gram + 1]))
        else:
            out.append(words.of(np.array([first]), np.array([last])) if last > first else np.zeros(0, np.uint64))
    return out


def set_name(grams: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mixed(grams * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0


def document_sets(texts: DataFrame) -> DataFrame:
    """row, doc, size and name of the set of every text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = gram_sets(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("row"),
                    block.column("doc"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_name(s) for s in sets], pa.int64()),
                ],
                ["row", "doc", "size", "name"],
            )

    return texts.select("row", "doc", "text").mapInArrow(build, "row long, doc long, size long, name long")


def runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)]), len(values))


def named_sets(block: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Name and n-grams of the sets of a block of texts or of stored sets."""
    if "grams" in block.schema.names:
        for name, grams in zip(block.column("name").to_pylist(), block.column("grams").to_pylist(), strict=True):
            yield name, np.frombuffer(grams, np.uint64)
    else:
        for grams in gram_sets(block.column("text")):
            yield set_name(grams), grams


def shared_counts(sets: DataFrame, fragments: int, share: int) -> DataFrame:
    """For each set: how many of its first n-grams other sets have too (name, shared).

    ``sets`` holds texts, or the names and grams of sets. ``share`` is the part of
    each set that is compared, in percent.

    A task looks for shared n-grams among its own texts first and then sends each
    of its n-grams once, so common ones do not pile up.
    """
    schema = "fragment int, grams binary, names binary, known binary"
    content = "grams" if "grams" in sets.columns else "text"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        size = 0

        def fragmented() -> Iterator[pa.RecordBatch]:
            names = np.repeat(np.array(list(seen), np.int64), [len(s) for s in seen.values()])
            grams = np.concatenate(list(seen.values()))
            order = np.argsort(grams, kind="stable")
            grams, names = grams[order], names[order]
            bounds = runs(grams)
            several = np.diff(bounds) > 1
            credited, count = np.unique(names[np.repeat(several, np.diff(bounds))], return_counts=True)
            # Fragments below 0 carry what is settled here: sets and their counts.
            yield batch(-1 - TaskContext.get().partitionId() % fragments, count.astype(np.uint64), credited, np.zeros(0, bool))
            heads = bounds[:-1]
            grams, names = grams[heads], names[heads]
            where = mixed(grams) % np.uint64(fragments)
            order = np.argsort(where, kind="stable")
            edges = np.searchsorted(where[order], np.arange(fragments + 1))
            for fragment in np.flatnonzero(np.diff(edges)):
                own = order[edges[fragment] : edges[fragment + 1]]
                yield batch(fragment, grams[own], names[own], several[own])

        def batch(fragment: int, grams: np.ndarray, names: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
            raw = [pa.array([x.tobytes()], pa.binary()) for x in (grams, names, known)]
            return pa.RecordBatch.from_arrays([pa.array([fragment], pa.int32()), *raw], ["fragment", "grams", "names", "known"])

        for block in blocks(batches, text=content):
            for name, grams in named_sets(block):
                if len(grams) and name not in seen:
                    seen[name] = grams[: len(grams) * share // 100 + 1]
                    size += len(seen[name])
            if size >= TASK_GRAMS:
                yield from fragmented()
                seen, size = {}, 0
        if size:
            yield from fragmented()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def shared() -> pa.RecordBatch:
            grams, names, known = (
                np.concatenate([np.frombuffer(row[k], kind) for row in held])
                for k, kind in ((1, np.uint64), (2, np.int64), (3, bool))
            )
            held.clear()
            order = np.argsort(grams, kind="stable")
            names, known = names[order], known[order]
            bounds = runs(grams[order])
            length = np.diff(bounds)
            # A copy of a set in another task is no other set.
            others = np.minimum.reduceat(names, bounds[:-1]) != np.maximum.reduceat(names, bounds[:-1])
            found = np.repeat(others | np.logical_or.reduceat(known, bounds[:-1]), length) & ~known
            return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(names[found], return_counts=True)], ["name", "shared"])

        for batch in batches:
            # Buffers of the batch are used as they are, since fragments are large.
            raw = [[value.as_buffer() for value in column] for column in batch.columns[1:]]
            for row in zip(batch.column("fragment").to_pylist(), *raw, strict=True):
                if row[0] < 0:
                    settled = np.frombuffer(row[2], np.int64), np.frombuffer(row[1], np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in settled], ["name", "shared"])
                    continue
                if held and held[0][0] != row[0]:
                    yield shared()
                held.append(row)
        if held:
            yield shared()

    sent = sets.mapInArrow(send, schema)
    dealt = sent.repartition(fragments, "fragment").sortWithinPartitions("fragment")
    return dealt.mapInArrow(count, "name long, shared long").groupBy("name").agg(F.sum("shared").alias("shared"))


def segment_keys(grams: np.ndarray) -> np.ndarray:
    """Keys of which two similar sets have one in common.

    The sizes of similar sets lie in one class or in neighbouring ones, each 1.25
    times the one before. Two sets of a class differ in at most d n-grams. They are
    cut by hash range into d + 1 segments, or into fewer and longer ones where d is
    large, as differences then share segments. An empty segment is no key, so small
    sets are cut in several ways. Fewer than one link in a million is missed.
    """
    size = len(grams)
    if size < 4:
        return np.zeros(0, np.int64)
    own = int(np.log(size) / np.log(1.25))
    keys = []
    for kind in (own, own + 1):
        differ = int(2 * 1.25 ** (kind + 1) / 9)
        parts = differ + 1 if differ < 20 else differ * 3 // 4
        for way in range(6 if differ < 6 else 3 if differ < 20 else 2 if differ < 60 else 1):
            spread = mixed(grams + np.uint64(way * 1000 + kind))
            part = (spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            bounds = runs(part[order])
            keys.append(mixed(np.add.reduceat(spread[order], bounds[:-1]) + part[order][bounds[:-1]]).view(np.int64))
    return np.concatenate(keys)


def candidate_sets(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """name, copies, grams and keys of the ``chosen`` sets (row, name, copies)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = gram_sets(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("name"),
                    block.column("copies"),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([segment_keys(s) for s in sets], pa.list_(pa.int64())),
                ],
                ["name", "copies", "grams", "keys"],
            )

    met = texts.join(chosen, "row").select("name", "copies", "text")
    return met.mapInArrow(build, "name long, copies long, grams binary, keys array<long>")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left set with each right set, summed over fragments of the order."""
    sides = []
    for sets in (left, right):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        sides.append((np.concatenate(sets), owner))
    common = np.intersect1d(sides[0][0], sides[1][0])
    total = np.zeros((len(left), len(right)), np.float32)
    placed = []
    for grams, owner in sides:
        at = np.searchsorted(common, grams)
        here = common[np.minimum(at, len(common) - 1)] == grams if len(common) else np.zeros(len(grams), bool)
        order = np.argsort(at[here], kind="stable")
        placed.append((at[here][order], owner[here][order]))
    for first in range(0, len(common), FRAGMENT_GRAMS):
        part = []
        for (at, owner), sets in zip(placed, (left, right), strict=True):
            a, b = np.searchsorted(at, [first, first + FRAGMENT_GRAMS])
            held = np.zeros((len(sets), FRAGMENT_GRAMS), np.float32)
            held[owner[a:b], at[a:b] - first] = 1
            part.append(held)
        total += part[0] @ part[1].T
    return total


def spanning(linked: np.ndarray) -> np.ndarray:
    """For each node of an adjacency matrix, the first node of its component."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def block_links(names: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """Links between the blocks on side 0 and 1, or within side 0: rows of name, root and links."""
    _, unique = np.unique(np.column_stack([side, names]), axis=0, return_index=True)
    names, copies, side, sets = names[unique], copies[unique], side[unique], [sets[i] for i in unique]
    a = np.flatnonzero(side == 0)
    b = np.flatnonzero(side == 1) if side.any() else a
    size = np.array([len(s) for s in sets])
    inner = overlaps([sets[i] for i in a], [sets[i] for i in b])
    either = size[a][:, None] + size[b][None, :] - inner
    links = (100 * inner >= SIMILARITY * either) & (names[a][:, None] != names[b][None, :])
    square = np.zeros((len(names), len(names)), bool)
    square[np.ix_(a, b)] = links
    square |= square.T
    return np.column_stack([names, names[spanning(square)], square @ copies])


def cluster_links(members: DataFrame) -> DataFrame:
    """Links among the sets of each cluster (cluster, name, copies, grams): name, root, links."""
    blocks_of = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        members.join(blocks_of, "cluster")
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            "cluster",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("long").alias("side"),
            "name",
            "copies",
            "grams",
        )
    )
    keys = ["cluster", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def linked() -> pa.RecordBatch:
            found = block_links(
                *[np.array([row[c] for row in held], np.int64) for c in ("name", "copies")],
                [np.frombuffer(row["grams"], np.uint64) for row in held],
                np.array([row["side"] for row in held]),
            )
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], ["name", "root", "links"])

        for block in blocks(batches, text="grams"):
            for row in block.to_pylist():
                if held and any(held[0][k] != row[k] for k in keys):
                    yield linked()
                    held = []
                held.append(row)
        if held:
            yield linked()

    dealt = placed.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(link, "name long, root long, links long")


def fewer_edges(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes as ``edges`` (a, b).

    A node stays linked to the least of its neighbours, and the others are linked
    to that one instead. Nodes of a group have mostly the same neighbours, so few
    different edges are left. A node has no more neighbours than its set has keys.
    """
    near = edges.groupBy("a").agg(F.collect_set("b").alias("around"))
    ends = F.explode(F.array_union(F.array("a"), F.col("around")))
    return near.select(ends.alias("a"), F.array_min("around").alias("b")).where("a != b").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) connected by links of at least 80 % Jaccard similarity.

    Returns doc_id, n_shingles (size of the set of five-word sequences),
    component_id (the least doc_id reachable by links) and n_links (documents that
    it links with). Null and empty texts and those without words link with nothing;
    repeated rows are copies of each other; other columns are ignored.
    """
    texts = identified(docs)
    sets = stored(document_sets(texts), "gram-sets")
    merged = sets.where("size > 0").groupBy("name").agg(
        F.min("row").alias("row"), F.min("doc").alias("least"), F.count("*").alias("copies"), F.first("size").alias("size")
    )
    fragments = max(8, sets.count() // FRAGMENT_DOCUMENTS)
    # Of the first 30 % at least this part is in a similar set, and among its first 30 % too.
    enough = F.greatest(F.lit(1), F.floor(F.col("size") * (FIRST - 100 + SIMILARITY) / 100) - 1)
    first = shared_counts(texts.select("text"), fragments, FIRST)
    alike = merged.join(first, "name").where(F.col("shared") >= enough)
    chosen = stored(candidate_sets(texts, alike.select("row", "name", "copies")), "candidate-sets")
    every = shared_counts(chosen.select("name", "grams"), fragments, 100)
    most = stored(every.join(alike, "name").where(100 * every["shared"] >= SIMILARITY * F.col("size")).select("name"), "similar-sets")
    chosen = chosen.join(most, "name", "left_semi")

    keys = chosen.select("name", F.explode("keys").alias("key"))
    roots = keys.groupBy("key").agg(F.min("name").alias("root"), F.max("name").alias("top")).where("root < top")
    near = keys.join(roots, "key").where("name != root").select(F.col("name").alias("a"), F.col("root").alias("b"))
    clusters = components(fewer_edges(near)).withColumnRenamed("node", "name")
    members = chosen.join(clusters, "name").select(F.col("label").alias("cluster"), "name", "copies", "grams")
    found = stored(cluster_links(members), "links")

    links = found.groupBy("name").agg(F.sum("links").alias("links"))
    linked = found.where("name != root").select(F.col("name").alias("a"), F.col("root").alias("b"))
    groups = components(linked).withColumnRenamed("node", "name")
    grouped = merged.join(groups, "name", "left").join(links, "name", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "name"))
    first = grouped.groupBy("label").agg(F.min("least").alias("component"))
    per_set = grouped.join(first, "label").select(
        "name", "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    real = F.when(F.col("size") > 0, F.col("name"))
    out = sets.withColumn("name", real).join(per_set, "name", "left")
    return out.select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("component", "doc"), F.lit(NO_ID)).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that belong to the group of a document with a smaller id.

    A null id comes before all others. Rows with equal ids stay or go together. All
    columns stay as they are; an empty table gives an empty result.
    """
    found = similar_documents(docs)
    copies = found.where("not component_id <=> doc_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")
