"""A Merkle manifest of a dataset: one digest per source and one for everything.

Each document is a leaf. Its place among those of its source comes from bitmaps
of ids, not from sorting documents: tasks set the bits of their own ids, the
bitmaps of a source and range of ids are merged, and the directory says how many
ids lie before each bitmap. A document's place is that number plus the bits set
before its own.

Places then key arrays of consecutive leaves, each of which a task reduces by
several levels at once. The digests of blocks are grouped and reduced in the same
way until one is left per source, and those of the sources until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ripple.llm.tables import stored

#: Nodes under one parent, and the levels that are reduced within one block.
FAN, LEVELS = 3, 7
#: Ids of one bitmap, as a power of two; Spark's bitmaps have this size.
BITS = 15

RESULT = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
    "folded_root string, verified boolean, copies long"
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields one after another, each with its length in bytes; null is '-'."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


# Places of leaves ----------------------------------------------------------------------


def numbered(df: DataFrame, order: list[str], size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before this one in ``order``.

    Rows are dealt to tasks by ranges, and only the totals of tasks are added up in one place.
    """
    parts = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), name)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(F.sum(size).alias("_total"))
    firsts = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_first"))
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("_first") + F.coalesce(F.sum(size).over(before), F.lit(0))
    return parts.join(F.broadcast(firsts), "_part").withColumn(name, at).drop("_part", "_first")


def with_places(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves (tree, doc_id) with their ``slot`` among those of their tree, and the ``size`` of every tree."""
    # A null id comes before all others.
    high = F.coalesce(F.shiftright("doc_id", BITS), F.lit(-(1 << 62)))
    low = F.coalesce(F.col("doc_id").bitwiseAND((1 << BITS) - 1), F.lit(0))
    coded = leaves.withColumn("high", high).withColumn("low", low)
    bitmaps = stored(coded.groupBy("tree", "high").agg(F.bitmap_construct_agg("low").alias("bitmap")), "bitmaps")
    counts = bitmaps.select("tree", "high", F.bitmap_count("bitmap").alias("ids"))
    directory = stored(numbered(counts, ["tree", "high"], "ids", "before"), "directory")
    trees = directory.groupBy("tree").agg(F.min("before").alias("first"), F.sum("ids").alias("size"))
    index = bitmaps.join(directory, ["tree", "high"])
    bytes_before = F.expr("bitmap_count(substring(bitmap, 1, cast(low div 8 as int)))")
    own_byte = F.expr("cast(conv(hex(substring(bitmap, cast(low div 8 + 1 as int), 1)), 16, 10) as int)")
    bits_before = F.bit_count(own_byte.bitwiseAND(F.expr("shiftleft(1, cast(low % 8 as int)) - 1")))
    placed = coded.join(index, ["tree", "high"]).withColumn("_at", F.col("before") + bytes_before + bits_before)
    placed = placed.select("tree", "_at", *[c for c in leaves.columns if c != "tree"]).join(trees, "tree")
    return placed.withColumn("slot", F.col("_at") - F.col("first")).drop("_at", "first"), trees


# Levels --------------------------------------------------------------------------------


def blocks(nodes: DataFrame, levels: int, *more: str) -> DataFrame:
    """Arrays of consecutive nodes (tree, slot, size, node) whose common ancestor is ``levels`` up."""
    block = F.floor(F.col("slot") / FAN**levels).alias("block")
    cells = F.collect_list(F.struct("slot", "node", *more)).alias("cells")
    return nodes.groupBy("tree", block).agg(F.first("size").alias("size"), cells)


def reduced(cells: pa.StructArray, size: int, most: int) -> list[list[str]]:
    """All levels of one block, from its own nodes to their common ancestor.

    All blocks of a tree that has several are reduced by ``most`` levels.
    """
    nodes = [""] * len(cells)
    for slot, node in zip(cells.field("slot").to_pylist(), cells.field("node").to_pylist(), strict=True):
        nodes[slot % FAN**most] = node
    levels = [nodes]
    while len(levels) <= most if size > FAN**most else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """For each level up from node ``at``: what stands before and after it under its parent."""
    out = []
    for level in levels[:-1]:
        first = at - at % FAN
        out += ["".join(level[first:at]), "".join(level[at + 1 : first + FAN])]
        at //= FAN
    return out


def tops(grouped: DataFrame, levels: int) -> DataFrame:
    """The ancestor of every block, as a node of the next round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            found = [reduced(batch.column("cells")[i].values, size, levels)[-1][0] for i, size in enumerate(sizes)]
            above = pa.array([-(-size // FAN**levels) for size in sizes], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), above, pa.array(found, pa.string())],
                ["tree", "slot", "size", "node"],
            )

    return grouped.mapInArrow(run, "tree string, slot long, size long, node string")


def paths(nodes: DataFrame, levels: int) -> DataFrame:
    """For each node (tree, slot): its siblings on the way up as ``path``, and the ``top`` of its tree."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("tree", "slot", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))
    grouped = stored(blocks(nodes, levels), "blocks")
    above = paths(stored(tops(grouped, levels), "tops"), levels).withColumnRenamed("slot", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["tree", "block", "size", "path", "top"]).to_pylist()):
                tree = reduced(batch.column("cells")[i].values, row["size"], levels)
                n, first = len(tree[0]), row["block"] * FAN**levels
                found = [siblings(tree, at) + row["path"] for at in range(n)]
                slots = pa.array(range(first, first + n), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n, pa.string()), slots, pa.array(found, pa.list_(pa.string())),
                     pa.array([row["top"]] * n, pa.string())],
                    ["tree", "slot", "path", "top"],
                )

    return grouped.join(above, ["tree", "block"]).mapInArrow(run, "tree string, slot long, path array<string>, top string")


def check(docs: DataFrame, recorded: Column, found: Column, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` (doc_id, source) and check every document against it.

    ``recorded`` is a document's digest when the manifest is made, ``found`` the one
    it has when it is checked. Returns doc_id, leaf, subroot (of its source), root,
    proof_sha256 (of all siblings on the way up), folded_root (the root that the
    digest found and the siblings give) and verified (whether that is the root). One
    task reduces ``levels`` levels at a time.

    Null sources are one source and come first; null ids are one id and come first.
    Rows that share source and id are one leaf, that of the smallest digest, and all
    get its result. An empty table gives an empty result; other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), "doc_id", F.struct(recorded.alias("node"), found.alias("found")).alias("own"))
    once = rows.groupBy("tree", "doc_id").agg(F.min("own").alias("own"), F.count(F.lit(1)).alias("copies"))
    leaves = stored(once.select("tree", "doc_id", "own.*", "copies"), "leaves")
    placed, trees = with_places(leaves)
    grouped = stored(blocks(placed, levels, "doc_id", "found", "copies"), "leaf-blocks")
    inner = stored(paths(stored(tops(grouped, levels), "tops"), levels), "paths")

    sources = numbered(trees.select("tree", F.lit(1).alias("one")), ["tree"], "one", "slot")
    top = inner.where("slot = 0").select("tree", F.col("top").alias("node"))
    roots = stored(sources.join(top, "tree").select("tree", "slot", "node"), "subroots")
    size = F.lit(roots.count()).cast("long").alias("size")
    outer = paths(roots.select(F.lit("").alias("tree"), "slot", size, "node"), levels)
    outer = outer.select("slot", F.col("path").alias("outer_path"), F.col("top").alias("root"))
    by_source = roots.select("tree", "slot").join(outer, "slot").drop("slot")
    above = inner.withColumnRenamed("slot", "block").withColumnRenamed("top", "subroot").join(by_source, "tree")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["size", "path", "subroot", "outer_path", "root"]).to_pylist()):
                cells = batch.column("cells")[i].values
                tree = reduced(cells, row["size"], levels)
                proofs, folded = [], []
                for slot, node in zip(cells.field("slot").to_pylist(), cells.field("found").to_pylist(), strict=True):
                    way = siblings(tree, slot % FAN**levels) + row["path"] + row["outer_path"]
                    proofs.append(digest("".join(way)))
                    for before, after in zip(way[::2], way[1::2], strict=True):
                        node = digest(before + node + after)
                    folded.append(node)
                n = len(cells)
                yield pa.RecordBatch.from_arrays(
                    [cells.field("doc_id"), cells.field("node"), pa.array([row["subroot"]] * n, pa.string()),
                     pa.array([row["root"]] * n, pa.string()), pa.array(proofs, pa.string()), pa.array(folded, pa.string()),
                     pa.array([node == row["root"] for node in folded]), cells.field("copies")],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "copies"],
                )

    every = grouped.join(above, ["tree", "block"]).mapInArrow(run, RESULT)
    copy = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return every.select("*", copy.alias("copy")).drop("copies", "copy")
