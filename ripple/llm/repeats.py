"""Find the windows of a corpus that occur more than once, without a task that sees them all.

Windows are runs of a fixed number of items: bytes or words. Each picks a shorter
gram inside it by content (see ``anchors``), and windows in a row that pick the
same gram form a span. The steps are:

1. Spans whose gram occurs nowhere else are dropped.
2. Equal spans are merged. A span with copies repeats as a whole.
3. Spans that are not equal but share their gram may still share some windows. A
   ``matcher`` compares the texts of such groups, shard by shard.
4. A group of too many different spans goes through the same steps again with
   longer grams, which split it. Grams as long as a window leave nothing to match,
   so this ends, and no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.llm.anchors import spans
from ripple.llm.tables import stored
from ripple.llm.texts import Hashes, Texts, blocks, word_bounds

#: Bytes of span texts compared at a time.
SHARD_BYTES = 2 << 20
#: Groups with more different spans are split by longer grams.
GROUP_SPANS = 4096


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``window`` items, and the gram lengths tried in turn."""

    words: bool
    window: int
    grams: tuple[int, ...]

    def items(self, texts: Texts) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes over all items, their starts and ends in bytes, and each text's first item."""
        if not self.words:
            at = np.arange(len(texts.data) + 1)
            return Hashes(texts.data), at[:-1], at[1:], texts.offsets
        starts, ends, firsts = word_bounds(texts)
        return Hashes(Hashes(texts.data).of(starts, ends)), starts, ends, firsts


#: Finds shared windows. It gets the texts of one shard's spans, the number of the
#: group and the least document of each, how many items stand before the gram, and
#: the gram's length; it returns rows of span number, first and last window, and
#: least document.
Matcher = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]

SPANS = "row long, doc long, key long, span long, first long, windows long, before long, times long"


def text_spans(texts: DataFrame, unit: Unit, gram: int) -> DataFrame:
    """The spans of ``texts`` (row, doc, text): gram hash, span hash, place, number of windows.

    Where a text repeats a few items over and over, equal spans follow each other.
    They are one row, with their number in ``times``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, _, _, firsts = unit.items(Texts(block.column("text")))
            found = spans(hashes.windows(gram), firsts, unit.window, gram)
            start = firsts[found.text] + found.first
            windows = found.last - found.first + 1
            whole = hashes.of(start, start + windows + unit.window - 1)
            own = [block.column(c).to_numpy()[found.text] for c in ("row", "doc")]
            columns = [*own, found.key.view(np.int64), whole.view(np.int64), found.first, windows, found.anchor - found.first]
            again = (whole[1:] == whole[:-1]) & (found.text[1:] == found.text[:-1])
            again &= found.first[1:] == found.first[:-1] + windows[:-1]
            heads = np.flatnonzero(np.append(True, ~again)[: len(whole)])
            times = np.diff(np.append(heads, len(whole)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in [*[c[heads] for c in columns], times]], [c.split()[0] for c in SPANS.split(", ")]
            )

    return texts.select("row", "doc", "text").mapInArrow(cut, SPANS)


def span_texts(texts: DataFrame, wanted: DataFrame, unit: Unit) -> DataFrame:
    """The text of each wanted span (row, first, windows and more columns), as ``text``."""
    columns = [c for c in wanted.columns if c != "row"]
    asked = wanted.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("asked"))
    schema = T.StructType([*asked.schema["asked"].dataType.elementType.fields, T.StructField("text", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = Texts(block.column("text"))
            _, starts, ends, firsts = unit.items(column)
            asked = block.column("asked")
            text = np.repeat(np.arange(len(block)), asked.value_lengths().to_numpy())
            flat = pa.RecordBatch.from_struct_array(asked.flatten())
            first = firsts[text] + flat.column("first").to_numpy()
            last = first + flat.column("windows").to_numpy() + unit.window - 2
            raw = column.data.tobytes()
            pieces = [raw[a:b] for a, b in zip(starts[first], ends[last], strict=True)]
            yield pa.RecordBatch.from_arrays([*flat.columns, pa.array(pieces, pa.binary())], [*columns, "text"])

    # All columns of the texts go along, so that Spark can use this exchange again for the result.
    return texts.join(asked, "row").drop("row").mapInArrow(cut, schema)


def matched(pieces: DataFrame, matcher: Matcher, gram: int) -> DataFrame:
    """Run ``matcher`` over the groups of ``pieces``, whole groups at a time."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def found(table: pa.Table) -> pa.RecordBatch:
            keys = table["key"].to_numpy()
            group = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
            out = matcher(table["text"].to_pylist(), group, table["least"].to_numpy(), table["before"].to_numpy(), gram)
            columns = [keys[out[:, 0]], table["span"].to_numpy()[out[:, 0]], *out[:, 1:].T]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "span", "from", "to", "least"])

        for batch in blocks(batches, size=SHARD_BYTES // 4):
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= SHARD_BYTES:
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                # The last group may go on in the next batch.
                whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
                if whole:
                    yield found(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
                    size = sum(b.column("text").nbytes for b in held)
        if held:
            yield found(pa.Table.from_batches(held))

    grouped = pieces.repartition("key").sortWithinPartitions("key", "span")
    return grouped.mapInArrow(match, "key long, span long, from long, to long, least long")


def repeated_windows(texts: DataFrame, unit: Unit, matcher: Matcher, level: int = 0, most: int = GROUP_SPANS) -> DataFrame:
    """Windows of ``texts`` (row, doc, text) that occur elsewhere too.

    Returns row, first and last (numbers of windows in their text) and least, the
    least ``doc`` of the texts that hold them. Windows of a text may be in several
    rows with different ``least``.
    """
    found = stored(text_spans(texts, unit, unit.grams[level]), "spans")
    # Written first, so that Spark joins two plain tables and can split a common key.
    shared = stored(found.groupBy("key").agg(F.sum("times").alias("times")).where("times > 1").select("key"), "shared-keys")
    found = stored(found.join(shared, "key", "left_semi"), "shared-spans")
    merged = found.groupBy("key", "span").agg(
        F.sum("times").alias("copies"),
        F.min("doc").alias("least"),
        F.min(F.struct("row", "first")).alias("sample"),
        F.first("windows").alias("windows"),
        F.first("before").alias("before"),
    )
    merged = stored(merged.select("key", "span", "copies", "least", "sample.*", "windows", "before"), "merged-spans")
    groups = merged.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    copied = merged.where("copies > 1").select(
        "key", "span", F.lit(0).cast("long").alias("from"), (F.col("windows") - 1).alias("to"), "least"
    )
    verdicts = copied
    if level + 1 < len(unit.grams):
        similar = merged.join(groups, "key")
        pieces = span_texts(texts, similar.where(F.col("members") <= most).drop("members", "copies"), unit)
        verdicts = verdicts.unionByName(matched(pieces, matcher, unit.grams[level]))
        large = groups.where(F.col("members") > most)
        if not large.isEmpty():
            crowd = span_texts(texts, merged.join(large, "key").drop("members", "copies"), unit)
            crowd = stored(crowd.withColumn("row", F.xxhash64("key", "span")), "crowded-spans")
            inner = repeated_windows(
                crowd.select("row", F.col("least").alias("doc"), "text"), unit, matcher, level + 1, most
            )
            back = inner.join(crowd.select("row", "key", "span"), "row")
            verdicts = verdicts.unionByName(
                back.select("key", "span", F.col("first").alias("from"), F.col("last").alias("to"), "least")
            )
    # A span that repeats as a whole covers all those that follow it at once.
    whole = (F.col("from") == 0) & (F.col("to") == F.col("windows") - 1)
    later = F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("times") - 1))
    more = F.when(whole, (F.col("times") - 1) * F.col("windows")).otherwise(0)
    met = found.join(verdicts.withColumnRenamed("least", "lowest"), ["key", "span"])
    met = met.withColumn("more", more).withColumn("later", F.explode(later))
    start = F.col("first") + F.col("later") * F.col("windows")
    return met.select(
        "row",
        "doc",
        (start + F.col("from")).alias("first"),
        (start + F.col("to") + F.col("more")).alias("last"),
        F.col("lowest").alias("least"),
    )
