"""Deal records to weighted shards by rendezvous hashing.

Every shard draws a score from a record's key and its own number, and the highest
score wins. A new shard can only win records for itself, so none moves between
the others, and a shard with twice the weight gets twice the records.

Records are numbered within their shard in an order drawn from their keys. No
task holds a whole shard: places fall into buckets, whose totals give each its
first number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ripple.llm.tables import stored

SHARDS = 16
#: Buckets of each shard; the table of their totals has this many rows for each shard.
BUCKETS = 1 << 12


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a record: a number below ``len(weights)``.

    It depends on the key's text and the weights alone. Null keys are one key. A
    shard of weight 0 gets nothing.
    """

    def score(shard: int, weight: float) -> Column:
        drawn = F.xxhash64(F.lit(shard), F.lit("shard"), key.cast("string"))
        uniform = (F.shiftrightunsigned(drawn, 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0, without gaps.

    Equal rows are counted before they are numbered, so many copies of one row
    are as good as one.
    """
    names = rows.columns
    counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    place = F.xxhash64(*names)
    placed = stored(counted.select("*", place.alias("_place"), F.pmod(place, F.lit(BUCKETS)).alias("_bucket")), "shards")
    totals = placed.groupBy(shard, "_bucket").agg(F.sum("_copies").alias("_rows"))
    earlier = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select(shard, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    before = Window.partitionBy(shard, "_bucket").orderBy("_place", *[c for c in names if c != shard])
    at = F.col("_first") + F.coalesce(F.sum("_copies").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = placed.join(F.broadcast(firsts), [shard, "_bucket"]).withColumn("_at", at)
    return numbered.select(*names, F.explode(F.sequence("_at", F.col("_at") + F.col("_copies") - 1)).alias(slot))


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where every document goes among ``shards`` equal shards, and among one more.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, law ('key': id and
    number of shards decide), shard, slot (its number there) and grown_shard. A null
    text has no bytes; null ids are one key; repeated rows get a slot each; an empty
    table gives an empty result; other columns are ignored.
    """
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, [1] * shards).alias("shard"),
        shard_of(key, [1] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id", files: int = 1) -> None:
    """Write whole records to ``<path>/shard=<n>``, in ``files`` files or fewer for each shard.

    A column of the records that is itself named ``shard`` is written as ``shard_``.
    """
    own = docs.withColumnRenamed("shard", "shard_")
    key = "shard_" if key == "shard" else key
    part = F.pmod(F.xxhash64(*[F.col(c) for c in own.columns if own.schema[c].dataType.typeName() != "map"]), F.lit(files))
    placed = own.withColumn("shard", shard_of(F.col(key), weights)).withColumn("_part", part)
    placed.repartition(len(weights) * files, "shard", "_part").drop("_part").write.partitionBy("shard").parquet(path)
