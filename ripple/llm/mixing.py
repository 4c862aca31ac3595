"""Mix a corpus from its sources to target weights.

Every document draws an exponential key whose rate is its quality weight
(weighted sampling without replacement after Efraimidis and Spirakis): in key
order, good documents tend to come first. A source takes its complete epochs
first and then documents in key order until its token budget is spent. The
last document is taken in part, so each source meets its budget exactly.

The prefix sum over keys runs in two steps. Keys fall into buckets; bucket
totals give the bucket in which the budget ends, and only that bucket is summed
row by row. No task holds a whole source, however large the source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ripple.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Ends of words followed by white space; splitting there loses no character.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
SYMBOLS = "#*$%&|<>!"
BUCKETS = 1 << 12
#: A table of so many sources is sent to every task; a larger one is shuffled.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words of ``text``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Weight from 0.1 to 1: the share of characters that are no symbols, cubed."""
    plain = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(F.pow(plain, 3), F.lit(0.0)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Per source: its size and its target in words.

    Sources in code point order, null last, have ``weights`` in turn and divide
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; what is above goes to the others by weight.

    With sources sorted by size over weight, the level that the remaining
    sources would share rises until the first source that stays below its cap,
    and falls after it. The highest level is therefore the final one.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = total.withColumn("weight", weight)
    everyone = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.lit(share) * F.sum("source_size").over(everyone) - most * F.coalesce(
        F.sum("source_size").over(before), F.lit(0)
    )
    heavy = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = ranked.withColumn("level", left / heavy)
    target = F.least(
        (most * F.col("source_size")).cast("double"), F.max("level").over(everyone) * F.col("weight")
    )
    return level.select("source", "source_size", target.alias("target"))


def with_keys(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``size``, and ``place``: the exponential key with the id and size as tie-breakers.

    Keys depend on ids and texts alone, so reruns draw the same ones.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    key = -F.log(uniform) / quality_weight(F.col(text))
    size = word_count(F.col(text))
    return docs.withColumn("size", size).withColumn(
        "place",
        F.struct(
            key.alias("key"), F.coalesce(F.col(doc_id), F.lit(-1)).alias("id"), F.col("size").alias("size")
        ),
    )


def budget_ends(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``epochs`` that are taken whole, and where the rest of the budget ends.

    ``end`` is the place of the document that crosses the budget (null: none
    does), ``part`` the words taken of it. Rows with equal places share them.
    """
    epochs = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
    ).otherwise(F.lit(0))
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    # A rest that rounds up to the whole source is one more epoch.
    full = (rest >= F.col("source_size")) & (F.col("source_size") > 0)
    plan = targets.withColumn("epochs", epochs.cast("long")).withColumn("full", full).withColumn("rest", rest)
    plan = plan.withColumn("epochs", F.col("epochs") + F.col("full").cast("long"))
    plan = plan.withColumn("rest", F.when(F.col("full"), F.lit(0).cast("long")).otherwise(F.col("rest"))).drop("full")
    bucket = F.floor((1 - F.exp(-F.col("place.key"))) * BUCKETS)
    bucketed = sizes.withColumn("bucket", bucket)
    totals = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy("bucket")
    upto = totals.withColumn("upto", F.sum("words").over(along))
    crossed = (
        upto.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("upto") - F.col("words") <= F.col("rest")) & (F.col("upto") > F.col("rest")))
        .select("of", F.col("bucket").alias("last"), (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
    )
    inside = bucketed.join(
        crossed, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last"))
    )
    alike = inside.groupBy("of", "left", "place").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    run = F.sum("words").over(Window.partitionBy("of").orderBy("place"))
    ends = (
        alike.withColumn("run", run)
        .where((F.col("run") - F.col("words") <= F.col("left")) & (F.col("run") > F.col("left")))
        .select(
            "of",
            F.col("place").alias("end"),
            F.floor((F.col("left") - F.col("run") + F.col("words")) / F.col("rows")).alias("part"),
        )
    )
    return plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")


def taken(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """Add each source's figures, and ``extra``: words taken beyond the complete epochs."""
    ends = stored(ends.withColumnRenamed("source", "of"), "source-ends")
    if ends.count() <= BROADCAST_SOURCES:
        ends = F.broadcast(ends)
    extra = (
        F.when(F.col("end").isNull() | (F.col("place") > F.col("end")), F.lit(0))
        .when(F.col("place") < F.col("end"), F.col("size"))
        .otherwise(F.col("part"))
    )
    return docs.join(ends, F.col("source").eqNullSafe(F.col("of"))).withColumn("extra", extra.cast("long"))


def plan_mix(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2
) -> tuple[DataFrame, DataFrame]:
    """The sizes and keys of ``docs`` (a written table), and where each source's budget ends."""
    sizes = stored(with_keys(docs.select("doc_id", "source", "text")).drop("text"), "mix-sizes")
    return sizes, budget_ends(sizes, source_targets(sizes, weights, share, most))


def mix_plan(docs: DataFrame, **options) -> DataFrame:
    """How much the mix takes of every document.

    Returns doc_id, size (words), source_size, target (of its source) and taken
    (words, repeats counted). Null and empty texts have size 0 and nothing is
    taken of them; null sources are one source; repeated rows are documents of
    their own; an empty table gives an empty result; other columns are ignored.
    """
    sizes, ends = plan_mix(docs, **options)
    return taken(sizes, ends).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"),
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated for every complete epoch.

    The document at which a source's budget ends is cut after its last word
    taken, and its ``n_chars`` follows, if there is such a column. Texts stay where
    they are read: only the table of sources is joined to them.

    Null sources are one source. Null and empty texts have no words and come
    once for each complete epoch. Repeated rows are documents of their own; an empty
    table gives an empty result.
    """
    _, ends = plan_mix(docs, **options)
    packed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")
    chosen = taken(with_keys(packed), ends)
    whole = F.col("extra") == F.col("size")
    cut = F.array_join(F.slice(F.split("text", WORD_END), 1, F.greatest(F.col("extra"), F.lit(1)).cast("int")), "")
    part = F.col("row").withField("text", cut)
    if "n_chars" in docs.columns:
        part = part.withField("n_chars", F.length(cut).cast(docs.schema["n_chars"].dataType))
    epochs = F.array_repeat(F.col("row"), F.col("epochs").cast("int"))
    last = (
        F.when(F.col("extra") == 0, F.slice(F.array("row"), 1, 0))
        .when(whole, F.array("row"))
        .otherwise(F.array(part))
    )
    return chosen.select(F.explode(F.concat(epochs, last)).alias("row")).select("row.*")
