"""Jobs over colour words and the two keyed record streams (weights, ages).

Every row counts here, repeated rows included: these jobs transform rows and
never deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.format import AGE_TEMPLATE, WEIGHT_TEMPLATE, sentence
from ripple.operators import combine, transforms
from ripple.sources import read_table

# Copies per colour word: the flat-map emits 'white' once and 'black' twice.
COLOUR_COPIES = {"white": 1, "black": 2}


def colors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "colors")


def weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_weights")


def ages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_ages")


def weight_sentence() -> F.Column:
    """'<name>的体重是<weight>斤' ("<name>'s weight is <weight> jin")."""
    return sentence("name", "weight", WEIGHT_TEMPLATE)


def age_sentence() -> F.Column:
    """'<name>的年龄是<age>岁' ("<name>'s age is <age> years")."""
    return sentence("name", "age", AGE_TEMPLATE)


def colour_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-map colour words: exact 'white' once, exact 'black' twice, others never."""
    return transforms.replicate(colors(spark, folder), "color", COLOUR_COPIES).select("seq", "color")


def colour_copy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the colour flat-map yields per colour.

    The copies of a colour are its input rows times its copy count, so the
    count is taken before expanding anything.
    """
    df = colors(spark, folder)
    n = transforms.copies_of("color", COLOUR_COPIES)
    return df.filter(n > 0).groupBy("color").agg(F.sum(n).cast("long").alias("copies"))


def connect_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Both record streams in one table with each row's side; no matching."""
    out = combine.connect(weights(spark, folder), ages(spark, folder), "weight", "age")
    return out.select("name", "side", "weight", "age")


def co_map_weight_age(spark: SparkSession, folder: str) -> DataFrame:
    """One sentence per weight row and per age row; sides never matched."""
    return combine.co_map(
        weights(spark, folder), ages(spark, folder), weight_sentence(), age_sentence(), "weight", "age"
    )


def co_flatmap_weight_age(spark: SparkSession, folder: str) -> DataFrame:
    """Two sentences per weight row and one per age row; sides never matched."""
    return combine.co_flat_map(
        weights(spark, folder),
        ages(spark, folder),
        weight_sentence(),
        age_sentence(),
        "weight",
        "age",
        left_copies=2,
        right_copies=1,
    )


def weight_age_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per name on either side: the range of its weights and of its ages."""
    sides = weights(spark, folder).unionByName(ages(spark, folder), allowMissingColumns=True)
    return sides.groupBy("name").agg(
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
