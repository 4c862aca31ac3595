"""A table of current readings that daily loads keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.quality import reading_problem
from ripple.plans.sensors import DAY, readings
from ripple.session import exists, run_folder

COLUMNS = ["id", "ts_ms", "temperature", "seq", "arrival_ms"]
SCHEMA = "id string, ts_ms long, temperature double, seq long, arrival_ms long, day long"


def apply_load(spark: SparkSession, load: DataFrame, table: str) -> None:
    """Merge the valid readings of ``load`` into ``table``: of each id and event time, the last delivery stays.

    The table is partitioned by UTC day of event time. Only days that the load has
    readings of are read and replaced, so a load costs as much as the days it
    touches, however long the table grows. The largest ``seq`` wins, so loads may come
    in any order and more than once. If Spark's driver is lost while days are being
    replaced, apply all loads again to a new table.
    """
    t = F.col("ts_ms")
    valid = load.where(reading_problem().isNull() & t.isNotNull())
    placed = valid.select(*COLUMNS, (t - F.pmod(t, F.lit(DAY))).alias("day"))
    touched = [r.day for r in placed.select("day").distinct().collect()]
    if not touched:
        return
    if exists(spark, table):
        placed = placed.unionByName(spark.read.schema(SCHEMA).parquet(table).where(F.col("day").isin(touched)))
    last = placed.groupBy("id", "ts_ms", "day").agg(
        *[F.max_by(c, "seq").alias(c) for c in ("temperature", "arrival_ms")], F.max("seq").alias("seq")
    )
    # Few files for small days, several for large ones.
    even = last.select(*COLUMNS, "day").hint("rebalance", "day")
    even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def readings_current_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per sensor and event time, kept up to date by one load for each UTC day of arrival.

    A reading that is sent again replaces the earlier delivery; an older delivery never
    replaces a newer one. Returns the table as written to ``output``.
    """
    output = output or run_folder(spark, "readings_current_table")
    arrived = F.col("arrival_ms")
    delivered = readings(spark, folder)
    days = delivered.select((arrived - F.pmod(arrived, F.lit(DAY))).alias("day")).distinct().orderBy("day").collect()
    for day in [r.day for r in days]:
        own = arrived.isNull() if day is None else (arrived >= day) & (arrived < day + DAY)
        apply_load(spark, delivered.where(own), output)
    found = spark.read.schema(SCHEMA).parquet(output) if exists(spark, output) else spark.createDataFrame([], SCHEMA)
    return found.select(*COLUMNS)
