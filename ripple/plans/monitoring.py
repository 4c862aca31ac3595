"""Jobs that watch over sensors and their ingestion: audits, silence, jumps, corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.operators import rolling, windows
from ripple.operators.quality import reading_problem
from ripple.operators.rolling import Running
from ripple.plans.sensors import DAY, HOUR, MINUTE, SECOND, distinct_readings, readings, readings_ingest
from ripple.session import run_folder

LATENESS_MS = 60 * SECOND
#: Readings per minute of a sensor that reports ten times a second.
EXPECTED_READINGS = 600
#: Lengths of silences are counted between these limits, in milliseconds.
SILENCES = (0, 1 * SECOND, 10 * SECOND, MINUTE, 5 * MINUTE, 15 * MINUTE, HOUR, 6 * HOUR, DAY)


def start_of(time_ms: str, size_ms: int) -> Column:
    return F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(size_ms))


def ingest_quality_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per UTC day of arrival: rows delivered and repeated, and what the ingestion
    made of them: clean rows, and quarantined ones by reason.

    A reading may count under two reasons, but once in ``quarantined``.
    """
    output = output or run_folder(spark, "ingest_quality_report")
    readings_ingest(spark, folder, output)
    t = F.col("temperature")
    bad = F.col("outcome") == "quarantine"
    reasons = {
        "null_id": F.col("id").isNull(),
        "null_temperature": t.isNull(),
        "nan_temperature": F.isnan(t),
        "infinite_temperature": F.abs(t) == float("inf"),
    }
    day = start_of("arrival_ms", DAY).alias("day_start")
    written = spark.read.parquet(output).groupBy(day).agg(
        F.count_if(~bad).alias("clean"),
        F.count_if(bad).alias("quarantined"),
        *[F.count_if(bad & reason).alias(name) for name, reason in reasons.items()],
    )
    delivered = readings(spark, folder).groupBy(day).agg(F.count(F.lit(1)).alias("delivered"))
    repeated = F.col("delivered") - F.col("clean") - F.col("quarantined")
    return delivered.join(written, "day_start").select(
        "day_start", "delivered", repeated.alias("repeated"), "clean", "quarantined", *reasons
    )


def sensor_reporting_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute: different event times, and their share of the expected ten a second."""
    times = readings(spark, folder).select("id", "ts_ms").distinct()
    per_minute = windows.windowed_aggregate(times, ["id"], "ts_ms", MINUTE, {"readings": F.count(F.lit(1))})
    return per_minute.withColumn("share", F.col("readings") / EXPECTED_READINGS)


def late_window_corrections(spark: SparkSession, folder: str, delay_ms: int = LATENESS_MS) -> DataFrame:
    """Every sensor's 5 s windows that missed late readings, with the average that
    a stream published without them and the one over all readings."""
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature").withColumn("_all", F.lit(0))
    top = rolling.running_aggregates(df, ["_all"], ["seq"], [Running("_top", "max", "ts_ms")])
    late = F.col("_top") - F.col("ts_ms") > delay_ms
    found = windows.windowed_aggregate(
        top.withColumn("_late", late), ["id"], "ts_ms", 5 * SECOND,
        {
            "on_time_rows": F.count_if(~F.col("_late")),
            "late_rows": F.count_if("_late"),
            "published_avg": F.avg(F.when(~F.col("_late"), F.col("temperature"))),
            "corrected_avg": F.avg("temperature"),
        },
    )
    return found.where("late_rows > 0")


def sensor_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The newest reading of every sensor by event time (of equal ones the last
    delivered), and how long the sensor has been silent when the data ends."""
    df = readings(spark, folder)
    newest = df.agg(F.max("ts_ms")).scalar()
    last = df.groupBy("id").agg(
        F.max("ts_ms").alias("last_ts_ms"), F.max_by("temperature", F.struct("ts_ms", "seq")).alias("temperature")
    )
    return last.withColumn("silent_ms", newest - F.col("last_ts_ms"))


def temperature_jump_alerts(
    spark: SparkSession, folder: str, threshold: float = 10.0, max_gap_ms: int = 5 * SECOND
) -> DataFrame:
    """Readings that differ by more than ``threshold`` from the same sensor's
    reading just before, if that is at most ``max_gap_ms`` older.

    Sensors are cut into hours. An hour also gets the readings before it that are
    near enough, so no task sorts all readings of a sensor.
    """
    t = F.col("temperature")
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature")
    df = df.where(t.isNotNull() & ~F.isnan(t) & (F.abs(t) != float("inf")))
    hour, later = start_of("ts_ms", HOUR), F.col("ts_ms") + max_gap_ms
    following = later - F.pmod(later, F.lit(HOUR))
    placed = df.withColumn("_own", hour).withColumn("_hour", F.explode(F.sequence(hour, following, F.lit(HOUR).cast("long"))))
    order = Window.partitionBy("id", "_hour").orderBy("ts_ms", "seq")
    before = placed.withColumn("previous_ts_ms", F.lag("ts_ms").over(order)).withColumn(
        "previous_temperature", F.lag("temperature").over(order)
    )
    near = F.col("ts_ms") - F.col("previous_ts_ms") <= max_gap_ms
    jump = F.abs(t - F.col("previous_temperature")) > threshold
    return before.where((F.col("_own") == F.col("_hour")) & near & jump).select(
        "seq", "id", "ts_ms", "temperature", "previous_ts_ms", "previous_temperature"
    )


def fleet_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, from the first to the last with readings: the sensors that reported, and how many
    of them are new or came back, and how many fell silent since the day before."""
    known = readings(spark, folder).where("id IS NOT NULL AND ts_ms IS NOT NULL")
    seen = known.select("id", start_of("ts_ms", DAY).alias("day_start")).distinct()
    along = Window.partitionBy("id").orderBy("day_start")
    before, after = F.lag("day_start").over(along), F.lead("day_start").over(along)
    day, following = F.col("day_start"), F.col("day_start") + DAY
    flagged = seen.select(
        "day_start", before.isNull().alias("new"), (before < day - DAY).alias("returned"),
        (after.isNull() | (after > following)).alias("lost"),
    )

    def event(at: Column, active: Column, new: Column, returned: Column, lost: Column) -> Column:
        counts = {"active": active, "new": new, "returned": returned, "lost": lost}
        return F.struct(at.alias("day_start"), *[F.coalesce(c, F.lit(False)).alias(n) for n, c in counts.items()])

    yes, no = F.lit(True), F.lit(False)
    # A sensor that falls silent counts on the day after its last one.
    events = F.array(event(day, yes, F.col("new"), F.col("returned"), no), event(following, no, no, no, F.col("lost")))
    names = ["active", "new", "returned", "lost"]
    days = flagged.select(F.inline(events)).groupBy("day_start").agg(*[F.count_if(n).alias(n) for n in names])
    # There is one row per day now, few enough for one task.
    upcoming = F.lead("day_start").over(Window.orderBy("day_start"))
    filled = days.withColumn("_next", upcoming).where("active > 0 OR _next IS NOT NULL")
    every = F.sequence("day_start", F.coalesce(F.col("_next") - DAY, day), F.lit(DAY).cast("long"))
    spread = filled.withColumn("_own", day).withColumn("day_start", F.explode(every))
    return spread.select("day_start", *[F.when(F.col("_own") == day, F.col(n)).otherwise(0).alias(n) for n in names])


def sensor_neighbour_outliers(spark: SparkSession, folder: str, threshold: float = 20.0) -> DataFrame:
    """Per minute, the sensors whose mean temperature is more than ``threshold`` from the median of all sensors.

    The median is found by rank, so a minute of very many sensors spills to disk
    instead of filling memory.
    """
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature").where(reading_problem().isNull())
    means = df.groupBy("id", start_of("ts_ms", MINUTE).alias("window_start")).agg(F.avg("temperature").alias("avg_temp"))
    minute = Window.partitionBy("window_start")
    ranked = means.where("window_start IS NOT NULL").withColumn("_rank", F.row_number().over(minute.orderBy("avg_temp")))
    counted = ranked.withColumn("sensors", F.count(F.lit(1)).over(minute))
    middle = F.abs(2 * F.col("_rank") - F.col("sensors") - 1) <= 1
    found = counted.withColumn("median_temp", F.avg(F.when(middle, F.col("avg_temp"))).over(minute))
    return found.where(F.abs(F.col("avg_temp") - F.col("median_temp")) > threshold).select(
        "id", "window_start", "sensors", "avg_temp", "median_temp"
    )


def session_gap_histogram(spark: SparkSession, folder: str, limits: Sequence[int] = SILENCES) -> DataFrame:
    """Per sensor, how many silences between consecutive event times last from above
    one of ``limits`` up to the next, to choose the gap that separates sessions.

    Sensors are cut into hours. Silences inside an hour are counted there, and those
    between hours from each hour's first and last time, so no task sorts all times of a
    sensor. Repeated times are no silence and need not be dropped.
    """
    ranges = list(zip(limits, [*limits[1:], None]))

    def within(gap: Column, over: int, upto: int | None) -> Column:
        return (gap > over) if upto is None else (gap > over) & (gap <= upto)

    t = F.col("ts_ms")
    df = readings(spark, folder).where(t.isNotNull()).select("id", "ts_ms", start_of("ts_ms", HOUR).alias("_hour"))
    gaps = df.withColumn("_gap", t - F.lag(t).over(Window.partitionBy("id", "_hour").orderBy("ts_ms")))
    hours = gaps.groupBy("id", "_hour").agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"),
        *[F.count_if(within(F.col("_gap"), *r)).alias(f"_{r[0]}") for r in ranges],
    )
    between = hours.withColumn("_gap", F.col("_first") - F.lag("_last").over(Window.partitionBy("id").orderBy("_hour")))
    totals = between.groupBy("id").agg(
        *[(F.sum(f"_{r[0]}") + F.count_if(within(F.col("_gap"), *r))).alias(f"_{r[0]}") for r in ranges]
    )
    rows = [
        F.struct(F.lit(over).cast("long").alias("over_ms"), F.lit(upto).cast("long").alias("up_to_ms"),
                 F.col(f"_{over}").alias("silences"))
        for over, upto in ranges
    ]
    return totals.select("id", F.inline(F.array(*rows))).where("silences > 0")
