"""Jobs over sensor readings: window statistics, running aggregates,
sessions, filters, unions, lateness and ingestion.

Unless stated otherwise, repeated deliveries (rows sharing ``seq``) count
once, ids compare exactly (case and spaces kept) and null ids form one group.
Times are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.operators import rolling, transforms, windows
from ripple.operators.combine import union_all
from ripple.operators.quality import branch_counts, fan_out, reading_problem, write_split
from ripple.operators.rolling import Running
from ripple.session import run_folder
from ripple.sources import distinct_deliveries, read_table

READING_COLUMNS = ["seq", "id", "ts_ms", "temperature", "arrival_ms"]
SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
SESSION_GAP = 5 * MINUTE
UNION_SENSORS = ("sensor_1", "sensor_2", "sensor_3")
STAT_COLUMNS = ["rows", "readings", "avg_temp", "min_temp", "max_temp"]

#: Outputs of the fan-out: which readings each gets, and which of their columns.
FAN_OUT = {
    "all": ("true", READING_COLUMNS),
    "ids": ("true", ["id"]),
    "sensor_1": ("id = 'sensor_1'", READING_COLUMNS),
}


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered readings, repeated deliveries included."""
    return read_table(spark, folder, "sensor_readings")


def distinct_readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Readings with repeated deliveries dropped, limited to ``columns`` (all if none)."""
    df = readings(spark, folder)
    if columns:
        df = df.select("seq", *[c for c in columns if c != "seq"])
    return distinct_deliveries(df)


# Window statistics -------------------------------------------------------


def sensor_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC hour of event time: rows, readings, mean, min and max."""
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature")
    return windows.window_stats(df, HOUR).select("id", "window_start", "window_end", *STAT_COLUMNS)


def sensor_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day of event time: rows, readings, mean, min and max."""
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature")
    return windows.window_stats(df, DAY).select("id", "window_start", "window_end", *STAT_COLUMNS)


def sensor_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, every hour from its first to its last valid reading, with their number and mean.

    An hour without readings takes the mean of the hour before it. Each hour with
    readings spreads over the empty ones that follow, so nothing is joined.
    """
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature").where(reading_problem().isNull() & F.col("ts_ms").isNotNull())
    hours = df.groupBy("id", (F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR))).alias("_hour")).agg(
        F.count(F.lit(1)).alias("_rows"), F.avg("temperature").alias("avg_temp")
    )
    until = F.lead("_hour").over(Window.partitionBy("id").orderBy("_hour")) - HOUR
    last = hours.withColumn("_last", F.coalesce(until, F.col("_hour")))
    spread = last.withColumn("window_start", F.explode(F.sequence("_hour", "_last", F.lit(HOUR).cast("long"))))
    own = F.when(F.col("window_start") == F.col("_hour"), F.col("_rows")).otherwise(0)
    return spread.select("id", "window_start", own.alias("readings"), "avg_temp")


def sliding_avg_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor over 10 s windows sliding every 5 s."""
    return windows.delivered_sliding_avg(readings(spark, folder), 10 * SECOND, 5 * SECOND)


def sliding_min_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-reduced minimum per sensor and 10 s window sliding every 5 s;
    the time is the reading's own in a one-reading window, else 0. No bounds."""
    out = windows.window_reduce_min(readings(spark, folder), 10 * SECOND, 5 * SECOND)
    return out.select("id", "ts_ms", "temperature")


def tumbling_avg_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor and 5 s window, as (id, average) without bounds."""
    return tumbling_avg_bounds(spark, folder).select("id", "avg_temp")


def tumbling_avg_process(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per sensor and 5 s window as the sum of its readings over their count."""
    out = windows.delivered_window_stats(readings(spark, folder), 5 * SECOND, ["sum_temp", "readings"])
    mean = F.try_divide("sum_temp", "readings").alias("avg_temp")
    return out.select("id", mean, "window_start", "window_end")


def tumbling_avg_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per sensor and 5 s window from a running count and sum, with bounds."""
    out = windows.delivered_window_stats(readings(spark, folder), 5 * SECOND, ["avg_temp"])
    return out.select("id", "avg_temp", "window_start", "window_end")


def tumbling_min_max_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest temperature per sensor and 5 s window, with bounds.

    Repeated deliveries cannot change them, so they stay in.
    """
    out = windows.window_stats(readings(spark, folder), 5 * SECOND, stats=["min_temp", "max_temp"])
    return out.select("id", "min_temp", "max_temp", "window_start", "window_end")


def tumbling_min_max_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and true highest temperature per sensor and 5 s window, with bounds.

    Spark's mergeable min/max buffers are the accumulator; unlike a buffer
    seeded with a sentinel, a one-row window reports its own value.
    """
    return tumbling_min_max_reduce(spark, folder)


def processing_time_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor and 5 s window of arrival time, with bounds."""
    df = readings(spark, folder)
    out = windows.delivered_window_stats(df, 5 * SECOND, ["avg_temp"], time_ms="arrival_ms")
    return out.select("id", "avg_temp", "window_start", "window_end")


def union_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Union three single-sensor sources, then mean per sensor and 5 s window."""
    out = windows.delivered_window_stats(union_three_sensors(spark, folder), 5 * SECOND, ["avg_temp"])
    return out.select("id", "avg_temp", "window_start", "window_end")


# Sessions ------------------------------------------------------------------


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor event-time sessions (gaps over 5 min split them) with statistics."""
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature")
    out = windows.session_stats(df, SESSION_GAP)
    return out.select("id", "window_start", "window_end", *STAT_COLUMNS)


def session_count_min(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Per-sensor event-time sessions with their row count and minimum temperature."""
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature")
    out = windows.session_stats(df, gap_ms)
    return out.select("id", "window_start", "window_end", F.col("rows").alias("count"), "min_temp")


def sensor_gap_report(spark: SparkSession, folder: str, gap_ms: int = MINUTE) -> DataFrame:
    """Per sensor, every silence longer than a minute of event time between
    consecutive readings, with its start, end and length, so dropped runs show up
    (``sensor_last_seen`` has the sensors that never came back). Readings with
    equal times count as one."""
    df = readings(spark, folder).select("id", "ts_ms")
    return windows.silent_gaps(df, gap_ms)


# Running aggregates ----------------------------------------------------------


def _sensor_rows(spark: SparkSession, folder: str, sensor: str | None) -> DataFrame:
    df = readings(spark, folder).select("seq", "id", "ts_ms", "temperature")
    if sensor is not None:
        df = transforms.filter_equals(df, "id", sensor)
    return distinct_deliveries(df)


def rolling_min_temperature(spark: SparkSession, folder: str, sensor: str | None = None) -> DataFrame:
    """Per reading, in seq order per sensor: the running minimum temperature,
    with the time of the sensor's first reading (only the value is updated)."""
    df = _sensor_rows(spark, folder, sensor)
    out = rolling.running_aggregates(
        df,
        ["id"],
        ["seq"],
        [Running("_min", "min", "temperature"), Running("_first_ts", "first", "ts_ms")],
    )
    return out.select("seq", "id", F.col("_first_ts").alias("ts_ms"), F.col("_min").alias("temperature"))


def rolling_reduce_min(spark: SparkSession, folder: str, sensor: str | None = None) -> DataFrame:
    """Per reading, in seq order per sensor: the fold ``(a, b) -> (a.id, 0,
    min(a.t, b.t))`` seeded by the first reading, so only that first output
    keeps its own time."""
    df = _sensor_rows(spark, folder, sensor)
    out = rolling.running_aggregates(
        df, ["id"], ["seq"], [Running("_min", "min", "temperature"), Running("_first", "is_first")]
    )
    return out.select(
        "seq",
        "id",
        F.when(F.col("_first"), F.col("ts_ms")).otherwise(F.lit(0).cast("long")).alias("ts_ms"),
        F.col("_min").alias("temperature"),
    )


def rolling_sum_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, in seq order per sensor: the running sum of temperatures."""
    df = _sensor_rows(spark, folder, None)
    out = rolling.running_aggregates(df, ["id"], ["seq"], [Running("running_sum", "sum", "temperature")])
    return out.select("seq", "id", "running_sum")


def sensor_running_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, in seq order per sensor: running count, sum, min and max."""
    df = _sensor_rows(spark, folder, None)
    out = rolling.running_aggregates(
        df,
        ["id"],
        ["seq"],
        [
            Running("readings", "count", "temperature"),
            Running("running_sum", "sum", "temperature"),
            Running("running_min", "min", "temperature"),
            Running("running_max", "max", "temperature"),
        ],
    )
    return out.select("seq", "id", "readings", "running_sum", "running_min", "running_max")


# Projections, filters, flat-maps, unions ---------------------------------------


def sensor_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """The id of every reading, duplicates kept."""
    return transforms.project(readings(spark, folder), "id")


def sensor_filter_exact(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """Readings of one sensor, matched exactly; repeated rows kept."""
    return transforms.filter_equals(readings(spark, folder), "id", sensor)


def flatmap_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-map emitting one id per reading (equal to projecting the id)."""
    return transforms.flatmap_one(readings(spark, folder), "id")


def flatmap_keep_sensor_3(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-map emitting a reading only when its id is exactly ``sensor_3``."""
    return transforms.flatmap_where(readings(spark, folder), F.col("id") == F.lit("sensor_3"))


def union_three_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Three independently read sources, each filtered to one sensor, merged."""
    sources = [transforms.filter_equals(readings(spark, folder), "id", s) for s in UNION_SENSORS]
    return union_all(sources)


# Lateness, ingestion and fan-out ------------------------------------------------


def late_readings_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: rows, rows received more than a minute after their event
    time, and the largest delay."""
    df = distinct_readings(spark, folder, "id", "ts_ms", "arrival_ms")
    delay = F.col("arrival_ms") - F.col("ts_ms")
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > F.lit(MINUTE), F.lit(1))).alias("late_rows"),
        F.max(delay).alias("max_delay_ms"),
    )


def readings_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load readings with a fixed schema, drop repeated deliveries, split valid
    rows from invalid ones (kept with a reason) and write both; returns the
    clean table as written.

    Output: ``<output>/outcome=clean`` and ``<output>/outcome=quarantine``,
    written in one pass.
    """
    output = output or run_folder(spark, "readings_ingest")
    df = distinct_deliveries(readings(spark, folder))
    problem = reading_problem()
    write_split(
        df.withColumn("reason", problem),
        output,
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")),
    )
    clean = spark.read.parquet(output).filter(F.col("outcome") == F.lit("clean"))
    return clean.select(*READING_COLUMNS)


def readings_fanout(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read the readings once and write three outputs (all readings, ids only,
    ``sensor_1`` readings) in one pass; returns the rows each branch holds."""
    output = output or run_folder(spark, "readings_fanout")
    fan_out(readings(spark, folder), output, FAN_OUT)
    return branch_counts(spark.read.parquet(output), FAN_OUT)


# Approximate statistics ----------------------------------------------------------


def approx_temperature_quantiles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per sensor and hour.

    Spark's mergeable quantile sketch with accuracy 10,000 keeps the rank
    error below n/10,000 per group; NaN and null readings are left out.
    """
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature")
    t = F.col("temperature")
    values = df.filter(t.isNotNull() & ~F.isnan(t))
    out = windows.windowed_aggregate(
        values,
        ["id"],
        "ts_ms",
        HOUR,
        {
            "n": F.count(F.lit(1)),
            "_q": F.percentile_approx(t, [0.5, 0.9, 0.99], 10_000),
        },
    )
    return out.select(
        "id",
        "window_start",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_sensors_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct reporting sensors per minute of event time
    (HyperLogLog++, 1% standard error; repeated rows do not change it)."""
    df = readings(spark, folder).select("id", "ts_ms").filter(F.col("id").isNotNull())
    out = windows.windowed_aggregate(
        df, [], "ts_ms", MINUTE, {"distinct_est": F.approx_count_distinct("id", 0.01).cast("double")}
    )
    return out.select("window_start", "distinct_est")
