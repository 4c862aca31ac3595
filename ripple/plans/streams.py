"""Streaming jobs over readings, lines, colours and the record streams.

Each job reads its table as a stream of files with a fixed schema, runs until all
available input is processed and returns its output table. ``workdir`` holds
checkpoints, state and outputs: a job that is run again with the same ``workdir``
goes on where it stopped and reads only new files.

Progress and waiting rows are Spark's own state. Jobs in which rows count once or in order
hold each row for ``wait_ms`` of arrival time, so that earlier ones can still come
before it. Rows that come later than that are left out and counted
(``runner.dropped_rows``); ``missed_deliveries`` finds them.

``end`` says that the input ends with this run: all rows that wait and all windows
that are open are emitted. Pass False for a stream that goes on, and rows and windows
are emitted when the stream has moved past them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ripple.functions.format import AGE_TEMPLATE, WEIGHT_TEMPLATE, sentence
from ripple.operators import combine, transforms, words
from ripple.operators import user_functions as uf
from ripple.operators.quality import branch_counts, fan_out_rows, reading_problem
from ripple.operators.rolling import Running, running_aggregates
from ripple.operators.windows import temperature_stats, window_bounds, window_column
from ripple.plans.records import COLOUR_COPIES
from ripple.plans.sensors import (
    FAN_OUT,
    HOUR,
    MINUTE,
    READING_COLUMNS,
    SECOND,
    SESSION_GAP,
    STAT_COLUMNS,
    UNION_SENSORS,
)
from ripple.plans.user import (
    MeanAccumulator,
    MinMaxAccumulator,
    TaskResource,
    is_sensor_1,
    keep_minimum,
    window_average,
)
from ripple.session import exists, run_folder
from ripple.sources import read_table, stream_table
from ripple.sources.reading_files import ReadingFiles
from ripple.sources.tables import SCHEMAS, read_feed
from ripple.streaming import held
from ripple.streaming.runner import mark_end, run_available, run_with_clock, tasks_for, with_end

LATENESS_MS = 60_000
#: How long rows wait for earlier ones, in arrival time.
WAIT_MS = 10 * MINUTE
WINDOW = 5 * SECOND
TOP_K = 10
KEYS = {"sensor_readings": "seq", "text_lines": "line_id"}


def _workdir(spark: SparkSession, job: str, workdir: str | None) -> str:
    return (workdir or run_folder(spark, job)).rstrip("/")


def _run(spark: SparkSession, writer: DataStreamWriter, work: str, schema: StructType) -> DataFrame:
    run_available(writer, f"{work}/checkpoint", f"{work}/output")
    return spark.read.schema(schema).parquet(f"{work}/output")


def _write_files(df: DataFrame, work: str, partition_by: str | None = None, mode: str = "append") -> DataFrame:
    writer = df.writeStream.format("parquet").outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _run(df.sparkSession, writer, work, df.schema)


# Stateless streams ------------------------------------------------------------------


def stream_colour_replicate(spark: SparkSession, folder: str, workdir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Colour words as a stream: exact 'white' once, exact 'black' twice, others never."""
    work = _workdir(spark, "stream_colour_replicate", workdir)
    src = stream_table(spark, folder, "colors", max_files_per_trigger)
    out = _write_files(transforms.replicate(src, "color", COLOUR_COPIES).select("seq", "color"), work)
    return out.select("seq", "color")


class ColourCopies:
    """Example table function: 'white' once, 'black' twice, anything else never."""

    def eval(self, color: str | None) -> Iterator[tuple[str]]:
        for _ in range(COLOUR_COPIES.get(color, 0)):
            yield (color,)


def stream_udtf_colour_copies(spark: SparkSession, folder: str, workdir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """A user's table function joined to each row of a colour stream."""
    work = _workdir(spark, "stream_udtf_colour_copies", workdir)
    src = stream_table(spark, folder, "colors", max_files_per_trigger)
    copies = uf.rows_from(src, ColourCopies, "copy string", ["color"])
    return _write_files(copies.select("seq", F.col("copy").alias("color")), work)


def stream_co_flatmap_weight_age(spark: SparkSession, folder: str, workdir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Weight and age streams connected by name: two sentences per weight row,
    one per age row, never matched."""
    work = _workdir(spark, "stream_co_flatmap_weight_age", workdir)
    left = stream_table(spark, folder, "name_weights", max_files_per_trigger)
    right = stream_table(spark, folder, "name_ages", max_files_per_trigger)
    joined = combine.co_flat_map(
        left, right, sentence("name", "weight", WEIGHT_TEMPLATE), sentence("name", "age", AGE_TEMPLATE),
        "weight", "age", left_copies=2, right_copies=1,
    )
    return _write_files(joined, work).select("side", "text")


def stream_union_sensors(spark: SparkSession, folder: str, workdir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Three reading streams, each filtered to one sensor, merged into one output."""
    work = _workdir(spark, "stream_union_sensors", workdir)
    sources = [
        transforms.filter_equals(stream_table(spark, folder, "sensor_readings", max_files_per_trigger), "id", s)
        for s in UNION_SENSORS
    ]
    return _write_files(combine.union_all(sources), work).select(*READING_COLUMNS)


def stream_fanout(spark: SparkSession, folder: str, workdir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Each micro-batch delivered to three outputs (all rows, ids, sensor_1
    rows) in one exactly-once write per batch; returns the rows per branch."""
    work = _workdir(spark, "stream_fanout", workdir)
    src = stream_table(spark, folder, "sensor_readings", max_files_per_trigger)
    out = _write_files(fan_out_rows(src, FAN_OUT), work, partition_by="branch")
    return branch_counts(out, FAN_OUT)


def stream_user_functions(spark: SparkSession, folder: str, workdir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """User functions on a stream of readings: a filter, a map and a map with
    set-up before a task's first row and tear-down after its last."""
    work = _workdir(spark, "stream_user_functions", workdir)
    kept = uf.filter_rows(stream_table(spark, folder, "sensor_readings", max_files_per_trigger), is_sensor_1)
    labelled = uf.map_with_lifecycle(
        kept.select("seq", "id"), lambda row, task: {**row, "task": task.label}, "seq long, id string, task string",
        TaskResource, TaskResource.close,
    )
    return _write_files(labelled, work).select("seq", "id", "task")


def readings_feed(spark: SparkSession, source: str, options: Mapping[str, str] | None = None, path: str | None = None,
                  stream: bool = False, workdir: str | None = None) -> DataFrame:
    """All readings of a feed: any source that Spark knows by name, with its own options.

    As a stream the rows go to an output table, and a run with the same ``workdir``
    goes on where the last one stopped. Nothing is dropped or merged.
    """
    rows = read_feed(spark, SCHEMAS["sensor_readings"], source, options, path, stream).select(*READING_COLUMNS)
    return _write_files(rows, _workdir(spark, "readings_feed", workdir)) if stream else rows


def stream_user_source(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Readings from a source that the user has written, read as a stream by several tasks at a time."""
    spark.dataSource.register(ReadingFiles)
    options = {"path": f"{folder}/sensor_readings.parquet"}
    return readings_feed(spark, ReadingFiles.name(), options, stream=True, workdir=workdir)


# Rows once and in order ---------------------------------------------------------------


def _once(spark: SparkSession, folder: str, files: int | None, wait_ms: int) -> DataFrame:
    """Readings as a stream, repeated deliveries dropped as long as they come within ``wait_ms`` of the first."""
    source = stream_table(spark, folder, "sensor_readings", files)
    timed = source.withColumn("arrived", F.timestamp_millis("arrival_ms")).withWatermark("arrived", f"{wait_ms} milliseconds")
    return timed.dropDuplicatesWithinWatermark(["seq"]).drop("arrived")


def stream_readings_ingest(spark: SparkSession, folder: str, workdir: str | None = None,
                           max_files_per_trigger: int | None = None, wait_ms: int = WAIT_MS) -> DataFrame:
    """Reading files ingested into a clean table and a quarantine with a reason
    (``outcome=clean`` and ``outcome=quarantine`` in the output), repeated
    deliveries written once; returns the clean table."""
    work = _workdir(spark, "stream_readings_ingest", workdir)
    checked = _once(spark, folder, max_files_per_trigger, wait_ms).withColumn("reason", reading_problem())
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    out = _write_files(checked.withColumn("outcome", outcome), work, partition_by="outcome")
    return out.where("outcome = 'clean'").select(*READING_COLUMNS)


def stream_latest_min_per_sensor(spark: SparkSession, folder: str, workdir: str | None = None,
                                 max_files_per_trigger: int | None = None, wait_ms: int = WAIT_MS) -> DataFrame:
    """Current row count and minimum temperature per sensor. Each batch emits the
    new values of the sensors it has rows of; returns the latest ones."""
    work = _workdir(spark, "stream_latest_min_per_sensor", workdir)
    schema = "id string, rows long, min_temp double"
    _write_files(_once(spark, folder, max_files_per_trigger, wait_ms), f"{work}/once")
    once = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(f"{work}/once/output")
    now = once.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.min("temperature").alias("min_temp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/updates/batch_id={batch_id}")

    run_available(now.writeStream.outputMode("update").foreachBatch(write), f"{work}/checkpoint")
    updates = _batches(spark, f"{work}/updates", schema)
    latest = updates.groupBy("id").agg(F.max_by(F.struct("rows", "min_temp"), "batch_id").alias("now"))
    return latest.select("id", "now.*")


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written batch by batch, with ``batch_id``; none if there was no batch."""
    schema = f"{schema}, batch_id long"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _write_in_turn(df: DataFrame, folder: str, table: str, work: str, files: int | None, end: bool) -> DataFrame:
    """Write what ``df`` emits from ``table``; if the stream ends, also what is still waiting."""
    with tasks_for(df.sparkSession, f"{folder}/{table}.parquet"):
        if end and files:
            # The end must not be read before the last file.
            _write_files(df, work)
        if end:
            mark_end(df.sparkSession, f"{work}/end")
        return _write_files(df, work)


def _write_judged(df: DataFrame, work: str) -> DataFrame:
    """Write what ``df`` emits from the deliveries that are on time."""
    with tasks_for(df.sparkSession, f"{work}/judged/output"):
        return _write_files(df, work)


def missed_deliveries(spark: SparkSession, folder: str, output: DataFrame, table: str = "sensor_readings") -> DataFrame:
    """Deliveries in ``folder`` that are not in the ``output`` of a stream, because they came too late for their turn.

    ``late_window_corrections`` gives the averages of their windows with them.
    """
    return read_table(spark, folder, table).join(output.select(KEYS[table]), KEYS[table], "left_anti")


# Running values ---------------------------------------------------------------------------


def _running(spark: SparkSession, folder: str, work: str, files: int | None, wait_ms: int, end: bool, table: str, key: str,
             order: Sequence[str], values: str, run: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Running ``values`` per ``key``: ``run`` gets the deliveries whose turn has come, and each key's last values before them.

    Every batch is written to a folder of its own, so a batch that is repeated after a stop replaces what it
    wrote. The last values of its keys are only looked up, and written beside it, when a later batch goes on from them.
    """
    source = _judged(spark, folder, f"{work}/judged", files, wait_ms, end, table)
    once = spark.readStream.schema(source.schema).parquet(f"{work}/judged/output")
    kind = source.schema[key].dataType.simpleString() if key in source.columns else "string"
    columns = [c.split()[0] for c in values.split(", ")]

    def last(rows: DataFrame, by: Column | str) -> DataFrame:
        return rows.groupBy(key).agg(F.max_by(F.struct(*columns), by).alias("last")).select(key, "last.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        session, earlier = batch.sparkSession, None
        if batch_id:
            written = session.read.parquet(f"{work}/output/batch_id={batch_id - 1}")
            last(written, F.struct(*order)).write.mode("overwrite").parquet(f"{work}/last/batch_id={batch_id - 1}")
            before = _batches(session, f"{work}/last", f"{key} {kind}, {values}").where(F.col("batch_id") < batch_id)
            earlier = last(before, "batch_id")
        run(batch, earlier).write.mode("overwrite").parquet(f"{work}/output/batch_id={batch_id}")

    with tasks_for(spark, f"{work}/judged/output"):
        run_available(once.writeStream.foreachBatch(write), f"{work}/checkpoint")
    whole = ", ".join(f"{c} {'int' if c == 'pos' else 'long'}" for c in order)
    return _batches(spark, f"{work}/output", f"{whole}, {key} {kind}, {values}").drop("batch_id")


def _running_readings(spark: SparkSession, folder: str, job: str, workdir: str | None, files: int | None, wait_ms: int, end: bool,
                      measures: Sequence[Running], values: str) -> DataFrame:
    def run(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
        found = running_aggregates(rows, ["id"], ["seq"], measures, earlier=earlier)
        return found.select("seq", "id", *[m.name for m in measures])

    work = _workdir(spark, job, workdir)
    return _running(spark, folder, work, files, wait_ms, end, "sensor_readings", "id", ["seq"], values, run)


def stream_rolling_min(spark: SparkSession, folder: str, workdir: str | None = None, max_files_per_trigger: int | None = None,
                       wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Per reading: the sensor's running minimum temperature, with the time of its first reading."""
    measures = [Running("first_ts", "first", "ts_ms"), Running("low", "min", "temperature")]
    out = _running_readings(spark, folder, "stream_rolling_min", workdir, max_files_per_trigger, wait_ms, end, measures,
                            "first_ts long, low double")
    return out.select("seq", "id", F.col("first_ts").alias("ts_ms"), F.col("low").alias("temperature"))


def stream_sensor_running_stats(spark: SparkSession, folder: str, workdir: str | None = None,
                                max_files_per_trigger: int | None = None, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Per reading: the sensor's running count, sum, minimum and maximum of temperature."""
    t = "temperature"
    measures = [Running("readings", "count", t), Running("running_sum", "sum", t), Running("running_min", "min", t),
                Running("running_max", "max", t)]
    return _running_readings(spark, folder, "stream_sensor_running_stats", workdir, max_files_per_trigger, wait_ms, end, measures,
                             "readings long, running_sum double, running_min double, running_max double")


def stream_running_word_count(spark: SparkSession, folder: str, workdir: str | None = None,
                              max_files_per_trigger: int | None = None, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Per token of a line stream: the word's running count."""
    order = ["line_id", "pos"]

    def run(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
        tokens = words.tokenize(lines, token="word")
        counted = running_aggregates(tokens, ["word"], order, [Running("count", "count")], spread=lines.select("line_id"), earlier=earlier)
        return counted.select(*order, "word", "count")

    work = _workdir(spark, "stream_running_word_count", workdir)
    return _running(spark, folder, work, max_files_per_trigger, wait_ms, end, "text_lines", "word", order, "count long", run)


def stream_udf_rolling_reduce(spark: SparkSession, folder: str, workdir: str | None = None,
                              max_files_per_trigger: int | None = None, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """A user's running fold per sensor, seeded by its first reading (the example
    keeps the minimum and zeroes the time)."""
    def run(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
        state = rows.select("seq", "id", "ts_ms", "temperature")
        earlier = None if earlier is None else earlier.withColumn("seq", F.lit(None).cast("long"))
        return uf.running_fold(state, "id", "seq", keep_minimum, earlier=earlier).drop("seq").withColumnRenamed("_order", "seq")

    work = _workdir(spark, "stream_udf_rolling_reduce", workdir)
    return _running(spark, folder, work, max_files_per_trigger, wait_ms, end, "sensor_readings", "id", ["seq"],
                    "ts_ms long, temperature double", run)


# Event-time windows -------------------------------------------------------------------------


def _judged(spark: SparkSession, folder: str, work: str, files: int | None, wait_ms: int, end: bool, table: str) -> DataFrame:
    """Write each delivery once with ``behind_ms``: how far its time is below the highest before it."""
    source = stream_table(spark, folder, table, files)
    marked = with_end(held.with_marks(source, "arrival_ms", "ts_ms"), f"{work}/end", "arrival_ms", wait_ms)
    schema = source.schema.add("behind_ms", "long")
    flags = [f"{c}{held.KNOWN} boolean" for c in held.doubles(source.schema)]
    columns = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in schema), *flags])
    take = held.judged(KEYS[table], "arrival_ms", "ts_ms")
    judged = held.with_state(marked, ["slice"], take, "at", KEYS[table], columns)
    return _write_in_turn(judged, folder, table, work, files, end)


def _on_time(spark: SparkSession, folder: str, work: str, files: int | None, delay_ms: int, wait_ms: int, end: bool,
             table: str = "sensor_readings", keep: Column | None = None) -> DataFrame:
    """Deliveries that are on time, as a stream whose watermark is ``delay_ms`` behind their event times.

    ``keep`` says which of them are wanted. A filter on the result would also drop the row that
    ends the stream, since Spark moves it before the watermark. The others stay in
    ``<work>/judged/output``, where ``late_rows`` counts them.
    """
    schema = _judged(spark, folder, f"{work}/judged", files, wait_ms, end, table).schema
    judged = spark.readStream.schema(schema).parquet(f"{work}/judged/output").where(F.col("behind_ms") <= delay_ms)
    if keep is not None:
        judged = judged.where(keep)
    # A row exactly delay_ms behind is on time, and Spark drops rows at the watermark.
    timed = with_end(judged, f"{work}/end", "ts_ms", delay_ms + 1)
    if end:
        mark_end(spark, f"{work}/end")
    return timed


def late_rows(spark: SparkSession, workdir: str, delay_ms: int = LATENESS_MS) -> int:
    """Number of deliveries that a window job with this ``workdir`` left out as late."""
    return spark.read.parquet(f"{workdir}/judged/output").where(F.col("behind_ms") > delay_ms).count()


def _windows(spark: SparkSession, folder: str, job: str, workdir: str | None, files: int | None, delay_ms: int, wait_ms: int,
             end: bool, size_ms: int, stats: dict[str, Column], slide_ms: int | None = None) -> DataFrame:
    """Aggregates per sensor and window, each window appended once when the watermark has passed it."""
    work = _workdir(spark, job, workdir)
    rows = _on_time(spark, folder, work, files, delay_ms, wait_ms, end)
    window = F.window("event_time", f"{size_ms} milliseconds", f"{slide_ms or size_ms} milliseconds")
    found = rows.groupBy("id", window.alias("window")).agg(*[c.alias(n) for n, c in stats.items()])
    return _write_files(found.select("id", *window_bounds("window"), *stats), work)


def _stats(*names: str) -> dict[str, Column]:
    return {n: c for n, c in temperature_stats().items() if n in names}


def stream_window_avg_append(spark: SparkSession, folder: str, workdir: str | None = None,
                             max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                             end: bool = True) -> DataFrame:
    """Mean temperature per sensor and 5 s window; late readings dropped and counted."""
    out = _windows(spark, folder, "stream_window_avg_append", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                   WINDOW, _stats("avg_temp"))
    return out.select("id", "avg_temp", "window_start", "window_end")


def stream_window_min_max(spark: SparkSession, folder: str, workdir: str | None = None, max_files_per_trigger: int | None = None,
                          delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Lowest and highest temperature per sensor and 5 s window."""
    out = _windows(spark, folder, "stream_window_min_max", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                   WINDOW, _stats("min_temp", "max_temp"))
    return out.select("id", "min_temp", "max_temp", "window_start", "window_end")


def stream_sensor_hourly_stats(spark: SparkSession, folder: str, workdir: str | None = None,
                               max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                               end: bool = True) -> DataFrame:
    """Rows, readings, mean, lowest and highest temperature per sensor and hour."""
    out = _windows(spark, folder, "stream_sensor_hourly_stats", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                   HOUR, _stats(*STAT_COLUMNS))
    return out.select("id", "window_start", "window_end", *STAT_COLUMNS)


def stream_sliding_min_temperature(spark: SparkSession, folder: str, workdir: str | None = None,
                                   max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS,
                                   wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Minimum temperature per sensor over 10 s windows sliding every 5 s; the time
    is the reading's own in a one-reading window, else 0."""
    own = F.when(F.count(F.lit(1)) == 1, F.min("ts_ms")).otherwise(F.lit(0))
    out = _windows(spark, folder, "stream_sliding_min_temperature", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                   2 * WINDOW, {"ts_ms": own, "temperature": F.min("temperature")}, WINDOW)
    return out.select("id", "ts_ms", "temperature")


def _sessions(spark: SparkSession, folder: str, job: str, workdir: str | None, files: int | None, delay_ms: int, wait_ms: int,
              end: bool) -> DataFrame:
    """Per-sensor sessions with statistics, each appended once no reading on time can extend it."""
    work = _workdir(spark, job, workdir)
    rows = _on_time(spark, folder, work, files, delay_ms, wait_ms, end)
    # Readings exactly one gap apart share a session; Spark's sessions end just before their gap does.
    session = F.session_window("event_time", f"{SESSION_GAP + 1} milliseconds")
    stats = _stats(*STAT_COLUMNS)
    found = rows.groupBy("id", session.alias("session")).agg(*[c.alias(n) for n, c in stats.items()])
    start, until = F.unix_millis("session.start"), F.unix_millis("session.end") - 1
    return _write_files(found.select("id", start.alias("window_start"), until.alias("window_end"), *stats), work)


def stream_session_windows(spark: SparkSession, folder: str, workdir: str | None = None, max_files_per_trigger: int | None = None,
                           delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Per-sensor sessions (5 min gap) with row count and minimum temperature."""
    out = _sessions(spark, folder, "stream_session_windows", workdir, max_files_per_trigger, delay_ms, wait_ms, end)
    return out.select("id", "window_start", "window_end", F.col("rows").alias("count"), "min_temp")


def stream_session_summary(spark: SparkSession, folder: str, workdir: str | None = None, max_files_per_trigger: int | None = None,
                           delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Per-sensor sessions (5 min gap) with rows, readings, mean, lowest and highest temperature."""
    out = _sessions(spark, folder, "stream_session_summary", workdir, max_files_per_trigger, delay_ms, wait_ms, end)
    return out.select("id", "window_start", "window_end", *STAT_COLUMNS)


def _by_event_time(spark: SparkSession, folder: str, job: str, workdir: str | None, files: int | None, delay_ms: int, wait_ms: int,
                   end: bool, state: str, place: Callable[[DataFrame], DataFrame], find: Callable[[DataFrame], DataFrame], found: str,
                   keep: Column | None = None) -> DataFrame:
    """What ``find`` makes of some readings on time, chosen by ``place`` from each sensor's in order of event time.

    Readings wait in evenly filled states until no earlier one can come. ``place`` then gets them, marked
    ``new``, and the last reading of each sensor before them. It adds the columns of ``state``, which that
    last reading has already, and says in ``chosen`` which readings ``find`` gets. Readings are put in order
    once: those chosen and each sensor's last one are written first, and results and last readings are made
    from them. Every batch is written to folders of its own.
    """
    work = _workdir(spark, job, workdir)
    reading = "id string, seq long, ts_ms long, temperature double"
    names = [f.name for f in StructType.fromDDL(reading)]
    slices = F.pmod(F.xxhash64("seq"), F.lit(held.SLICES)).alias("slice")
    rows = _on_time(spark, folder, work, files, delay_ms, wait_ms, end, keep=keep).select(*names, "event_time", slices)

    def pass_on(key: tuple, due: pd.DataFrame, own: Any, watermark: int) -> tuple[pd.DataFrame, Any]:
        return due.drop(columns="slice"), None

    kept = [*names, *[f.name for f in StructType.fromDDL(state)]]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = _batches(session, f"{work}/last", f"{reading}, {state}").where(F.col("batch_id") < batch_id)
        others = F.struct(*[c for c in kept if c != "id"])
        before = earlier.groupBy("id").agg(F.max_by(others, "batch_id").alias("last")).select("id", "last.*", F.lit(False).alias("new"))
        placed = place(batch.withColumn("new", F.lit(True)).unionByName(before, allowMissingColumns=True))
        placed = placed.withColumn("last", F.lead(F.lit(True)).over(_by_time()).isNull())
        marked = placed.where("new and (chosen or last)").select(*kept, "chosen", "last")
        marked.write.mode("overwrite").parquet(f"{work}/marked/batch_id={batch_id}")
        marked = session.read.schema(marked.schema).parquet(f"{work}/marked/batch_id={batch_id}")
        find(marked.where("chosen")).write.mode("overwrite").parquet(f"{work}/output/batch_id={batch_id}")
        marked.where("last").select(*kept).write.mode("overwrite").parquet(f"{work}/last/batch_id={batch_id}")

    with tasks_for(spark, f"{work}/judged/output"):
        due = held.with_state(rows, ["slice"], pass_on, "ts_ms", "seq", f"{reading}, temperature{held.KNOWN} boolean")
        turns = spark.readStream.schema(_write_files(due, f"{work}/turns").schema).parquet(f"{work}/turns/output")
        run_available(turns.writeStream.foreachBatch(write), f"{work}/checkpoint")
    return _batches(spark, f"{work}/output", found).drop("batch_id")


def _by_time() -> WindowSpec:
    """A sensor's readings by event time."""
    return Window.partitionBy("id").orderBy("ts_ms", "seq")


def stream_sensor_gap_alerts(spark: SparkSession, folder: str, workdir: str | None = None,
                             max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                             end: bool = True, gap_ms: int = MINUTE) -> DataFrame:
    """Per sensor, every silence longer than a minute between consecutive readings on
    time, emitted once no earlier reading can still fill it."""
    silence = F.col("ts_ms") - F.col("gap_start")

    def place(rows: DataFrame) -> DataFrame:
        return rows.withColumn("gap_start", F.lag("ts_ms").over(_by_time())).withColumn("chosen", silence > gap_ms)

    def find(rows: DataFrame) -> DataFrame:
        return rows.select("id", "gap_start", F.col("ts_ms").alias("gap_end"), silence.alias("gap_ms"))

    return _by_event_time(spark, folder, "stream_sensor_gap_alerts", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                          "gap_start long", place, find, "id string, gap_start long, gap_end long, gap_ms long")


def stream_overheating_alerts(spark: SparkSession, folder: str, workdir: str | None = None,
                              max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                              end: bool = True, threshold: float = 30.0, hold_ms: int = 5 * SECOND,
                              max_gap_ms: int = 5 * SECOND) -> DataFrame:
    """An alert when a sensor has stayed above ``threshold`` degrees for ``hold_ms``, once per hot spell.

    Readings more than ``max_gap_ms`` apart are not one spell. An alert is emitted as soon as
    no reading on time can come before it, while the spell may still go on.
    """
    hot, by_time = F.col("temperature") > threshold, _by_time()

    def place(rows: DataFrame) -> DataFrame:
        """Add the first reading of the hot spell that a reading is in, and choose the first one of each spell that is due."""
        near = F.col("ts_ms") - F.lag("ts_ms").over(by_time) <= max_gap_ms
        goes_on = F.coalesce(F.lag(hot).over(by_time) & near, F.lit(False))
        begins = rows.withColumn("spell", F.coalesce("spell", F.when(hot & ~goes_on, F.struct("ts_ms", "seq"))))
        upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = begins.withColumn("spell", F.when(hot, F.last("spell", ignorenulls=True).over(upto)))
        due = F.when(F.col("ts_ms") - F.col("spell.ts_ms") >= hold_ms, F.col("spell"))
        # If the reading before was due in the same spell, its alert is out.
        return placed.withColumn("chosen", due.isNotNull() & ~due.eqNullSafe(F.lag(due).over(by_time)))

    def find(rows: DataFrame) -> DataFrame:
        return rows.select("id", F.col("spell.ts_ms").alias("spell_start"), F.col("ts_ms").alias("alert_ts_ms"), "temperature")

    return _by_event_time(spark, folder, "stream_overheating_alerts", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                          "spell struct<ts_ms: bigint, seq: bigint>", place, find,
                          "id string, spell_start long, alert_ts_ms long, temperature double", keep=reading_problem().isNull())


# User functions over windows -----------------------------------------------------------------

#: Windows are dealt to so many groups, each of which has its open rows as one state.
SLICES = 512


WindowFunction = Callable[[Any, int, int, pa.Table], Iterable[dict]]
READING = pa.schema([("seq", pa.int64()), ("ts_ms", pa.int64()), ("temperature", pa.float64())])


def _each_window(fn: WindowFunction, schema: str) -> tuple[held.Take, str]:
    """Call ``fn`` with the key, bounds and rows of every sensor's window among the rows of a group."""
    values = held.doubles(StructType.fromDDL(schema))

    def take(key: tuple, rows: pd.DataFrame, own: Any, now: int) -> tuple[pd.DataFrame, Any]:
        found = []
        for (sensor, end), window in rows.groupby(["id", "window_end"], dropna=False):
            table = held.arrow_table(window, READING)
            found += fn(None if pd.isna(sensor) else sensor, int(end) - WINDOW, int(end), table)
        out = pd.DataFrame(found)
        for c in values:
            out[c + held.KNOWN] = [row[c] is not None for row in found]
        return out, None

    return take, schema + "".join(f", {c}{held.KNOWN} boolean" for c in values)


def _user_windows(spark: SparkSession, folder: str, job: str, workdir: str | None, files: int | None, delay_ms: int, wait_ms: int,
                  end: bool, fn: WindowFunction, schema: str) -> DataFrame:
    """Call ``fn`` once for every sensor's window, when the watermark has passed it."""
    work = _workdir(spark, job, workdir)
    rows = _on_time(spark, folder, work, files, delay_ms, wait_ms, end)
    until = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(WINDOW)) + WINDOW
    slices = F.pmod(F.xxhash64("id", until), F.lit(SLICES)).alias("slice")
    placed = rows.select(*READING.names, "id", "event_time", until.alias("window_end"), slices)
    take, columns = _each_window(fn, schema)
    return _write_judged(held.with_state(placed, ["slice"], take, "window_end", "window_end", columns), work)


def _accumulated(accumulator: uf.Accumulator) -> Callable[[Any, int, int, pa.Table], Iterable[dict]]:
    def run(key: Any, start: int, end: int, rows: pa.Table) -> list[dict]:
        state = accumulator.add(accumulator.create(), rows)
        return [{"id": key, **accumulator.result(state), "window_start": start, "window_end": end}]

    return run


def stream_udaf_window_avg(spark: SparkSession, folder: str, workdir: str | None = None, max_files_per_trigger: int | None = None,
                           delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """Mean temperature per sensor and 5 s window from a user (count, sum) accumulator."""
    return _user_windows(spark, folder, "stream_udaf_window_avg", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                         _accumulated(MeanAccumulator()), "id string, avg_temp double, window_start long, window_end long")


def stream_udaf_window_min_max(spark: SparkSession, folder: str, workdir: str | None = None,
                               max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                               end: bool = True) -> DataFrame:
    """Lowest and true highest temperature per sensor and 5 s window from a user accumulator."""
    return _user_windows(spark, folder, "stream_udaf_window_min_max", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                         _accumulated(MinMaxAccumulator()),
                         "id string, min_temp double, max_temp double, window_start long, window_end long")


def stream_process_window(spark: SparkSession, folder: str, workdir: str | None = None, max_files_per_trigger: int | None = None,
                          delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS, end: bool = True) -> DataFrame:
    """A user function over all readings of each 5 s window (the example: their mean)."""
    return _user_windows(spark, folder, "stream_process_window", workdir, max_files_per_trigger, delay_ms, wait_ms, end,
                         window_average, "id string, avg_temp double, window_start long, window_end long")


def stream_late_readings_by_sensor(spark: SparkSession, folder: str, workdir: str | None = None,
                                   max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                                   end: bool = True) -> DataFrame:
    """Per sensor: the readings that came too late for their windows, and how far
    behind the furthest was. Only sensors with such a reading appear."""
    work = _workdir(spark, "stream_late_readings_by_sensor", workdir)
    late = _judged(spark, folder, work, max_files_per_trigger, wait_ms, end, "sensor_readings").where(F.col("behind_ms") > delay_ms)
    return late.groupBy("id").agg(F.count(F.lit(1)).alias("late_rows"), F.max("behind_ms").alias("max_behind_ms"))


def _window_words(spark: SparkSession, folder: str, work: str, files: int | None, delay_ms: int, wait_ms: int, end: bool,
                  drop_empty: bool = False) -> DataFrame:
    lines = _on_time(spark, folder, work, files, delay_ms, wait_ms, end, "text_lines")
    tokens = words.tokenize(lines, keep=["event_time"], token="word", drop_empty=drop_empty)
    counts = tokens.groupBy(F.window("event_time", f"{WINDOW} milliseconds").alias("window"), "word")
    return counts.agg(F.count(F.lit(1)).alias("count")).select(*window_bounds("window"), "word", "count")


def stream_windowed_word_count(spark: SparkSession, folder: str, workdir: str | None = None,
                               max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                               end: bool = True) -> DataFrame:
    """Word counts per 5 s window of send time over a line stream; late lines dropped and counted."""
    work = _workdir(spark, "stream_windowed_word_count", workdir)
    return _write_files(_window_words(spark, folder, work, max_files_per_trigger, delay_ms, wait_ms, end), work).select("word", "count")


def stream_top_words_per_window(spark: SparkSession, folder: str, workdir: str | None = None,
                                max_files_per_trigger: int | None = None, delay_ms: int = LATENESS_MS, wait_ms: int = WAIT_MS,
                                end: bool = True, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent non-empty words per 5 s window of send time over a line
    stream, ranked with ties broken by word. All words of a window come in the batch that closes it."""
    work = _workdir(spark, "stream_top_words_per_window", workdir)

    def write(batch: DataFrame, batch_id: int) -> None:
        top = words.top_words(batch, ["window_start", "window_end"], k)
        top.write.mode("overwrite").parquet(f"{work}/output/batch_id={batch_id}")

    counts = _window_words(spark, folder, work, max_files_per_trigger, delay_ms, wait_ms, end, drop_empty=True)
    run_available(counts.writeStream.foreachBatch(write), f"{work}/checkpoint")
    out = _batches(spark, f"{work}/output", "window_start long, window_end long, word string, count long, rank int")
    return out.select("window_start", "window_end", "rank", "word", "count")


# Windows of the clock -------------------------------------------------------------------------

#: Files of about so many bytes are processed together. A function gets all rows of a window at once.
CLOCK_BYTES = 128 << 20


def _clock_windows(spark: SparkSession, folder: str, job: str, workdir: str | None, files: int | None, wait_ms: int,
                   fn: WindowFunction, schema: str) -> DataFrame:
    """Call ``fn`` once for every sensor's window of processing time, when the clock has passed it."""
    work = _workdir(spark, job, workdir)
    _write_files(_once(spark, folder, files, wait_ms), f"{work}/once")
    rows = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxBytesPerTrigger", CLOCK_BYTES).parquet(f"{work}/once/output")
    take, columns = _each_window(fn, schema)
    found = held.with_clock(rows.select("id", *READING.names), ["id"], take, WINDOW, columns)
    with tasks_for(spark, f"{work}/once/output"):
        run_with_clock(found.writeStream.format("parquet"), f"{work}/checkpoint", f"{work}/output", WINDOW)
    return spark.read.schema(found.schema).parquet(f"{work}/output")


def stream_processing_time_avg(spark: SparkSession, folder: str, workdir: str | None = None,
                               max_files_per_trigger: int | None = None, wait_ms: int = WAIT_MS) -> DataFrame:
    """Mean temperature per sensor over 5 s windows of the time at which readings are processed."""
    return _clock_windows(spark, folder, "stream_processing_time_avg", workdir, max_files_per_trigger, wait_ms, window_average,
                          "id string, avg_temp double, window_start long, window_end long")


def count_and_range(key: Any, start: int, end: int, rows: pa.Table) -> list[dict]:
    """Example whole-window function: number of readings, lowest and highest temperature."""
    accumulator = MinMaxAccumulator()
    found = accumulator.result(accumulator.add(accumulator.create(), rows))
    return [{"id": key, "rows": len(rows), **found, "window_start": start, "window_end": end}]


def stream_processing_time_functions(spark: SparkSession, folder: str, workdir: str | None = None,
                                     max_files_per_trigger: int | None = None, wait_ms: int = WAIT_MS) -> DataFrame:
    """A user function over the readings of each sensor's 5 s window of processing time (the
    example: their number and range); returns the totals of all windows per sensor."""
    out = _clock_windows(spark, folder, "stream_processing_time_functions", workdir, max_files_per_trigger, wait_ms, count_and_range,
                         "id string, rows long, min_temp double, max_temp double, window_start long, window_end long")
    return out.groupBy("id").agg(F.sum("rows").alias("rows"), F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"))


def text_word_counts(spark: SparkSession, path: str, workdir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts of newline-delimited text files that arrive at ``path``.

    Counts are emitted per word and 5 s window of processing time, in
    ``counts/batch_id=<n>``; returns the totals per word.
    """
    work = _workdir(spark, "text_word_counts", workdir)
    reader = spark.readStream.format("text").schema("line string").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        now = window_column(F.unix_millis(F.current_timestamp()), WINDOW).alias("window")
        counts = words.tokenize(batch, keep=[], token="word").groupBy(now, "word").agg(F.count(F.lit(1)).alias("count"))
        counts.select(*window_bounds("window"), "word", "count").write.mode("overwrite").parquet(
            f"{work}/counts/batch_id={batch_id}"
        )

    run_available(reader.load(path).writeStream.foreachBatch(write), f"{work}/checkpoint")
    schema = "window_start long, window_end long, word string, count long"
    counts = f"{work}/counts"
    found = spark.read.schema(schema).parquet(counts) if exists(spark, counts) else spark.createDataFrame([], schema)
    return found.groupBy("word").agg(F.sum("count").alias("count"))


