"""Run streaming queries over everything available, and mark the end of a stream.

Queries run with ``trigger(availableNow=True)``: all input present at start is
processed in as many micro-batches as the source limits allow, and the query
stops. Progress and state live in the checkpoint folder, so running the same
query again with the same folders resumes where it stopped and processes only
new input: nothing is lost or repeated.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ripple.session import size_of, write_line

#: Each task of a query with state gets about so many bytes of the files that are read.
TASK_BYTES = 8 << 20
PARTITIONS = "spark.sql.shuffle.partitions"

#: Time of the row that ends a stream: the last day of the year 9999.
END_MS = 253_402_214_400_000


@contextmanager
def tasks_for(spark: SparkSession, path: str) -> Iterator[None]:
    """Start queries over the files at ``path`` with more tasks the larger they are.

    Python holds the states of all keys of a task until it ends. A query keeps the number
    of tasks that it began with.
    """
    usual = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, max(int(usual), size_of(spark, path) // TASK_BYTES))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, usual)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Run ``writer`` over all available input with ``checkpoint`` and wait."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_with_clock(writer: DataStreamWriter, checkpoint: str, path: str, wait_ms: int) -> None:
    """Run ``writer`` over all available input and for ``wait_ms`` more, so that the clock closes what is open."""
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="200 milliseconds").start(path)
    quiet = None
    try:
        while query.isActive:
            last = query.lastProgress
            if last is not None and last.numInputRows == 0:
                begun = datetime.fromisoformat(last.timestamp)
                quiet = quiet or begun
                if begun - quiet > timedelta(milliseconds=wait_ms):
                    break
            time.sleep(0.1)
        error = query.exception()
    finally:
        query.stop()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def dropped_rows(query: StreamingQuery) -> int:
    """Rows that came after the watermark had passed them, as Spark counts them."""
    return sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)


def with_end(stream: DataFrame, marks: str, time_ms: str, delay_ms: int) -> DataFrame:
    """Give ``stream`` a watermark ``delay_ms`` behind column ``time_ms``, as column ``event_time``.

    Once ``mark_end`` has been called for the folder ``marks``, a last row that is not part
    of the result moves the watermark past all others, so that everything open is closed.
    """
    spark = stream.sparkSession
    # A file source needs a folder to watch.
    write_line(spark, f"{marks}/begin", "")
    ends = spark.readStream.text(marks).where("value != ''").select(F.col("value").cast("long").alias(time_ms))
    every = stream.unionByName(ends, allowMissingColumns=True)
    timed = every.withColumn("event_time", F.timestamp_millis(time_ms)).withWatermark("event_time", f"{delay_ms} milliseconds")
    return timed.where(F.col("event_time") < F.timestamp_millis(F.lit(END_MS)))


def mark_end(spark: SparkSession, marks: str) -> None:
    """Say that a stream ends with the input that its next micro-batch reads."""
    write_line(spark, f"{marks}/end", str(END_MS))
