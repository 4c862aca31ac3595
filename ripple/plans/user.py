"""Jobs that run user-supplied functions through the hooks in
``ripple.operators.user_functions``, each with the example function that
defines its expected result (sensor ids, the exact ``sensor_1`` test, colour
copies, weight and age sentences, mean and min/max accumulators, a window
average, a min/max finisher and a minimum fold)."""

from __future__ import annotations

import math
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.functions.format import AGE_TEMPLATE, WEIGHT_TEMPLATE
from ripple.operators import user_functions as uf
from ripple.operators.combine import union_all
from ripple.operators.windows import window_stats
from ripple.plans.records import COLOUR_COPIES, ages, colors, weights
from ripple.plans.sensors import SECOND, distinct_readings, readings
from ripple.sources import read_table

WINDOW = 5 * SECOND


# Null- and NaN-aware helpers: NaN orders above every number, None means "no value".


def min_value(a: float | None, b: float | None) -> float | None:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b if b is not None else a
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return a
    return min(a, b)


def max_value(a: float | None, b: float | None) -> float | None:
    if a is None:
        return b
    if b is None:
        return a
    if math.isnan(a) or math.isnan(b):
        return math.nan
    return max(a, b)


def _values(rows: pa.Table, column: str) -> np.ndarray:
    return pc.drop_null(rows.column(column)).to_numpy(zero_copy_only=False).astype("float64")


class MeanAccumulator:
    """(count, sum) of the non-null values; the result is sum / count."""

    def __init__(self, column: str = "temperature", output: str = "avg_temp"):
        self.column, self.output = column, output

    def create(self) -> tuple[int, float]:
        return (0, 0.0)

    def add(self, state: tuple[int, float], rows: pa.Table) -> tuple[int, float]:
        v = _values(rows, self.column)
        return (state[0] + len(v), state[1] + float(np.sum(v)))

    def merge(self, a: tuple[int, float], b: tuple[int, float]) -> tuple[int, float]:
        return (a[0] + b[0], a[1] + b[1])

    def result(self, state: tuple[int, float]) -> dict[str, Any]:
        return {self.output: state[1] / state[0] if state[0] else None}


class MinMaxAccumulator:
    """(min, max) of the non-null values, each updated from its own stored
    value (never the maximum from the minimum), with no sentinel seed."""

    def __init__(self, column: str = "temperature"):
        self.column = column

    def create(self) -> tuple[float | None, float | None]:
        return (None, None)

    def add(self, state, rows: pa.Table):
        v = _values(rows, self.column)
        if not len(v):
            return state
        return self.merge(state, (float(np.fmin.reduce(v)), float(np.max(v))))

    def merge(self, a, b):
        return (min_value(a[0], b[0]), max_value(a[1], b[1]))

    def result(self, state) -> dict[str, Any]:
        return {"min_temp": state[0], "max_temp": state[1]}


def reading_id(row: dict) -> Any:
    """Example row function: the reading's id."""
    return row["id"]


def is_sensor_1(row: dict) -> bool:
    """Example predicate: the id is exactly ``sensor_1``."""
    return row["id"] == "sensor_1"


def colour_copies(row: dict) -> list[dict]:
    """Example flat-map: 'white' once, 'black' twice, anything else never."""
    n = COLOUR_COPIES.get(row["color"], 0) if row["color"] is not None else 0
    return [{"seq": row["seq"], "color": row["color"]}] * n


def _text(value: Any) -> str:
    return "null" if value is None else str(value)


def weight_text(row: dict) -> str:
    """'<name>的体重是<weight>斤' ("<name>'s weight is <weight> jin")."""
    return _text(row["name"]) + WEIGHT_TEMPLATE[0] + _text(row["weight"]) + WEIGHT_TEMPLATE[1]


def age_text(row: dict) -> str:
    """'<name>的年龄是<age>岁' ("<name>'s age is <age> years")."""
    return _text(row["name"]) + AGE_TEMPLATE[0] + _text(row["age"]) + AGE_TEMPLATE[1]


def window_average(key: Any, start: int, end: int, rows: pa.Table) -> list[dict]:
    """Example whole-window function: the mean of the window's readings."""
    v = _values(rows, "temperature")
    return [{"id": key, "avg_temp": float(np.sum(v)) / len(v) if len(v) else None,
             "window_start": start, "window_end": end}]


def attach_bounds(row: dict) -> list[dict]:
    """Example window finisher: the key and bounds attached to (min, max)."""
    value = row["value"]
    return [{"id": row["id"], "min_temp": value["min_temp"], "max_temp": value["max_temp"],
             "window_start": row["window_start"], "window_end": row["window_end"]}]


def keep_minimum(state: dict, row: dict) -> dict:
    """Example fold: keep the key, zero the time, keep the lower temperature."""
    return {**state, "ts_ms": 0, "temperature": min_value(state["temperature"], row["temperature"])}


# Jobs ----------------------------------------------------------------------------


def udf_map_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A user row function applied to every reading (the example returns the id)."""
    return uf.map_rows(readings(spark, folder), reading_id, "id", T.StringType())


def udf_filter_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Readings kept by a user predicate (the example: id exactly ``sensor_1``)."""
    return uf.filter_rows(readings(spark, folder), is_sensor_1)


def udtf_colour_copies(spark: SparkSession, folder: str) -> DataFrame:
    """A user flat-map over colour rows (the example: 'white' once, 'black' twice)."""
    return uf.flat_map_rows(colors(spark, folder), colour_copies, "seq long, color string")


def udf_co_functions(spark: SparkSession, folder: str) -> DataFrame:
    """One user function per side of the weight and age inputs, one shared output."""
    left = uf.map_rows(weights(spark, folder), weight_text, "text", T.StringType())
    right = uf.map_rows(ages(spark, folder), age_text, "text", T.StringType())
    return union_all([
        left.select(F.lit("weight").alias("side"), "text"),
        right.select(F.lit("age").alias("side"), "text"),
    ])


def udaf_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per sensor and 5 s window from a user (count, sum) accumulator."""
    df = readings(spark, folder).select("seq", "id", "ts_ms", "temperature")
    out = uf.aggregate_windows(df, "id", "ts_ms", WINDOW, MeanAccumulator(), "avg_temp double", delivery="seq")
    return out.select("id", "avg_temp", "window_start", "window_end")


def udaf_window_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max per sensor and 5 s window from a user (min, max) accumulator."""
    df = readings(spark, folder).select("id", "ts_ms", "temperature")
    out = uf.aggregate_windows(
        df, "id", "ts_ms", WINDOW, MinMaxAccumulator(), "min_temp double, max_temp double"
    )
    return out.select("id", "min_temp", "max_temp", "window_start", "window_end")


def udf_process_window(spark: SparkSession, folder: str) -> DataFrame:
    """A user function over each 5 s window's rows (the example: their mean)."""
    df = readings(spark, folder).select("seq", "id", "ts_ms", "temperature")
    return uf.process_windows(
        df, "id", "ts_ms", WINDOW, window_average,
        "id string, avg_temp double, window_start long, window_end long",
        delivery="seq",
    )


def udf_window_finisher(spark: SparkSession, folder: str) -> DataFrame:
    """Native min/max per 5 s window, then a user finisher per window."""
    agg = window_stats(readings(spark, folder), WINDOW, stats=["min_temp", "max_temp"])
    packed = agg.select("id", "window_start", "window_end", F.struct("min_temp", "max_temp").alias("value"))
    return uf.finish_windows(
        packed, attach_bounds,
        "id string, min_temp double, max_temp double, window_start long, window_end long",
    )


def udf_rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """A user binary fold per sensor in seq order, seeded by the first reading
    (the example keeps the minimum and zeroes the time). The example fold is
    associative, so hot sensors are folded in parallel chunks."""
    df = distinct_readings(spark, folder, "id", "ts_ms", "temperature")
    delivered = readings(spark, folder).select("seq", "id")
    out = uf.running_fold(df, "id", "seq", keep_minimum, associative=True, spread=delivered)
    return out.select(F.col("_order").alias("seq"), "id", "ts_ms", "temperature")


def udf_window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """A user binary fold over each sensor's 10 s windows, sliding every 5 s, in
    seq order (the example keeps the minimum and zeroes the time)."""
    df = readings(spark, folder).select("seq", "id", "ts_ms", "temperature")
    out = uf.reduce_windows(df, "id", "ts_ms", 2 * WINDOW, "seq", keep_minimum, WINDOW, delivery="seq")
    return out.select("id", "ts_ms", "temperature")


class TaskResource:
    """Per-task resource for the lifecycle map: opened before the first row,
    closed after the last. Opening and closing twice is harmless."""

    def __init__(self) -> None:
        self.label = uf.task_label()
        self.open = True

    def close(self) -> None:
        self.open = False


def label_line(row: dict, resource: TaskResource) -> dict:
    return {"line_id": row["line_id"], "task": resource.label}


def lifecycle_task_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each line mapped to the label of the task that handled it, with a
    per-task resource set up before the first row and closed after the last."""
    df = read_table(spark, folder, "text_lines").select("line_id")
    return uf.map_with_lifecycle(df, label_line, "line_id long, task string", TaskResource, TaskResource.close)
