"""Rows that wait in a stream's state, and how many tasks hold them."""

import os
import pickle

import numpy as np
import pandas as pd

from ripple.operators.rolling import Running
from ripple.plans import streams
from ripple.streaming import held, runner


class State:
    """Stands in for Spark's state of one key."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def passed(frames, state, now, take):
    """What ``take`` emits, and how many rows it got in each call."""
    calls = []

    def counted(key, rows, own, until):
        calls.append(len(rows))
        return take(key, rows, own, until)

    out = list(held.taken(("a",), iter(frames), state, now, "at", "seq", counted))
    return pd.concat(out, ignore_index=True) if out else None, calls


def test_waiting_rows_are_small_and_handed_on_in_stretches(monkeypatch):
    for name, value in {"PART_ROWS": 5_000, "STEP": 100, "AT_ONCE": 10_000}.items():
        monkeypatch.setattr(held, name, value)
    # Made-up readings in mixed order.
    n = 60_000
    seq = np.random.default_rng(1).permutation(n)
    rows = pd.DataFrame({"seq": seq, "id": "sensor_1", "at": seq * 10, "temperature": seq % 50 / 2.0, "temperature_known": seq % 7 > 0})
    frames = [rows[a : a + 3_000] for a in range(0, n, 3_000)]
    take, _ = held.running("id", ["seq"], [Running("low", "min", "temperature"), Running("total", "sum", "temperature")])
    state = State()
    assert passed(frames, state, -1, take) == (None, [])
    assert len(state.get[0]) < len(pickle.dumps(rows, 5)) / 3
    first, calls = passed([], state, 299_995, take)
    rest, more = passed([], state, n * 10, take)
    assert sum(calls) == n // 2 and sum(more) == n // 2
    assert len(calls) > 1 and max(calls + more) < 20_000
    whole, _ = take(("a",), rows, None, n * 10)
    pd.testing.assert_frame_equal(pd.concat([first, rest], ignore_index=True), whole)
    assert state.get[0] is None


def test_streams_over_larger_files_get_more_tasks(spark, scratch):
    usual = spark.conf.get(runner.PARTITIONS)
    path = f"{scratch}/rows"
    spark.range(200_000).selectExpr("uuid() as text").repartition(1).write.parquet(path)
    size, runner_bytes = runner.size_of(spark, path), 100_000
    assert size > 20 * runner_bytes
    before, runner.TASK_BYTES = runner.TASK_BYTES, runner_bytes
    try:
        with runner.tasks_for(spark, path):
            assert int(spark.conf.get(runner.PARTITIONS)) == size // runner_bytes
    finally:
        runner.TASK_BYTES = before
    assert spark.conf.get(runner.PARTITIONS) == usual


def test_windows_of_the_clock_get_more_tasks_for_larger_files(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(runner, "TASK_BYTES", 1_000)
    work, usual = f"{scratch}/work", int(spark.conf.get(runner.PARTITIONS))
    streams.stream_processing_time_avg(spark, f"{data_root}/sf0.001", workdir=work)
    assert len([d for d in os.listdir(f"{work}/checkpoint/state/0") if d.isdigit()]) > usual


def test_a_week_of_arrivals_is_dealt_to_hundreds_of_states(spark):
    minutes = spark.range(7 * 24 * 60).selectExpr("id * 60000 as arrival_ms", "id * 60000 as ts_ms").coalesce(1)
    marked = held.with_marks(minutes, "arrival_ms", "ts_ms")
    sizes = [r["count"] for r in marked.where("not mark").groupBy("slice").count().collect()]
    assert len(sizes) > 500 and max(sizes) <= 20
    # Telling all states of all stretches must not outgrow the rows of a small table.
    assert marked.where("mark").count() < 1_500_000


def test_marks_do_not_grow_with_the_rows(spark):
    # Made-up arrivals: all minutes of a week, mixed, so that every batch of rows has all stretches.
    rows = spark.range(60_000).selectExpr("id * 7919 % 10080 * 60000 as arrival_ms", "id as ts_ms").coalesce(1)
    marked = held.with_marks(rows, "arrival_ms", "ts_ms")
    assert marked.where("mark").count() < 5_000
    assert marked.where("not mark").count() == 60_000


def test_slices_hear_the_highest_time_of_all_earlier_stretches(spark):
    # Made-up times in stretches that are near, far and very far from each other.
    highest = {0: 50, 1: 40, 3: 60, 700: 55, 5_000: 90}
    rows = spark.createDataFrame([(n * held.STRETCH_MS, top) for n, top in highest.items()], "arrival_ms long, ts_ms long").coalesce(1)
    marks = held.with_marks(rows, "arrival_ms", "ts_ms").where("mark").collect()
    for own in [*range(1, 1_300), 4_999, 5_000, 5_001, 9_000]:
        heard = [m["ts_ms"] for m in marks if m["slice"] == own % held.SLICES and m["arrival_ms"] // held.STRETCH_MS < own]
        assert max(heard) == max(top for n, top in highest.items() if n < own)
