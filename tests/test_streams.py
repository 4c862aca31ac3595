"""Streams give the result of one run over everything, however the input arrives:
files in any order, one per micro-batch, with a stop and a restart in between."""

import inspect
import os
import random
from collections import Counter

import pytest

from ripple.plans import sensors, streams, text
from ripple.sources.tables import SCHEMAS
from tests.compare import multiset_diff
from tests.conftest import rows_of
from tests.helpers import readings_rows, write_part, write_table

READING_JOBS = [
    "stream_readings_ingest", "stream_fanout", "stream_union_sensors", "stream_latest_min_per_sensor",
    "stream_rolling_min", "stream_sensor_running_stats", "stream_udf_rolling_reduce", "stream_window_avg_append",
    "stream_window_min_max", "stream_sensor_hourly_stats", "stream_sliding_min_temperature", "stream_session_summary",
    "stream_sensor_gap_alerts", "stream_overheating_alerts", "stream_udaf_window_avg", "stream_process_window", "stream_late_readings_by_sensor",
]
LINE_JOBS = ["stream_running_word_count", "stream_windowed_word_count", "stream_top_words_per_window"]
OTHER_JOBS = {"stream_colour_replicate": ["colors"], "stream_udtf_colour_copies": ["colors"],
              "stream_co_flatmap_weight_age": ["name_weights", "name_ages"]}


MONTH = 30 * 86_400_000


def options(run, **wanted):
    """Those of ``wanted`` that the job has."""
    return {k: v for k, v in wanted.items() if k in inspect.signature(run).parameters}


def same(a, b):
    diff = multiset_diff(rows_of(a), rows_of(b))
    assert diff is None, diff


@pytest.fixture(scope="module")
def parts(spark, data_root):
    """The rows of each table in three parts, cut at random."""
    found = {}
    for name, schema in SCHEMAS.items():
        rows = spark.read.schema(schema).parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).collect()
        random.Random(3).shuffle(rows)
        found[name] = [rows[i::3] for i in range(3)]
    return found


def arrives_in_parts(spark, scratch, data_root, parts, job, tables):
    """Run ``job`` after two files and again after the third; compare with one run over the table.

    The rows of all days are mixed, so rows have to wait for earlier ones for as long.
    """
    run = getattr(streams, job)
    folder, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    for table in tables:
        for n in (0, 1):
            write_part(spark, folder, table, parts[table][n], n)
    run(spark, folder, workdir=work, max_files_per_trigger=1, **options(run, wait_ms=MONTH, end=False)).count()
    for table in tables:
        write_part(spark, folder, table, parts[table][2], 2)
    split = run(spark, folder, workdir=work, max_files_per_trigger=1, **options(run, wait_ms=MONTH))
    same(split, run(spark, os.path.join(data_root, "sf0.001")))


@pytest.mark.parametrize("job", READING_JOBS)
def test_readings_may_arrive_in_any_order(spark, data_root, parts, scratch, job):
    arrives_in_parts(spark, scratch, data_root, parts, job, ["sensor_readings"])


@pytest.mark.parametrize("job", LINE_JOBS)
def test_lines_may_arrive_in_any_order(spark, data_root, parts, scratch, job):
    arrives_in_parts(spark, scratch, data_root, parts, job, ["text_lines"])


@pytest.mark.parametrize("job", OTHER_JOBS)
def test_other_inputs_may_arrive_in_parts(spark, data_root, parts, scratch, job):
    arrives_in_parts(spark, scratch, data_root, parts, job, OTHER_JOBS[job])


@pytest.mark.parametrize("job", ["stream_window_avg_append", "stream_session_windows", "stream_rolling_min", "stream_sensor_gap_alerts"])
def test_parts_in_order_are_emitted_once_while_the_stream_runs(spark, data_root, scratch, job):
    whole, run = os.path.join(data_root, "sf0.001"), getattr(streams, job)
    rows = sorted(spark.read.parquet(os.path.join(whole, "sensor_readings.parquet")).collect(), key=lambda r: r["seq"])
    folder, work, third = os.path.join(scratch, "in"), os.path.join(scratch, "work"), len(rows) // 3 + 1
    emitted = []
    for n in range(3):
        write_part(spark, folder, "sensor_readings", rows[n * third : (n + 1) * third], n)
        now = [str(row) for row in rows_of(run(spark, folder, workdir=work, end=n == 2))]
        # What has been emitted stays as it is.
        assert not Counter(emitted) - Counter(now)
        emitted = now
        assert n == 0 or len(now) > 0
    same(run(spark, folder, workdir=work), run(spark, whole))


def test_results_equal_those_of_tables(spark, data_root):
    whole = os.path.join(data_root, "sf0.001")
    same(streams.stream_rolling_min(spark, whole), sensors.rolling_min_temperature(spark, whole))
    same(streams.stream_sensor_running_stats(spark, whole), sensors.sensor_running_stats(spark, whole))
    same(streams.stream_running_word_count(spark, whole), text.running_word_count(spark, whole))
    same(streams.stream_readings_ingest(spark, whole), sensors.readings_ingest(spark, whole))


def test_a_folder_of_parts_is_found_by_uri(spark, scratch):
    folder = os.path.join(scratch, "in")
    for n, row in enumerate(readings_rows()):
        write_part(spark, folder, "sensor_readings", [row], n)
    assert streams.stream_window_avg_append(spark, f"file://{folder}").count() == 7


def one_by_one(spark, folder, rows):
    for n, row in enumerate(readings_rows(rows)):
        write_part(spark, folder, "sensor_readings", [row], n)


def test_late_row_is_dropped_and_counted(spark, scratch):
    # One sensor; the last reading is 20 s behind the one before it.
    folder, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    one_by_one(spark, folder, [(1, "k", 1000, 3.0), (2, "k", 12000, 2.0), (3, "k", 22000, 2.0), (4, "k", 2000, 100.0)])
    got = streams.stream_window_min_max(spark, folder, workdir=work, delay_ms=0, max_files_per_trigger=1)
    assert sorted((r["window_start"], r["max_temp"]) for r in got.collect()) == [(0, 3.0), (10000, 2.0), (20000, 2.0)]
    assert streams.late_rows(spark, work, delay_ms=0) == 1
    late = streams.stream_late_readings_by_sensor(spark, folder, delay_ms=0, max_files_per_trigger=1)
    assert [tuple(r) for r in late.collect()] == [("k", 1, 20000)]


def test_rows_that_come_after_their_turn_are_left_out_and_found(spark, scratch):
    # Reading 1 comes a minute after reading 2 has gone out.
    folder, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    rows = [(2, "k", 5000, 3.0), (3, "k", 65000, 2.0), (1, "k", 4000, 1.0), (4, "k", 67000, 0.5)]
    for n, row in enumerate(rows):
        write_part(spark, folder, "sensor_readings", [(*row, row[2])], n)
        got = streams.stream_rolling_min(spark, folder, workdir=work, wait_ms=1000, end=n == 3)
    assert sorted((r["seq"], r["temperature"]) for r in got.collect()) == [(2, 3.0), (3, 2.0), (4, 0.5)]
    assert [r["seq"] for r in streams.missed_deliveries(spark, folder, got).collect()] == [1]


def test_the_clock_closes_windows_without_new_rows(spark, scratch):
    nan = float("nan")
    rows = [(1, "a", 1000, 1.0), (2, "a", 90000, 3.0), (2, "a", 90000, 3.0), (3, None, 0, None), (4, "b", 0, nan), (5, "b", 0, 2.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = {r["id"]: tuple(r)[1:] for r in streams.stream_processing_time_functions(spark, scratch).collect()}
    assert got["a"] == (2, 1.0, 3.0) and got[None] == (1, None, None)
    assert got["b"][:2] == (2, 2.0) and str(got["b"][2]) == "nan"


def test_window_hooks_on_streams_keep_nan_and_null_apart(spark, scratch):
    # Made-up readings: a window with a NaN, one with only a null, one with an
    # infinity, one ordinary; the user hooks must agree with the native mean.
    nan, inf = float("nan"), float("inf")
    rows = [(1, "a", 1000, 1.0), (2, "a", 2000, nan), (3, "a", 6000, None), (4, "b", 6500, inf),
            (5, "b", 7000, 2.0), (6, None, 11000, -0.0), (7, None, 12000, 4.0), (8, "a", 16000, 5.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    native = streams.stream_window_avg_append(spark, scratch)
    for job in (streams.stream_udaf_window_avg, streams.stream_process_window):
        same(job(spark, scratch), native)
    got = {(r["id"], r["window_start"]): r["avg_temp"] for r in native.collect()}
    assert str(got[("a", 0)]) == "nan" and got[("a", 5000)] is None and got[("b", 5000)] == inf


def test_gap_alerts_wait_for_readings_that_arrive_out_of_order(spark, scratch):
    # The reading at 30 s arrives after the one at 70 s but within the allowance,
    # so it fills that silence; only the silence from 70 s to 200 s is reported.
    folder = os.path.join(scratch, "in")
    one_by_one(spark, folder, [(1, "k", 0, 1.0), (2, "k", 70000, 1.0), (3, "k", 30000, 1.0), (4, "k", 200000, 1.0)])
    got = streams.stream_sensor_gap_alerts(spark, folder, max_files_per_trigger=1)
    assert [tuple(r) for r in got.collect()] == [("k", 70000, 200000, 130000)]


def test_user_functions_see_every_reading_once(spark, scratch):
    folder, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    rows = [(1, "sensor_1", 0, 1.0), (2, "sensor_10", 0, 1.0), (3, None, 0, 1.0), (1, "sensor_1", 0, 1.0)]
    write_part(spark, folder, "sensor_readings", readings_rows(rows), 0)
    streams.stream_user_functions(spark, folder, workdir=work)
    write_part(spark, folder, "sensor_readings", readings_rows([(4, "sensor_1", 0, 1.0)]), 1)
    got = streams.stream_user_functions(spark, folder, workdir=work).collect()
    assert sorted((r["seq"], r["id"]) for r in got) == [(1, "sensor_1"), (1, "sensor_1"), (4, "sensor_1")]
    assert all(r["task"] for r in got)


def test_words_of_plain_text_files(spark, scratch):
    folder, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as out:
        out.write("salt  and\tpepper\nsalt\r\n\n")
    streams.text_word_counts(spark, folder, workdir=work)
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as out:
        out.write("pepper mill\n")
    got = dict(tuple(r) for r in streams.text_word_counts(spark, folder, workdir=work).collect())
    assert got == {"salt": 2, "": 2, "and": 1, "pepper": 2, "mill": 1}


def test_an_empty_folder_gives_an_empty_result(spark, scratch):
    os.makedirs(os.path.join(scratch, "sensor_readings.parquet"))
    assert streams.stream_window_avg_append(spark, scratch).count() == 0


def test_one_alert_for_each_hot_spell_while_it_goes_on(spark, scratch):
    # Made-up readings: one spell over two files, one broken by a cool reading, one by a gap.
    hot = [(n, "a", 1000 * n, 31.0) for n in range(1, 100)]
    rest = [(100 + n, "a", 100_000 + 1000 * n, 30.0 if n == 50 else 40.0 + n) for n in range(54)]
    last = [(200, "a", 160_000, 99.0), (201, "a", 164_000, 98.0), (202, "a", 165_000, 97.0), (203, "a", 166_000, 96.0)]
    folder, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    write_part(spark, folder, "sensor_readings", readings_rows(hot), 0)
    first = rows_of(streams.stream_overheating_alerts(spark, folder, workdir=work, wait_ms=1000, end=False))
    assert first == [("a", 1000, 6000, 31.0)]
    write_part(spark, folder, "sensor_readings", readings_rows(rest + last), 1)
    every = rows_of(streams.stream_overheating_alerts(spark, folder, workdir=work, wait_ms=1000))
    assert sorted(every) == [*first, ("a", 160_000, 165_000, 97.0)]


def test_readings_of_one_sensor_wait_in_several_tasks(spark, scratch):
    # Made-up readings of a single sensor.
    write_table(spark, scratch, "sensor_readings", readings_rows([(n, "a", 1000 * n, 31.0) for n in range(1, 201)]))
    work = os.path.join(scratch, "work")
    assert rows_of(streams.stream_overheating_alerts(spark, scratch, workdir=work)) == [("a", 1000, 6000, 31.0)]
    turns = spark.read.parquet(f"{work}/turns/output")
    assert turns.count() == 200 and len(turns.inputFiles()) > 4


def test_readings_are_read_and_put_in_order_once(spark, scratch, monkeypatch):
    # Made-up readings over two files: a copy, null ids and missing temperatures; a hot spell goes on in the second file.
    begun = [(n, "a", 1000 * n, 31.0) for n in range(1, 21)]
    odd = [(21, None, 20_000, 99.0), (22, "b", 20_000, None), (23, "b", 20_000, float("nan"))]
    goes_on = [(30, "a", 21_000, 31.0), (31, None, 100_000, 99.0), (32, "a", 100_000, 31.0), (33, "a", 105_000, 32.0)]
    expected = {
        "stream_overheating_alerts": [("a", 1000, 6000, 31.0), ("a", 100_000, 105_000, 32.0)],
        "stream_sensor_gap_alerts": [("a", 21_000, 100_000, 79_000), (None, 20_000, 100_000, 80_000)],
    }
    queries, run = [], streams.run_available
    monkeypatch.setattr(streams, "run_available", lambda *a: queries.append(run(*a)))
    first = readings_rows(begun + odd)
    write_part(spark, scratch, "sensor_readings", [*first, first[2]], 0)
    for job in expected:
        getattr(streams, job)(spark, scratch, workdir=f"{scratch}/{job}", delay_ms=2000, wait_ms=1000, end=False)
        assert sum(p["numInputRows"] for p in queries[-1].recentProgress) == spark.read.parquet(f"{scratch}/{job}/turns/output").count() > 10
    write_part(spark, scratch, "sensor_readings", readings_rows(goes_on), 1)
    for job, rows in expected.items():
        got = rows_of(getattr(streams, job)(spark, scratch, workdir=f"{scratch}/{job}", delay_ms=2000, wait_ms=1000))
        assert sorted(got, key=str) == sorted(rows, key=str)


def test_last_values_are_looked_up_for_later_batches_only(spark, scratch):
    # Made-up readings over two files, with a copy, null ids and missing temperatures.
    rows = readings_rows([(1, "a", 500, 5.0), (2, None, 1000, None), (3, "a", 2000, float("nan")), (4, None, 5000, 2.0)])
    work = os.path.join(scratch, "work")
    write_part(spark, scratch, "sensor_readings", [*rows, rows[0]], 0)
    first = rows_of(streams.stream_rolling_min(spark, scratch, workdir=work, wait_ms=1000, end=False))
    assert sorted(first) == [(1, "a", 500, 5.0), (2, None, 1000, None), (3, "a", 500, 5.0)]
    assert not os.path.exists(f"{work}/last")
    write_part(spark, scratch, "sensor_readings", readings_rows([(5, "a", 9000, 4.0), (6, None, 10_000, 7.0)]), 1)
    every = rows_of(streams.stream_rolling_min(spark, scratch, workdir=work, wait_ms=1000))
    assert sorted(every) == [*sorted(first), (4, None, 1000, 2.0), (5, "a", 500, 4.0), (6, None, 1000, 2.0)]
    assert os.listdir(f"{work}/last") == ["batch_id=0"]
