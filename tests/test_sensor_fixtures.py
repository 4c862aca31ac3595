"""Hand-worked readings: running values, tumbling, sliding and session windows."""

import math

import pytest

from ripple.operators import windows
from ripple.plans import sensors
from tests.conftest import rows_of
from tests.helpers import readings_rows, write_table


@pytest.fixture()
def folder(spark, scratch):
    write_table(spark, scratch, "sensor_readings", readings_rows())
    return scratch


def test_running_min_keeps_first_time(spark, folder):
    got = {r["seq"]: (r["ts_ms"], r["temperature"]) for r in sensors.rolling_min_temperature(spark, folder).collect()}
    expected_min = {1: 3.0, 2: -5.0, 3: 3.0, 4: 7.5, 5: 0.0, 6: 0.0, 7: -8.0, 8: 1.0, 9: -8.0, 10: 0.0}
    expected_ts = {1: 11000, 2: 11000, 3: 11000, 4: 13000, 5: 11000, 6: 11000, 7: 11000, 8: 17000, 9: 11000, 10: 11000}
    assert {k: v[1] for k, v in got.items()} == expected_min
    assert {k: v[0] for k, v in got.items()} == expected_ts


def test_running_reduce_zeroes_time_after_first(spark, folder):
    got = {r["seq"]: r["ts_ms"] for r in sensors.rolling_reduce_min(spark, folder).collect()}
    assert got == {1: 11000, 2: 11000, 3: 0, 4: 13000, 5: 0, 6: 0, 7: 0, 8: 17000, 9: 0, 10: 0}


def test_running_min_one_sensor(spark, folder):
    got = sensors.rolling_min_temperature(spark, folder, sensor="sensor_1")
    assert sorted(r["seq"] for r in got.collect()) == [1, 3, 5, 6, 10]


def test_filters_and_union(spark, folder):
    assert sensors.sensor_filter_exact(spark, folder).count() == 5
    assert sensors.flatmap_keep_sensor_3(spark, folder).count() == 1
    assert sensors.union_three_sensors(spark, folder).count() == 9


TUMBLING = {
    ("sensor_1", 10000, 15000, 4.0, 0.0, 9.0),
    ("sensor_1", 15000, 20000, 4.0, 4.0, 4.0),
    ("sensor_1", 25000, 30000, 2.0, 2.0, 2.0),
    ("sensor_2", 10000, 15000, -5.0, -5.0, -5.0),
    ("sensor_2", 15000, 20000, -5.0, -8.0, -2.0),
    ("sensor_3", 10000, 15000, 7.5, 7.5, 7.5),
    ("sensor_10", 15000, 20000, 1.0, 1.0, 1.0),
}


def test_tumbling_avg_min_max(spark, folder):
    avg = rows_of(sensors.tumbling_avg_bounds(spark, folder))
    mm = rows_of(sensors.tumbling_min_max_aggregate(spark, folder))
    assert {(i, s, e, a) for i, a, s, e in avg} == {t[:4] for t in TUMBLING}
    assert {(i, s, e, lo, hi) for i, lo, hi, s, e in mm} == {(t[0], t[1], t[2], t[4], t[5]) for t in TUMBLING}


def test_sliding_reduce_min(spark, folder):
    got = sorted(rows_of(sensors.sliding_min_temperature(spark, folder)))
    expected = sorted([
        ("sensor_1", 0, 0.0), ("sensor_1", 0, 0.0), ("sensor_1", 15000, 4.0), ("sensor_1", 26000, 2.0),
        ("sensor_1", 26000, 2.0), ("sensor_2", 11000, -5.0), ("sensor_2", 0, -8.0), ("sensor_2", 0, -8.0),
        ("sensor_3", 13000, 7.5), ("sensor_3", 13000, 7.5), ("sensor_10", 17000, 1.0), ("sensor_10", 17000, 1.0),
    ])
    assert got == expected


def test_sessions_with_short_gap(spark, folder):
    got = rows_of(sensors.session_count_min(spark, folder, gap_ms=5000))
    assert set(got) == {
        ("sensor_1", 11000, 20000, 4, 0.0),
        ("sensor_1", 26000, 31000, 1, 2.0),
        ("sensor_2", 11000, 23000, 3, -8.0),
        ("sensor_3", 13000, 18000, 1, 7.5),
        ("sensor_10", 17000, 22000, 1, 1.0),
    }


def test_sessions_exactly_one_gap_apart_stay_together(spark, scratch):
    rows = [(1, "s", 0, 1.0), (2, "s", 5000, 2.0), (3, "s", 10001, 3.0), (4, "s", 9999, None)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = rows_of(sensors.session_count_min(spark, scratch, gap_ms=5000))
    assert set(got) == {("s", 0, 15001, 4, 1.0)}


def test_nan_null_and_infinity_rules(spark, scratch):
    nan, inf = float("nan"), float("inf")
    rows = [(1, "a", 0, nan), (2, "a", 1, 1.0), (3, "b", 0, None), (4, "c", 0, nan), (5, "d", 0, inf),
            (6, "d", 1, -inf), (7, None, 0, -0.0), (8, None, 1, 2.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = {r["id"]: r for r in sensors.sensor_hourly_stats(spark, scratch).collect()}
    assert got["a"]["min_temp"] == 1.0 and math.isnan(got["a"]["max_temp"]) and math.isnan(got["a"]["avg_temp"])
    assert got["b"]["rows"] == 1 and got["b"]["readings"] == 0 and got["b"]["avg_temp"] is None
    assert math.isnan(got["c"]["min_temp"])
    assert math.isnan(got["d"]["avg_temp"]) and got["d"]["min_temp"] == -inf
    assert got[None]["rows"] == 2 and got[None]["min_temp"] == 0.0
    running = {r["seq"]: r for r in sensors.sensor_running_stats(spark, scratch).collect()}
    assert math.isnan(running[1]["running_min"]) and running[2]["running_min"] == 1.0
    assert math.isnan(running[2]["running_max"]) and running[3]["running_sum"] is None
    assert running[6]["readings"] == 2 and math.isnan(running[6]["running_sum"])


def test_repeated_deliveries_count_once(spark, scratch):
    rows = readings_rows() + readings_rows()[:3]
    write_table(spark, scratch, "sensor_readings", rows)
    got = {(r["id"], r["window_start"]): r["rows"] for r in sensors.sensor_daily_stats(spark, scratch).collect()}
    assert got[("sensor_1", 0)] == 5
    assert sensors.sensor_id_map(spark, scratch).count() == 13


def test_window_helpers_half_open(spark):
    df = spark.createDataFrame([("k", 4999, 1.0), ("k", 5000, 2.0)], "id string, ts_ms long, temperature double")
    got = {r["window_start"]: r["rows"] for r in windows.window_stats(df, 5000).collect()}
    assert got == {0: 1, 5000: 1}
