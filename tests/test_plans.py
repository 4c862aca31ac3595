"""Plan checks: native jobs stay in the JVM, filters reach the scan, and no
job funnels all rows through a single partition."""

import os

import pytest

from ripple.plans import monitoring, records, sensors, text, user

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "FlatMapGroupsInArrow", "PythonMapInArrow")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = [
    sensors.sensor_hourly_stats, sensors.sliding_avg_temperature, sensors.session_summary,
    sensors.rolling_min_temperature, sensors.sensor_running_stats, sensors.late_readings_by_sensor,
    sensors.union_three_sensors, sensors.approx_temperature_quantiles_hourly, sensors.sensor_gap_report, text.top_words_per_hour,
    sensors.sensor_hourly_series, monitoring.sensor_neighbour_outliers, monitoring.session_gap_histogram,
    text.final_word_totals, records.co_flatmap_weight_age, records.colour_copy_counts,
]


@pytest.mark.parametrize("job", NATIVE, ids=lambda f: f.__name__)
def test_native_jobs_have_no_python_and_no_single_partition(spark, data_root, job):
    p = plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in p for node in PYTHON_NODES), p
    main = p.split("Subquery")[0]
    assert "SinglePartition" not in main, p


def test_exact_filter_is_pushed_to_the_scan(spark, data_root):
    p = plan(sensors.sensor_filter_exact(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_1)]" in p


def test_scan_reads_only_needed_columns(spark, data_root):
    p = plan(sensors.late_readings_by_sensor(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<seq:bigint,id:string,ts_ms:bigint,arrival_ms:bigint>" in p


def test_window_statistics_aggregate_before_the_exchange(spark, data_root):
    p = plan(sensors.sensor_daily_stats(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_avg" in p and "partial_count" in p


@pytest.mark.parametrize("job", [sensors.tumbling_avg_bounds, sensors.processing_time_window_avg,
                                 sensors.tumbling_min_max_reduce, sensors.sliding_min_temperature,
                                 sensors.sliding_avg_temperature, user.udaf_window_avg, user.udf_process_window,
                                 user.udf_window_reduce],
                         ids=lambda f: f.__name__)
def test_short_windows_exchange_rows_once(spark, data_root, job):
    p = plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert p.count("Exchange hashpartitioning") == 1, p


def test_silences_are_counted_with_one_exchange_of_rows(spark, data_root):
    p = plan(monitoring.session_gap_histogram(spark, os.path.join(data_root, "sf0.001")))
    # The second one moves a row per sensor and hour.
    assert "hashpartitioning(id" in p and p.count("Exchange hashpartitioning") == 2, p


def test_copies_of_lines_are_dropped_without_sorting(spark, data_root):
    assert "SortAggregate" not in plan(text.final_word_totals(spark, os.path.join(data_root, "sf0.001")))
