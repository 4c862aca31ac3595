"""Hand-worked readings for the jobs that watch over sensors and ingestion."""
from ripple.plans import current, monitoring, sensors
from tests.conftest import rows_of
from tests.helpers import readings_rows, write_table

NAN, INF = float("nan"), float("inf")


def test_ingestion_is_audited_against_its_input(spark, scratch):
    rows = [(1, "a", 0, 1.0), (1, "a", 0, 1.0), (2, None, 5, NAN), (3, "a", 6, None), (4, "a", 86_400_000, -INF)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = sorted(rows_of(monitoring.ingest_quality_report(spark, scratch, f"{scratch}/out")))
    assert got == [(0, 4, 1, 1, 2, 1, 1, 1, 0), (86_400_000, 1, 0, 0, 1, 0, 0, 0, 1)]
    kept = spark.read.parquet(f"{scratch}/out")
    reasons = {r["seq"]: r["reason"] for r in kept.where("outcome = 'quarantine'").collect()}
    assert reasons == {2: "null id", 3: "null temperature", 4: "infinite temperature"}


def test_last_reading_and_silence(spark, scratch):
    rows = [(1, "a", 9000, 1.0), (2, "a", 5000, 2.0), (3, "a", 9000, NAN), (4, "b", 10000, None)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = {r["id"]: (r["last_ts_ms"], str(r["temperature"]), r["silent_ms"]) for r in
           monitoring.sensor_last_seen(spark, scratch).collect()}
    assert got == {"a": (9000, "nan", 1000), "b": (10000, "None", 0)}


def test_jumps_are_found_across_hours(spark, scratch):
    hour = 3_600_000
    rows = [(1, "a", hour - 1000, 0.0), (2, "a", hour + 4000, 10.5), (3, "a", hour + 4000, 0.5),
            (4, "a", hour + 9001, 99.0), (5, "b", hour, 50.0), (6, "a", hour + 9500, INF)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = rows_of(monitoring.temperature_jump_alerts(spark, scratch))
    assert got == [(2, "a", hour + 4000, 10.5, hour - 1000, 0.0)]


def test_reporting_rate_counts_event_times(spark, scratch):
    rows = [(1, "a", 0, 1.0), (2, "a", 0, None), (3, "a", 100, NAN), (4, "a", 60_000, 1.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = sorted(rows_of(monitoring.sensor_reporting_rate(spark, scratch)))
    assert got == [("a", 0, 60_000, 2, 2 / 600), ("a", 60_000, 120_000, 1, 1 / 600)]


def test_late_readings_correct_a_published_average(spark, scratch):
    rows = [(1, "a", 1000, 2.0), (2, "b", 70_000, 1.0), (3, "a", 2000, 4.0), (4, "c", 0, 7.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = sorted(rows_of(monitoring.late_window_corrections(spark, scratch)))
    assert got == [("a", 0, 5000, 1, 1, 2.0, 3.0), ("c", 0, 5000, 0, 1, None, 7.0)]


def test_jumps_over_several_hours(spark, scratch):
    # Made-up readings three hours apart.
    rows = [(1, "a", 0, 1.0), (2, "a", 3 * 3_600_000, 50.0), (3, "a", 9 * 3_600_000, 1.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    found = monitoring.temperature_jump_alerts(spark, scratch, max_gap_ms=4 * 3_600_000)
    assert [(r["seq"], r["previous_ts_ms"]) for r in found.collect()] == [(2, 0)]


DAY = 86_400_000


def test_fleet_report_counts_days_without_sensors(spark, scratch):
    rows = [(1, "a", 5, 1.0), (2, "b", 6, None), (3, None, 7, 1.0), (4, "a", 3 * DAY, 1.0), (5, "a", 3 * DAY, 1.0), (6, "c", 4 * DAY, 1.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = sorted(rows_of(monitoring.fleet_daily_report(spark, scratch)))
    assert got == [(0, 2, 2, 0, 0), (DAY, 0, 0, 0, 2), (2 * DAY, 0, 0, 0, 0), (3 * DAY, 1, 0, 1, 0), (4 * DAY, 1, 1, 0, 1)]


def test_outliers_are_judged_by_the_median_of_sensors(spark, scratch):
    # Made-up readings: the second minute has two sensors exactly 20 degrees from their median, the third only one.
    rows = [(1, "a", 0, 1.0), (2, "a", 1, 3.0), (3, "b", 2, 4.0), (4, "c", 3, 90.0), (5, "c", 4, NAN), (6, None, 5, 9.0),
            (7, "a", 60_000, 0.0), (8, "b", 60_000, 40.0), (9, "a", 120_000, 500.0)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    assert rows_of(monitoring.sensor_neighbour_outliers(spark, scratch)) == [("c", 0, 3, 90.0, 4.0)]
    assert len(rows_of(monitoring.sensor_neighbour_outliers(spark, scratch, threshold=19.0))) == 3


def test_silences_are_counted_by_length_within_and_between_hours(spark, scratch):
    hour = 3_600_000
    times = [0, 0, 1000, 2001, hour - 1, hour, 2 * hour, 3 * hour + 1, 40 * hour]
    write_table(spark, scratch, "sensor_readings", readings_rows([(n, None, t, 1.0) for n, t in enumerate(times)] + [(99, "x", 5, 1.0)]))
    got = sorted((r["over_ms"], r["up_to_ms"], r["silences"]) for r in monitoring.session_gap_histogram(spark, scratch).collect())
    assert got == [(0, 1000, 2), (1000, 10_000, 1), (900_000, hour, 2), (hour, 6 * hour, 1), (DAY, None, 1)]
    sessions = sensors.session_summary(spark, scratch).where("id IS NULL").count()
    assert sessions == 1 + sum(n for over, _, n in got if over >= 300_000)


def test_hourly_series_has_no_missing_hour(spark, scratch):
    hour = 3_600_000
    rows = [(1, "a", 5, 1.0), (1, "a", 5, 1.0), (2, "a", 6, 3.0), (3, "a", hour, NAN), (4, "a", 3 * hour, 7.0), (5, "a", 9 * hour, None)]
    write_table(spark, scratch, "sensor_readings", readings_rows(rows))
    got = sorted(rows_of(sensors.sensor_hourly_series(spark, scratch)))
    assert got == [("a", 0, 2, 2.0), ("a", hour, 0, 2.0), ("a", 2 * hour, 0, 2.0), ("a", 3 * hour, 1, 7.0)]


def test_loads_may_come_in_any_order_and_twice(spark, scratch):
    # Made-up deliveries: a reading is sent again on a later day, and once with a value that is not valid.
    rows = [(1, "a", 5, 1.0, 10), (2, "a", 6, -0.0, 11), (3, "a", 5, 2.0, DAY), (4, "a", 5, NAN, DAY), (5, "a", DAY + 1, 4.0, DAY + 2),
            (6, "b", 5, 3.0, 2 * DAY)]
    write_table(spark, scratch, "sensor_readings", rows)
    want = [("a", 5, 2.0, 3, DAY), ("a", 6, -0.0, 2, 11), ("a", DAY + 1, 4.0, 5, DAY + 2), ("b", 5, 3.0, 6, 2 * DAY)]
    out = f"{scratch}/current"
    assert sorted(rows_of(current.readings_current_table(spark, scratch, out))) == want
    assert sorted(rows_of(current.readings_current_table(spark, scratch, out))) == want
    every = sensors.readings(spark, scratch)
    for name, loads in {"late": [every.where("seq > 2"), every.where("seq <= 3")], "one": [every]}.items():
        for load in loads:
            current.apply_load(spark, load, f"{scratch}/{name}")
        found = spark.read.schema(current.SCHEMA).parquet(f"{scratch}/{name}").select(*current.COLUMNS)
        assert sorted(rows_of(found)) == want
    assert "-0.0" in str(rows_of(found))
