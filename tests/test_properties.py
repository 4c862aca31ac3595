"""Properties: chunked running values and stitched sessions equal a plain
sequential computation for any chunk count or gap, and every user-function
path equals its native counterpart."""

import math
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import multiset_diff
from ripple.operators import rolling, windows
from ripple.operators.rolling import Running
from ripple.plans import records, sensors, user
from tests.conftest import rows_of

SCHEMA = "seq long, id string, ts_ms long, temperature double"
# Made-up readings: a few ids (one null), times in a short range so sessions
# and chunks meet, temperatures with nulls, NaN, infinities and -0.0.
temperature = st.one_of(
    st.none(), st.just(float("nan")), st.just(float("inf")), st.just(float("-inf")), st.just(-0.0),
    st.floats(min_value=-50, max_value=50, allow_nan=False),
)
reading = st.tuples(st.sampled_from(["a", "b", None, "a "]), st.integers(0, 4_000), temperature)
readings = st.lists(reading, min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def nan_min(values):
    nums = [v for v in values if v is not None and not math.isnan(v)]
    if nums:
        return min(nums)
    return float("nan") if any(v is not None for v in values) else None


def nan_max(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    return float("nan") if any(math.isnan(v) for v in present) else max(present)


def same(got, want):
    diff = multiset_diff(got, want)
    assert diff is None, diff


@SETTINGS
@given(rows=readings, chunks=st.sampled_from([1, 3, 17]))
def test_running_values_match_a_sequential_scan(spark, rows, chunks):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    out = rolling.running_aggregates(df, ["id"], ["seq"], [
        Running("n", "count", "temperature"), Running("lo", "min", "temperature"),
        Running("hi", "max", "temperature"), Running("first_ts", "first", "ts_ms"),
    ], chunks=chunks).select("seq", "n", "lo", "hi", "first_ts")
    seen = {}
    want = []
    for i, k, t, v in data:
        prior = seen.setdefault(k, [])
        prior.append((t, v))
        values = [x for _, x in prior]
        want.append((i, sum(x is not None for x in values), nan_min(values), nan_max(values), prior[0][0]))
    same(rows_of(out), want)


@SETTINGS
@given(rows=readings, gap=st.sampled_from([1, 50, 300, 1_000]))
def test_sessions_match_a_sequential_scan(spark, rows, gap):
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], SCHEMA)
    out = windows.session_stats(df, gap).select("id", "window_start", "window_end", "rows", "min_temp", "max_temp")
    want = []
    for k in {r[0] for r in rows}:
        mine = sorted(((t, v) for kk, t, v in rows if kk == k), key=lambda p: p[0])
        session = [mine[0]]
        for p in mine[1:]:
            if p[0] - session[-1][0] > gap:
                want.append((k, session[0][0], session[-1][0] + gap, len(session),
                             nan_min([v for _, v in session]), nan_max([v for _, v in session])))
                session = []
            session.append(p)
        want.append((k, session[0][0], session[-1][0] + gap, len(session),
                     nan_min([v for _, v in session]), nan_max([v for _, v in session])))
    same(rows_of(out), want)


@SETTINGS
@given(rows=readings, gap=st.sampled_from([1, 50, 300, 1_000]))
def test_silent_gaps_match_a_sequential_scan(spark, rows, gap):
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], SCHEMA)
    want = []
    for k in {r[0] for r in rows}:
        times = sorted({t for kk, t, _ in rows if kk == k})
        want += [(k, a, b, b - a) for a, b in zip(times, times[1:]) if b - a > gap]
    same(rows_of(windows.silent_gaps(df, gap)), want)


PAIRS = [
    (user.udaf_window_avg, sensors.tumbling_avg_bounds),
    (user.udf_process_window, sensors.tumbling_avg_process),
    (sensors.tumbling_avg_process, sensors.tumbling_avg_bounds),
    (user.udaf_window_min_max, sensors.tumbling_min_max_reduce),
    (sensors.tumbling_min_max_aggregate, sensors.tumbling_min_max_reduce),
    (user.udf_window_finisher, sensors.tumbling_min_max_reduce),
    (user.udf_rolling_reduce, sensors.rolling_reduce_min),
    (user.udf_map_ids, sensors.sensor_id_map),
    (user.udf_filter_sensor, sensors.sensor_filter_exact),
    (user.udtf_colour_copies, records.colour_replicate),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("hook,native", PAIRS, ids=lambda f: f.__name__)
def test_user_function_paths_equal_native_ones(spark, data_root, scale, hook, native):
    folder = os.path.join(data_root, scale)
    a, b = hook(spark, folder), native(spark, folder)
    assert sorted(a.columns) == sorted(b.columns)
    same(rows_of(a.select(*b.columns)), rows_of(b))
