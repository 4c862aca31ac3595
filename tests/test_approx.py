"""Approximate jobs stay within their stated error bounds of exact answers."""

import math
import os

import pytest

from ripple.plans import sensors, text
from ripple.plans.sql import reference_sql
from tests.conftest import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_quantile_ranks(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = duck(folder).execute(
        """SELECT id, ts_ms // 3600000 * 3600000 AS w, list(temperature ORDER BY temperature) AS v
           FROM (SELECT DISTINCT ON (seq) * FROM sensor_readings)
           WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2"""
    ).fetchall()
    groups = {(i, w): v for i, w, v in exact}
    got = sensors.approx_temperature_quantiles_hourly(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["id"], r["window_start"])]
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, col)
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_sensors_per_minute(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = dict(duck(folder).execute(
        "SELECT ts_ms // 60000 * 60000, count(DISTINCT id) FROM sensor_readings WHERE id IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r["window_start"]: r["distinct_est"] for r in sensors.approx_distinct_sensors_per_minute(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _tokens_sql():
    body = reference_sql()["tokenize_lines"].rsplit("SELECT line_id, pos, word AS token FROM t", 1)[0]
    return body
