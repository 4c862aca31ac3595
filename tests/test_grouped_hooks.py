"""Grouped user hooks: runs of equal keys across Arrow batches, and folds and
accumulators checked against plain Python over the same rows."""

import math

import pyarrow as pa

from ripple.operators import user_functions as uf
from ripple.plans import user
from tests.conftest import rows_of


def test_key_runs_span_batches_and_group_nulls():
    batches = [
        pa.RecordBatch.from_pydict({"k": [None, None, "a"], "v": [1, 2, 3]}),
        pa.RecordBatch.from_pydict({"k": [], "v": []}, schema=pa.schema([("k", pa.string()), ("v", pa.int64())])),
        pa.RecordBatch.from_pydict({"k": ["a", "a", "b"], "v": [4, 5, 6]}),
        pa.RecordBatch.from_pydict({"k": ["c"], "v": [7]}),
    ]
    runs = [(k, t.column("v").to_pylist()) for k, t in uf.key_runs(iter(batches), ["k"])]
    assert runs == [((None,), [1, 2]), (("a",), [3, 4, 5]), (("b",), [6]), (("c",), [7])]


def test_key_runs_group_nan_keys_and_yield_their_values():
    batches = [
        pa.RecordBatch.from_pydict({"k": [1.0, float("nan")], "v": [1, 2]}),
        pa.RecordBatch.from_pydict({"k": [float("nan"), float("nan")], "v": [3, 4]}),
    ]
    runs = [(k, t.column("v").to_pylist()) for k, t in uf.key_runs(iter(batches), ["k"])]
    assert runs[0] == ((1.0,), [1])
    assert len(runs) == 2 and math.isnan(runs[1][0][0]) and runs[1][1] == [2, 3, 4]


def _brute_fold(rows, fn):
    """Sequential fold per id in seq order, seeded by the first row."""
    out, state = [], {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        k = r["id"]
        state[k] = dict(r) if k not in state else fn(state[k], r)
        out.append((r["seq"], *state[k].values()))
    return sorted(out, key=lambda t: t[0])


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_folds_match_a_sequential_fold_with_null_keys_and_values(spark):
    # Made-up readings: null ids, null and NaN temperatures, one hot id.
    temps = [3.0, None, -1.5, float("nan"), 7.0, -0.0, None, 2.5]
    ids = ["hot", None, "hot", "cold", "hot", None, "hot", "x"]
    rows = [
        {"seq": i, "id": ids[i % len(ids)], "ts_ms": 1000 * i, "temperature": temps[(i * 3) % len(temps)]}
        for i in range(240)
    ]
    df = spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double")
    expected = _brute_fold(rows, user.keep_minimum)
    for associative, chunks in ((False, None), (True, 1), (True, 7), (True, 64)):
        got = sorted(rows_of(uf.running_fold(df, "id", "seq", user.keep_minimum, associative, chunks)),
                     key=lambda t: t[0])
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            assert g[0] == e[0] and all(_same(x, y) for x, y in zip(g[1:], e[1:])), (associative, chunks, g, e)


def test_only_keys_with_many_rows_are_folded_in_chunks(spark):
    # Made-up readings: a fifth of all rows have no id, the others are spread over sixty sensors.
    rows = [(n, None if n % 5 == 0 else f"s{n % 60}", n, float(n * 7 % 31) if n % 9 else None) for n in range(1500)]
    df = spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double")
    calls = spark.sparkContext.accumulator(0)

    def counted(state, row):
        calls.add(1)
        return user.keep_minimum(state, row)

    got = sorted(rows_of(uf.running_fold(df, "id", "seq", counted, associative=True, chunks=4)))
    assert got == sorted(rows_of(uf.running_fold(df, "id", "seq", user.keep_minimum)))
    # Rows without an id take part in two passes, all others in one.
    assert 1500 < calls.value < 1500 + 300 + 10


def test_accumulator_per_group_matches_plain_python(spark):
    rows = [(i % 5 if i % 11 else None, float(i % 13) - 6.0 if i % 7 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, temperature double").repartition(6)
    got = {r["k"]: (r["min_temp"], r["max_temp"]) for r in
           uf.aggregate_groups(df, ["k"], user.MinMaxAccumulator(), "min_temp double, max_temp double").collect()}
    want = {}
    for k, t in rows:
        lo, hi = want.get(k, (None, None))
        if t is not None:
            lo, hi = (t if lo is None else min(lo, t)), (t if hi is None else max(hi, t))
        want[k] = (lo, hi)
    assert got == want


class LongestRise:
    """Made up for the test: the most readings in a row that rise, per group."""

    def __init__(self):
        self.id, self.last, self.now, self.most = None, None, 0, 0

    def eval(self, row):
        rises = self.last is not None and row["temperature"] > self.last
        self.id, self.last, self.now = row["id"], row["temperature"], self.now + 1 if rises else 1
        self.most = max(self.most, self.now)

    def terminate(self):
        yield self.id, self.most


def test_table_function_gets_each_group_in_order(spark):
    rows = [(n, "ab"[n % 2] if n % 5 else None, float(n * 7 % 10)) for n in range(60)]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double").repartition(5)
    got = dict(rows_of(uf.rows_from_groups(df, LongestRise, "id string, most long", ["id"], ["seq"])))
    want = {}
    for key in {r[1] for r in rows}:
        values = [t for _, k, t in rows if k == key]
        runs = [1]
        for before, after in zip(values, values[1:]):
            runs.append(runs[-1] + 1 if after > before else 1)
        want[key] = max(runs)
    assert got == want


def test_larger_tables_get_more_tasks(spark, scratch):
    rows = spark.range(0, 4_000, 1, 5).selectExpr("id as seq", "cast(id % 3 as string) id", "id * 10 as ts_ms", "1.5D as temperature")
    found = uf.aggregate_windows(rows.union(rows.limit(7)), "id", "ts_ms", 5_000, user.MeanAccumulator(), "avg_temp double", delivery="seq")
    assert found.rdd.getNumPartitions() > 5 * uf.TASKS_PER_SPLIT
    assert {r["avg_temp"] for r in found.collect()} == {1.5} and found.count() == 3 * 8


def test_tasks_are_not_merged_into_large_ones(spark):
    rows = spark.range(0, 4_000, 1, 2).selectExpr("id as seq", "cast(id % 3 as string) id", "id * 10 as ts_ms", "1.5D as temperature")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        found = uf.process_windows(rows, "id", "ts_ms", 5_000, user.window_average,
                                   "id string, avg_temp double, window_start long, window_end long", delivery="seq")
        assert found.rdd.getNumPartitions() == 2 * uf.TASKS_PER_SPLIT
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
