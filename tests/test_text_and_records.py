"""Hand-worked lines, colours, weights and ages."""

import pytest

from ripple.operators import rolling
from ripple.operators import user_functions as uf
from ripple.plans import records, text, user
from tests.conftest import rows_of
from tests.helpers import write_table

LINES = [(1, 0, 0, "rain again"), (2, 4999, 4999, "again and again"), (3, 5000, 5000, "sun after rain")]


@pytest.fixture()
def lines_folder(spark, scratch):
    write_table(spark, scratch, "text_lines", LINES)
    return scratch


def test_running_word_count_emits_every_token(spark, lines_folder):
    got = sorted(rows_of(text.running_word_count(spark, lines_folder)))
    assert got == [
        (1, 0, "rain", 1), (1, 1, "again", 1), (2, 0, "again", 2), (2, 1, "and", 1), (2, 2, "again", 3),
        (3, 0, "sun", 1), (3, 1, "after", 1), (3, 2, "rain", 2),
    ]


def test_running_word_count_is_chunk_independent(spark, scratch):
    rows = [(i, i * 10, i * 10, " ".join(["w%d" % (j % 3) for j in range(i % 5)]) + (" " if i % 4 == 0 else ""))
            for i in range(200)]
    write_table(spark, scratch, "text_lines", rows + rows[:7])
    toks = text.line_tokens(spark, scratch)
    from ripple.operators.rolling import Running, running_aggregates

    one = sorted(rows_of(running_aggregates(toks, ["word"], ["line_id", "pos"], [Running("c", "count")], chunks=1)))
    many = sorted(rows_of(running_aggregates(toks, ["word"], ["line_id", "pos"], [Running("c", "count")], chunks=13)))
    assert one == many


def test_windowed_word_count(spark, lines_folder):
    got = sorted(rows_of(text.windowed_word_count(spark, lines_folder)))
    assert got == sorted([("rain", 1), ("again", 3), ("and", 1), ("sun", 1), ("after", 1), ("rain", 1)])
    totals = sorted(rows_of(text.final_word_totals(spark, lines_folder)))
    assert totals == [("after", 1), ("again", 3), ("and", 1), ("rain", 2), ("sun", 1)]


def test_top_words_ties_by_code_point(spark, scratch):
    write_table(spark, scratch, "text_lines", [(1, 0, 0, "b a B  a b é"), (2, 10, 10, "")])
    got = rows_of(text.top_words_per_hour(spark, scratch))
    assert got == [(0, 1, "a", 2), (0, 2, "b", 2), (0, 3, "B", 1), (0, 4, "é", 1)]


COLOURS = [(1, "white"), (2, "black"), (3, "gray"), (4, "White"), (5, " black"), (6, None), (7, ""), (8, "black")]


def test_colours(spark, scratch):
    write_table(spark, scratch, "colors", COLOURS + [(1, "white")])
    got = sorted(rows_of(records.colour_replicate(spark, scratch)))
    assert got == [(1, "white"), (1, "white"), (2, "black"), (2, "black"), (8, "black"), (8, "black")]
    assert sorted(rows_of(records.colour_copy_counts(spark, scratch))) == [("black", 4), ("white", 2)]
    assert sorted(rows_of(user.udtf_colour_copies(spark, scratch))) == got


@pytest.fixture()
def people(spark, scratch):
    write_table(spark, scratch, "name_weights", [("mira", 118), ("tomas", 152), (None, -3)])
    write_table(spark, scratch, "name_ages", [("mira", 27), ("tomas", 61), ("ilse", 8), ("x", None)])
    return scratch


def test_co_map_and_co_flatmap_keep_unmatched(spark, people):
    co_map = sorted(rows_of(records.co_map_weight_age(spark, people)))
    assert co_map == sorted([
        ("weight", "mira的体重是118斤"), ("weight", "tomas的体重是152斤"), ("weight", "null的体重是-3斤"),
        ("age", "mira的年龄是27岁"), ("age", "tomas的年龄是61岁"), ("age", "ilse的年龄是8岁"),
        ("age", "x的年龄是null岁"),
    ])
    flat = rows_of(records.co_flatmap_weight_age(spark, people))
    assert len(flat) == 2 * 3 + 4 and flat.count(("weight", "mira的体重是118斤")) == 2
    assert sorted(rows_of(user.udf_co_functions(spark, people))) == co_map
    connected = rows_of(records.connect_keyed(spark, people))
    assert ("ilse", "age", None, 8) in connected and len(connected) == 7


def test_profiles_cover_names_of_either_side(spark, people):
    got = sorted(rows_of(records.weight_age_by_name(spark, people)), key=str)
    assert got == sorted([
        ("mira", 118, 118, 27, 27), ("tomas", 152, 152, 61, 61), ("ilse", None, None, 8, 8),
        ("x", None, None, None, None), (None, -3, -3, None, None),
    ], key=str)


def test_lifecycle_runs_setup_before_and_teardown_after(spark, scratch):
    write_table(spark, scratch, "text_lines", LINES * 3)
    opened = spark.sparkContext.accumulator(0)
    closed = spark.sparkContext.accumulator(0)
    seen_open = spark.sparkContext.accumulator(0)

    def setup():
        opened.add(1)
        return user.TaskResource()

    def teardown(resource):
        closed.add(1)
        resource.close()

    def label(row, resource):
        seen_open.add(1 if resource.open else 0)
        return user.label_line(row, resource)

    df = spark.read.parquet(f"{scratch}/text_lines.parquet").repartition(3)
    out = rows_of(uf.map_with_lifecycle(df, label, "line_id long, task string", setup, teardown))
    assert len(out) == 9 and all(t for _, t in out)
    assert seen_open.value == 9
    assert opened.value == closed.value == 3
    assert len({t for _, t in out}) == 3
    assert text.tokenize_lines(spark, scratch).count() == 8
    assert user.lifecycle_task_map(spark, scratch).count() == 9


def test_sequential_and_chunked_folds_agree(spark, scratch):
    rows = [(i, "s%d" % (i % 3), i * 7, float((i * 37) % 11) - 5.0, i) for i in range(300)]
    write_table(spark, scratch, "sensor_readings", rows)
    df = spark.read.parquet(f"{scratch}/sensor_readings.parquet").select("seq", "id", "ts_ms", "temperature")
    seq = sorted(rows_of(uf.running_fold(df, "id", "seq", user.keep_minimum, associative=False)))
    par = sorted(rows_of(uf.running_fold(df, "id", "seq", user.keep_minimum, associative=True, chunks=9)))
    assert seq == par


@pytest.mark.parametrize("associative", [False, True])
def test_running_values_go_on_from_earlier_rows(spark, associative):
    # Made-up readings: "a" and null have rows before and after the cut, "b" only after it.
    rows = [(1, "a", 10, 5.0), (2, None, 20, 2.0), (3, "a", 30, None), (4, "a", 40, 7.0), (5, None, 50, 1.0), (6, "b", 60, 3.0), (7, "b", 70, 4.0)]
    every = spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double")
    first, rest = every.where("seq <= 3").coalesce(1), every.where("seq > 3").coalesce(1)

    def folds(df, earlier=None):
        return uf.running_fold(df, "id", "seq", user.keep_minimum, associative, 2, earlier=earlier)

    last = folds(first).where("_order > 1").drop("_order")
    assert sorted(rows_of(folds(rest, last))) == sorted(rows_of(folds(every).where("_order > 3")))

    measures = [rolling.Running("n", "count", "temperature"), rolling.Running("low", "min", "temperature"), rolling.Running("at", "first", "ts_ms")]

    def values(df, earlier=None):
        return rolling.running_aggregates(df, ["id"], ["seq"], measures, 2, earlier=earlier).select("seq", "id", "n", "low", "at")

    assert sorted(rows_of(values(rest, values(first).where("seq > 1")))) == sorted(rows_of(values(every).where("seq > 3")))
