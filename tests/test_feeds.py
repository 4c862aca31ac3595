"""Feeds of readings: the same rows as a table, as a stream, and as a stream with a restart."""

import os

import pytest

from ripple.plans.streams import readings_feed
from ripple.sources import reading_files
from ripple.sources.reading_files import ReadingFiles
from tests.compare import multiset_diff
from tests.conftest import rows_of
from tests.helpers import readings_rows, write_part

# Made-up readings with values that formats tend to change.
ODD = [(1, " Sensor\t1 ", 0, -0.0), (2, None, 1, None), (3, "\u6e29\u5ea6", 2, float("nan")), (4, "a", 3, float("-inf")), (4, "a", 3, float("-inf")),
       (5, "", 4, 0.1 + 0.2)]


@pytest.mark.parametrize("source", ["json", "orc", "reading_files"])
def test_feeds_give_every_row_unchanged(spark, scratch, source):
    table, work = os.path.join(scratch, "in", "sensor_readings.parquet"), os.path.join(scratch, "work")
    spark.dataSource.register(ReadingFiles)
    rows = readings_rows(ODD)
    found = []
    for n, part in enumerate((rows[:3], rows[3:])):
        write_part(spark, os.path.join(scratch, "in"), "sensor_readings", part, n)
        path, options = table, {"path": table}
        if source != "reading_files":
            path, options = os.path.join(scratch, source), {}
            spark.createDataFrame(part, "seq long, id string, ts_ms long, temperature double, arrival_ms long").write.mode("append").format(source).save(path)
        feed = (source, options, None if source == "reading_files" else path)
        found = rows_of(readings_feed(spark, *feed, stream=True, workdir=work))
    assert multiset_diff(found, rows) is None
    assert sum(str(r[3]) == "-0.0" for r in found) == 1
    assert multiset_diff(rows_of(readings_feed(spark, *feed)), rows) is None


def test_a_file_is_read_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(reading_files, "ROWS", 4)
    write_part(spark, scratch, "sensor_readings", readings_rows(), 0)
    path = os.path.join(scratch, "sensor_readings.parquet")
    found = reading_files.blocks(path)
    assert [b.rows for b in found] == [4, 4, 2]
    assert [r["seq"] for b in found for batch in reading_files.rows_of(path, b) for r in batch.to_pylist()] == list(range(1, 11))
