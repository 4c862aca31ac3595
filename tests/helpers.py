"""Small tables built by the tests, written in the input-folder layout."""

import os
from itertools import accumulate

from ripple.sources.tables import SCHEMAS


def write_table(spark, folder, name, rows, files=1):
    """Write ``rows`` as ``<folder>/<name>.parquet`` (a single file, or a folder of ``files`` parts)."""
    df = spark.createDataFrame(rows, SCHEMAS[name])
    path = os.path.join(folder, f"{name}.parquet")
    if files == 1:
        tmp = path + ".tmp"
        df.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), path)
    else:
        df.repartition(files).write.parquet(path)
    return path


# Sensor readings covering a window boundary, negative values, an id that is a
# prefix of another, one-row windows and an empty window (made up for the tests).
FIXTURE_READINGS = [
    (1, "sensor_1", 11000, 3.0),
    (2, "sensor_2", 11000, -5.0),
    (3, "sensor_1", 12000, 9.0),
    (4, "sensor_3", 13000, 7.5),
    (5, "sensor_1", 14999, 0.0),
    (6, "sensor_1", 15000, 4.0),
    (7, "sensor_2", 16000, -8.0),
    (8, "sensor_10", 17000, 1.0),
    (9, "sensor_2", 18000, -2.0),
    (10, "sensor_1", 26000, 2.0),
]


def readings_rows(rows=FIXTURE_READINGS):
    """Full rows; each arrives when the latest event so far has happened."""
    arrival = accumulate((r[2] for r in rows), max)
    return [(seq, i, ts, t, at) for (seq, i, ts, t), at in zip(rows, arrival)]


def write_part(spark, folder, name, rows, number):
    """Write ``rows`` as one more file of the folder ``<folder>/<name>.parquet``."""
    part = os.path.join(folder, f"part-{number}-of-{name}")
    write_table(spark, part, name, rows)
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    os.rename(os.path.join(part, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet", f"part-{number}.parquet"))
