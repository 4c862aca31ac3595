"""Fixed-schema readers for tables and streams of readings, lines and records.

Each input is read with an explicit schema (no inference), so a file with an
unexpected layout fails loudly instead of silently changing column types.
Times are epoch milliseconds stored as ``long``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.session import is_folder

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

COLORS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("color", T.StringType())]
)

WEIGHTS_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("weight", T.IntegerType())]
)

AGES_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())]
)

SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "colors": COLORS_SCHEMA,
    "name_weights": WEIGHTS_SCHEMA,
    "name_ages": AGES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of parquet files with its fixed schema.

    ``folder`` may hold the single file ``<name>.parquet`` or a directory of
    that name holding many part files (new files are picked up as they land).
    A file source needs a directory, so a single file is read through its
    parent folder with a glob filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{folder}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_feed(
    spark: SparkSession, schema: T.StructType, source: str, options: Mapping[str, str] | None = None,
    path: str | None = None, stream: bool = False,
) -> DataFrame:
    """Read any source that Spark knows by name, as a table or as a stream, with its own options."""
    reader = (spark.readStream if stream else spark.read).format(source).options(**(options or {}))
    if source not in {"parquet", "json", "csv", "orc", "text", "xml", "avro"}:
        # Sources that are not files state their columns themselves.
        return reader.load(path) if path else reader.load()
    return reader.schema(schema).load(path)


def distinct_deliveries(df: DataFrame, key: str = "seq") -> DataFrame:
    """Drop repeated deliveries: rows sharing ``key`` are copies and count once.

    Copies are identical in every column, so grouping by ``key`` together with
    the string columns and keeping the first of the other columns is exact.
    Keeping strings in the grouping key lets Spark use its hash aggregate (a
    ``first`` over a string would force a sort-based one), and values pass
    through untouched (-0.0 and NaN stay as delivered, which a ``distinct``
    over float keys would normalise). The exchange is on ``key``, a delivery
    number, so it is evenly spread however skewed the sensor ids are.
    """
    strings = [f.name for f in df.schema.fields if f.name != key and isinstance(f.dataType, T.StringType)]
    others = [c for c in df.columns if c != key and c not in strings]
    if not others:
        return df.distinct()
    out = df.groupBy(key, *strings).agg(*[F.first(c).alias(c) for c in others])
    return out.select(*df.columns)
