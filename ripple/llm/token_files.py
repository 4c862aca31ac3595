"""Token counts of the documents in flat token files.

Such a file holds nothing but token ids of a fixed width; a certain id ends each
document, and there is no index. Blocks of the files are searched for that id in
parallel. A document may begin in one block and end in another, so a prefix scan
over the blocks of each file then supplies how many documents ended before a
block, and where the last of them did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ripple.llm.tables import stored

BLOCK_BYTES = 16 << 20
TASK_BYTES = 64 << 20


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))


def separators(batches: Iterator[pa.RecordBatch], end: int, width: int) -> Iterator[pa.RecordBatch]:
    """For each block: the positions in its file of the ids that end a document.

    A file's last document counts as ended after the last id, if no id ends it.
    """
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            system, path = located(row["file"])
            with system.open_input_file(path) as source:
                ids = np.frombuffer(source.read_at(row["size"], row["begin"]), f"<u{width}")
            at = np.flatnonzero(ids == end)
            if row["last"] and len(ids) and ids[-1] != end:
                at = np.append(at, len(ids))
            found.append(at + row["begin"] // width)
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("begin"), pa.array(found, pa.list_(pa.int64()))], ["file", "begin", "ends"]
        )


def count_tokens(
    spark: SparkSession, folder: str, end: int, width: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokens of every document in the flat token files of ``folder``.

    ``end`` is the id that ends a document, ``width`` the bytes of an id
    (unsigned, little-endian). Returns file, document (its number in the file,
    from 0), start (ids before it in the file) and n_tokens without the end id.
    Empty documents have 0 tokens; an empty file has no rows; bytes after the
    last whole id are ignored.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).cast("long").alias("ids")
    ).where("ids > 0")
    step = max(1, block_bytes // width)
    total = (files.agg(F.sum("ids")).first()[0] or 0) * width
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(step).cast("long")))
    blocks = files.withColumn("first", first).select(
        "file",
        (F.col("first") * width).alias("begin"),
        (F.least(F.lit(step), F.col("ids") - F.col("first")) * width).alias("size"),
        (F.col("first") + step >= F.col("ids")).alias("last"),
    )
    searched = stored(
        blocks.repartition(int(tasks)).mapInArrow(
            lambda batches: separators(batches, end, width), "file string, begin long, ends array<long>"
        ),
        "separators",
    )
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    scan = searched.select("file", "begin", F.size("ends").alias("n"), F.array_max("ends").alias("final")).select(
        "file",
        "begin",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("final").over(earlier), F.lit(-1)) + 1).alias("open"),
    )
    starts = F.concat(F.array("open"), F.transform("ends", lambda at: at + 1))
    pairs = F.arrays_zip(F.col("ends").alias("end"), F.slice(starts, 1, F.size("ends")).alias("start"))
    rows = searched.join(scan, ["file", "begin"]).select("file", "before", F.posexplode(pairs).alias("place", "at"))
    return rows.select(
        "file",
        (F.col("before") + F.col("place")).alias("document"),
        F.col("at.start").alias("start"),
        (F.col("at.end") - F.col("at.start")).alias("n_tokens"),
    )
