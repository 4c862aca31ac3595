"""A source of readings written in Python: parquet files, served in blocks of rows.

It shows what a source of one's own needs: a name, its columns, partitions that
several tasks read at a time, and positions at which a stream can go on. Register
it with ``spark.dataSource.register(ReadingFiles)`` and read it as ``reading_files``
with the option ``path``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ripple.sources.tables import READINGS_SCHEMA

ROWS = 50_000


@dataclass
class Block(InputPartition):
    """Some row groups' worth of one file: ``rows`` rows from ``first``."""

    file: str
    first: int
    rows: int


def located(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


def blocks(path: str) -> list[Block]:
    """Blocks of all files of ``path`` (a file or a folder) in the order of names. New files must sort last."""
    system, found = located(path)
    info = system.get_file_info(found)
    files = [found]
    if info.type == pyarrow.fs.FileType.Directory:
        files = sorted(f.path for f in system.get_file_info(pyarrow.fs.FileSelector(found)) if f.path.endswith(".parquet"))
    out = []
    for file in files:
        with system.open_input_file(file) as opened:
            rows = pq.ParquetFile(opened).metadata.num_rows
        out += [Block(file, first, min(ROWS, rows - first)) for first in range(0, rows, ROWS)]
    return out


def rows_of(path: str, block: Block) -> Iterator[pa.RecordBatch]:
    system, _ = located(path)
    with system.open_input_file(block.file) as opened:
        at = 0
        for batch in pq.ParquetFile(opened).iter_batches(ROWS, columns=READINGS_SCHEMA.names):
            first, end = max(block.first - at, 0), min(block.first + block.rows - at, len(batch))
            if first < end:
                yield batch.slice(first, end - first)
            at += len(batch)
            if at >= block.first + block.rows:
                return


class ReadingFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "reading_files"

    def schema(self) -> StructType:
        return READINGS_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return TableReader(self.options["path"])

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return StreamReader(self.options["path"])


class TableReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Block]:
        return blocks(self.path)

    def read(self, partition: Block) -> Iterator[pa.RecordBatch]:
        return rows_of(self.path, partition)


class StreamReader(DataSourceStreamReader):
    """The position is the number of blocks read so far."""

    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {"blocks": 0}

    def latestOffset(self) -> dict:
        return {"blocks": len(blocks(self.path))}

    def partitions(self, start: dict, end: dict) -> list[Block]:
        return blocks(self.path)[start["blocks"] : end["blocks"]]

    def read(self, partition: Block) -> Iterator[pa.RecordBatch]:
        return rows_of(self.path, partition)
