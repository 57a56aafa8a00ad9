"""Helpers for creating small test DataFrames and files."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_mtime_counter = count(1_800_000_000)


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples. Naive timestamps are interpreted as UTC."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def _set_next_mtime(path: Path) -> None:
    """Assign a strictly increasing mtime, since streaming sources process files in mtime order."""
    mtime = next(_mtime_counter)
    os.utime(path, (mtime, mtime))


def write_rows(path: Path, schema: StructType, rows: list[tuple]) -> None:
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    _set_next_mtime(path)


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    _set_next_mtime(path)


def backdate(path: Path, days: int) -> None:
    """Move a file's modification time back by ``days`` days."""
    mtime = path.stat().st_mtime - days * 86_400
    os.utime(path, (mtime, mtime))


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return the paths of a table's Parquet data files, relative to ``table_dir``."""
    files = (
        path.relative_to(table_dir)
        for path in Path(table_dir).rglob("*.parquet")
        if path.is_file()
    )
    return {
        str(path) for path in files if not any(part[0] in "._" for part in path.parts)
    }
