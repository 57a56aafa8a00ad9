"""Helpers for running Python kernels over documents in size-bounded Arrow chunks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillway.llm.frames import text_bytes, with_struct_fields

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the first column holds at most ``max_bytes`` plus one value."""
    for batch in batches:
        if batch.num_rows:
            lengths = pc.binary_length(batch.column(0)).to_numpy()
            offsets = np.cumsum(lengths, dtype=np.int64) - lengths
            bounds = [
                0,
                *(np.flatnonzero(np.diff(offsets // max_bytes)) + 1),
                batch.num_rows,
            ]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy or Arrow arrays. Empty input gives an empty batch."""
    columns = list(columns) or [[] for _ in schema]
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless the session already configures one.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def with_kernel_columns(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    inputs: Sequence[Column] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each chunk of rows and add its output columns, without a shuffle.

    The kernel receives only ``inputs`` (the text by default). The first input must be binary.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = arrow_schema(ddl)

    def apply_kernel(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays), chunk_bytes
        ):
            yield to_record_batch(kernel(chunk), schema).to_struct_array()

    result_struct = arrow_udf(apply_kernel, StructType.fromDDL(ddl))(
        struct(*(inputs or [text_bytes()]))
    )
    return with_struct_fields(docs, result_struct, schema.names)


def map_partition_chunks(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each partition's chunks and return its rows. ``text`` must be binary."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(split_batches(batches, chunk_bytes)):
            yield to_record_batch(columns, schema)

    other_cols = [name for name in df.columns if name != "text"]
    return df.select("text", *other_cols).mapInArrow(apply_kernel, ddl)


def get_text_bytes(chunk: pa.RecordBatch) -> list[bytes]:
    """Return a chunk's texts as UTF-8 bytes."""
    return chunk.column("text").to_pylist()


def decode_texts(chunk: pa.RecordBatch) -> list[str]:
    """Decode a chunk's texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in get_text_bytes(chunk)]
