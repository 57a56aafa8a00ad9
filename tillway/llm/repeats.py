"""Duplicate hash detection for corpora with several hashes per word.

Occurrences are packed many to a row and shuffled into buckets of bounded size. To avoid skew, a
hash that repeats within a task's buffer is grouped under a per-buffer salt, and only its first
occurrence is also sent under the unsalted hash. Even a hash that appears in every document
therefore adds just one entry per buffer to its bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillway.llm.arrays import mix64, concat_ranges, find_runs
from tillway.llm.tasks import (
    Columns,
    arrow_schema,
    to_record_batch,
    map_partition_chunks,
)
from tillway.plans.sizing import get_target_parallelism

_BUFFER_ENTRIES = 1 << 19
_ENTRIES_PER_BUCKET = 1 << 19
_ENTRY_BYTES = 24

Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """Occurrences of duplicate hashes, each paired with a source occurrence at or before it.

    Every occurrence of a duplicate hash is listed once or twice. All but the first in the corpus
    are listed at least once with a strictly earlier source, ordered by document id and position.
    """

    doc_id: np.ndarray
    place: np.ndarray
    source_id: np.ndarray
    source_place: np.ndarray


def find_repeats(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    max_occurrences: int,
    build_output: Callable[[Repeats], Columns],
    ddl: str,
) -> DataFrame:
    """Find duplicate hashes and return the rows that ``build_output`` produces for each bucket.

    Args:
        texts: Rows with ``doc_id``, binary ``text`` and any columns ``extract_occurrences`` needs.
        extract_occurrences: Returns the hash, document id and position of each occurrence in a chunk.
        max_occurrences: Approximate upper bound on total occurrences, used to size the buckets.
    """
    num_partitions = get_target_parallelism(texts.sparkSession)
    num_buckets = num_partitions * (
        max_occurrences // (num_partitions * _ENTRIES_PER_BUCKET) + 1
    )
    schema = arrow_schema(ddl)

    def assign_buckets(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for buffer_index, entries in enumerate(
            _buffer_entries(map(extract_occurrences, chunks))
        ):
            yield _packed(
                _salt_entries(entries, partition_id << 32 | buffer_index), num_buckets
            )

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        entries = _unpack_entries(bucket.column("entries").to_pylist())
        member_indices, first_indices, sizes = _group_duplicate_hashes(entries)
        sources = entries[np.repeat(first_indices, sizes)]
        repeats = Repeats(
            entries[member_indices, 1],
            entries[member_indices, 2],
            sources[:, 1],
            sources[:, 2],
        )
        return pa.Table.from_batches([to_record_batch(build_output(repeats), schema)])

    # Salts depend on buffer boundaries, so a retried task must read its rows in the same order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    bucketed = map_partition_chunks(
        sorted_texts, assign_buckets, "bucket int, entries binary"
    ).repartitionById(num_partitions, "bucket")
    return bucketed.groupBy("bucket").applyInArrow(find_bucket_repeats, ddl)


def _buffer_entries(occurrences: Iterator[Occurrences]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for hashes, doc_ids, positions in occurrences:
        buffer.append(np.column_stack([hashes.view(np.int64), doc_ids, positions]))
        count += len(hashes)
        if count >= _BUFFER_ENTRIES:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _group_duplicate_hashes(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group entries sharing a hash; return member indices, earliest-entry indices and group sizes."""
    order = np.argsort(entries[:, 0])
    starts, sizes = find_runs(entries[order, 0])
    member_indices = order[concat_ranges(starts[sizes > 1], sizes[sizes > 1])]
    sizes = sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes
    is_first = np.ones(len(member_indices), dtype=bool)
    for sort_key in (
        entries[member_indices, 1],
        entries[member_indices, 2],
        member_indices,
    ):
        candidates = np.where(is_first, sort_key, np.iinfo(np.int64).max)
        is_first &= sort_key == np.repeat(
            np.minimum.reduceat(candidates, starts), sizes
        )
    return member_indices, member_indices[is_first], sizes


def _salt_entries(entries: np.ndarray, salt: int) -> np.ndarray:
    member_indices, first_indices, _ = _group_duplicate_hashes(entries)
    salted = np.concatenate([entries, entries[first_indices]])
    salted[member_indices, 0] = mix64(
        mix64(entries[member_indices, 0]) + np.uint64(salt)
    ).view(np.int64)
    return salted


def _packed(entries: np.ndarray, buckets: int) -> Columns:
    bucket_ids = (entries[:, 0] % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    # Serialise by byte plane so that ids and positions compress well in Spark's shuffle.
    parts = np.split(entries[order].view(np.uint8), starts[1:])
    return bucket_ids[order[starts]].astype(np.int32), [
        part.T.tobytes() for part in parts
    ]


def _unpack_entries(parts: list[bytes]) -> np.ndarray:
    planes = [np.frombuffer(part, np.uint8).reshape(_ENTRY_BYTES, -1) for part in parts]
    return np.concatenate(planes, axis=1).T.copy().view(np.int64)
