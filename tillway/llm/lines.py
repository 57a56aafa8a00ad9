"""Cross-document line deduplication, using Bloom filters to reduce shuffle volume.

An initial scan stores the SHA-256 digest of each long line's key with its document id, so texts
are not read again until lines are removed. The first 64 bits of each digest pass through two
filters: a hash already in the seen-once filter is added to the seen-twice filter. Only digests
matching the latter are shuffled, to get exact document counts and pick the document that retains
each line.

Both filters are split into shards of bounded size. The number of seen-once shards scales with the
corpus, and they stay local to their tasks. The seen-twice shards are folded to fit the duplicate
lines before being broadcast, so unique lines add almost nothing to the broadcast size.

Common lines are usually few enough to broadcast their digests too and rewrite texts map-side. The
texts are shuffled, for a join with the digests to drop, only if the broadcast limit is exceeded.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, compress
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, length
from xxhash import xxh3_64_intdigest

from tillway.functions.measures import sum_or_zero
from tillway.llm import bloom
from tillway.llm.arrays import find_runs, unique_counts
from tillway.llm.frames import select_texts_with_id, left_join_lookup, text_bytes
from tillway.llm.tasks import (
    Columns,
    with_kernel_columns,
    arrow_schema,
    get_text_bytes,
    to_record_batch,
    map_partition_chunks,
)
from tillway.plans.sizing import MAX_BROADCAST_BYTES, get_target_parallelism
from tillway.plans.workspace import materialize_with_metrics

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_LINES_PER_SHARD = 1 << 23
_FILTER_CHUNK_BYTES = 16 << 20
_HASH_BYTES = _ID_BYTES = 8
_DIGEST_DTYPE = np.dtype("S32")
_SPLIT_DIGEST_DTYPE = np.dtype([("hash", np.uint64), ("rest", "V24")])
_ADDED_COLUMNS_SCHEMA = "n_lines long, n_dropped long, kept_text string"


class LineDigests(NamedTuple):
    """Digests of a corpus's long line keys, deduplicated per row and stored in 40 bytes each.

    Attributes:
        packed: One row per chunk of texts. ``hashes`` and ``rests`` hold the concatenated digest
            prefixes and suffixes, and ``doc_ids`` the corresponding document ids.
        lines: The number of digests.
    """

    packed: DataFrame
    lines: int


def remove_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_BROADCAST_BYTES,
    max_common_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines shared by at least ``min_documents`` documents from all but one of them.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace stripped from its
    ends and A-Z lowercased; keys shorter than ``min_chars`` code points are never removed. ``keep``
    selects whether the smallest or largest id retains all its occurrences of a common key. Adds
    ``n_lines`` (before removal), ``n_dropped`` and ``kept_text``.

    A null or empty text counts as one empty line. Rows with the same id count as one document, and
    rows with a null id are neither counted nor changed. If the duplicate filter needs more than
    ``max_filter_bytes``, more false positives are shuffled. If the common lines, at 40 bytes each,
    exceed ``max_common_bytes``, the texts are shuffled once. Neither limit affects the result.
    """
    if min_documents < 2:
        raise ValueError("a line is common only if at least two documents hold it")
    keep_agg = {"first": F.min, "last": F.max}[keep]
    candidates = find_duplicate_candidates(docs, min_chars, max_filter_bytes)
    doc_counts = candidates.groupBy("digest").agg(
        count_distinct("doc_id").alias("holders"), keep_agg("doc_id").alias("keeper")
    )
    common_lines, [n_common] = materialize_with_metrics(
        doc_counts.filter(col("holders") >= min_documents).drop("holders"), count("*")
    )
    if n_common * (_DIGEST_DTYPE.itemsize + _ID_BYTES) <= max_common_bytes:
        return _remove_lines_by_broadcast(docs, common_lines, min_chars)
    return _remove_lines_by_join(docs, common_lines, candidates)


def digest_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> LineDigests:
    """Scan the texts once and materialize the digests of long line keys in the shared folder."""

    def pack(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            rows, is_long, digests = _compute_line_keys(
                get_text_bytes(chunk), min_chars
            )
            rows, digests = _deduplicate_per_row(rows[is_long], digests)
            parts, doc_ids = (
                digests.view(_SPLIT_DIGEST_DTYPE),
                chunk.column("doc_id").to_numpy()[rows],
            )
            yield [
                [column.tobytes()] for column in (parts["hash"], parts["rest"], doc_ids)
            ]

    packed, [size] = materialize_with_metrics(
        map_partition_chunks(
            select_texts_with_id(docs),
            pack,
            "hashes binary, rests binary, doc_ids binary",
        ),
        sum_or_zero(length("hashes")),
    )
    # Each chunk of hashes emits one row per shard, so coalesce to get fewer, larger chunks.
    tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        size // _FILTER_CHUNK_BYTES + 1,
    )
    return LineDigests(packed.coalesce(tasks), size // _HASH_BYTES)


def find_duplicate_candidates(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    max_filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and key ``digest`` of lines in multiple rows, plus some false positives."""
    line_digests = digest_lines(docs, min_chars)
    shards = build_duplicate_filter(line_digests, min_chars, max_filter_bytes)
    packed_filter = np.frombuffer(b"".join(shards), np.uint8), np.array(
        [len(s) for s in shards]
    )
    seen_twice = docs.sparkSession.sparkContext.broadcast(packed_filter)

    def probe_filter(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            hashes = _unpack_column(chunk, "text", np.uint64)
            hits = np.flatnonzero(bloom.shards_might_contain(*seen_twice.value, hashes))
            digests = np.empty(len(hits), _SPLIT_DIGEST_DTYPE)
            digests["hash"] = hashes[hits]
            digests["rest"] = _unpack_column(
                chunk, "rests", _SPLIT_DIGEST_DTYPE["rest"]
            )[hits]
            # Use a void dtype because NumPy strings drop trailing zero bytes.
            yield _unpack_column(chunk, "doc_ids", np.int64)[hits], digests.view(
                "V32"
            ).tolist()

    packed = line_digests.packed.withColumnRenamed("hashes", "text")
    return map_partition_chunks(packed, probe_filter, "doc_id long, digest binary")


def build_duplicate_filter(
    docs: DataFrame | LineDigests,
    min_chars: int = MIN_CHARS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> list[bytes]:
    """Build a sharded Bloom filter of keys in multiple rows, using at most ``max_bytes`` in total.

    Accepts either documents or the output of ``digest_lines``.
    """
    if max_bytes < 1:
        raise ValueError("a filter needs at least one byte")
    packed, n_lines = (
        docs if isinstance(docs, LineDigests) else digest_lines(docs, min_chars)
    )
    spark = packed.sparkSession
    n_shards = min(
        max(get_target_parallelism(spark), n_lines // _LINES_PER_SHARD + 1), max_bytes
    )
    shard_ddl = "shard long, twice binary"
    shard_schema = arrow_schema(shard_ddl)

    def shard_hashes(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            hashes = _sort_and_cap_duplicates(_unpack_column(chunk, "text", np.uint64))
            shard_ids = bloom.assign_shards(hashes, n_shards)
            starts, counts = find_runs(shard_ids)
            yield shard_ids[starts], [
                hashes[i : i + n].tobytes() for i, n in zip(starts, counts)
            ]

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_once = bloom.empty(n_lines // n_shards + 1)
        seen_twice = seen_once.copy()
        for batch in batches:
            hashes, counts = unique_counts(_unpack_column(batch, "hashes", np.uint64))
            bloom.add(
                seen_twice,
                hashes[(counts > 1) | bloom.might_contain(seen_once, hashes)],
            )
            bloom.add(seen_once, hashes)
        folded = bloom.fold_filter(seen_twice, max_bytes // n_shards).tobytes()
        yield to_record_batch([batch.column("shard")[:1], [folded]], shard_schema)

    hashed = packed.select(col("hashes").alias("text"))
    sharded = map_partition_chunks(
        hashed, shard_hashes, "shard long, hashes binary", _FILTER_CHUNK_BYTES
    )
    filters = dict(
        sharded.groupBy("shard").applyInArrow(build_shard, shard_ddl).collect()
    )
    return [filters.get(shard, bytes(1)) for shard in range(n_shards)]


def _remove_lines_by_broadcast(
    docs: DataFrame, common_df: DataFrame, min_chars: int
) -> DataFrame:
    """Remove common lines using a sorted, broadcast lookup table of their digests."""
    table = common_df.toArrow().sort_by("digest")
    arrays = (
        table["digest"].to_numpy().astype(_DIGEST_DTYPE),
        table["keeper"].to_numpy(),
    )
    lookup = docs.sparkSession.sparkContext.broadcast(arrays)

    def rewrite(chunk: pa.RecordBatch) -> Columns:
        texts = get_text_bytes(chunk)
        rows, is_long, digests = _compute_line_keys(texts, min_chars)
        keep_mask = np.ones(len(rows), dtype=bool)
        keep_mask[is_long] = _compute_keep_mask(
            digests, chunk.column("doc_id").take(rows[is_long]), *lookup.value
        )
        starts, n_lines = find_runs(rows)
        n_dropped = np.bincount(rows[~keep_mask], minlength=len(texts))
        for row in np.flatnonzero(n_dropped).tolist():
            row_mask = keep_mask[starts[row] : starts[row] + n_lines[row]].tolist()
            texts[row] = b"\n".join(compress(texts[row].split(b"\n"), row_mask))
        return n_lines, n_dropped, _to_arrow_strings(texts)

    inputs = [text_bytes(), col("doc_id").cast("long").alias("doc_id")]
    return with_kernel_columns(docs, rewrite, _ADDED_COLUMNS_SCHEMA, inputs)


def _remove_lines_by_join(
    docs: DataFrame, common_df: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Remove common lines by joining each document to the digests to drop from it."""
    digests_to_drop = (
        candidates.join(common_df, "digest")
        .filter(col("doc_id") != col("keeper"))
        .groupBy("doc_id")
        .agg(collect_set("digest").alias("lost"))
    )

    def rewrite(chunk: pa.RecordBatch) -> Columns:
        pairs = zip(get_text_bytes(chunk), chunk.column("lost").to_pylist())
        return zip(*(_drop_lines(text, set(to_drop or ())) for text, to_drop in pairs))

    joined, lookup_col = left_join_lookup(docs, col("doc_id"), digests_to_drop)
    inputs = [text_bytes(), col(lookup_col)["lost"].alias("lost")]
    return with_kernel_columns(joined, rewrite, _ADDED_COLUMNS_SCHEMA, inputs).drop(
        lookup_col
    )


def _compute_line_keys(
    texts: list[bytes], min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's row index, a mask of long keys, and those keys' digests, in line order."""
    lines_per_text = [text.lower().split(b"\n") for text in texts]
    rows = np.repeat(
        np.arange(len(lines_per_text)), [len(lines) for lines in lines_per_text]
    )
    keys = list(map(bytes.strip, chain.from_iterable(lines_per_text)))
    lengths = np.fromiter(map(len, keys), np.int64, len(keys))
    # A code point takes 1-4 bytes, so only decode keys whose byte length is inconclusive.
    ambiguous = (lengths >= min_chars) & (lengths < 4 * min_chars)
    lengths[ambiguous] = [
        len(k.decode(errors="replace")) for k in compress(keys, ambiguous.tolist())
    ]
    is_long = lengths >= min_chars
    digests = b"".join([sha256(k).digest() for k in compress(keys, is_long.tolist())])
    return rows, is_long, np.frombuffer(digests, _DIGEST_DTYPE)


def _deduplicate_per_row(
    rows: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop duplicate (row, digest) pairs. ``rows`` must be in ascending order."""
    order = np.argsort(digests.view(_SPLIT_DIGEST_DTYPE)["hash"], kind="stable")
    rows, digests = rows[order], digests[order]
    is_new = np.ones(len(rows), dtype=bool)
    is_new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
    return rows[is_new], digests[is_new]


def _unpack_column(
    batch: pa.RecordBatch, name: str, dtype: type | np.dtype
) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype)


def _sort_and_cap_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Sort the hashes, keeping at most two of each, which is enough to detect duplicates."""
    unique_hashes, counts = unique_counts(hashes)
    return np.repeat(unique_hashes, np.minimum(counts, 2))


def _hash_line(line: bytes) -> bytes:
    return sha256(line.strip().lower()).digest()


def _compute_keep_mask(
    digests: np.ndarray, doc_ids: pa.Array, common: np.ndarray, keeper_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of keys that are not common, are in their keeper document or have a null id."""
    if not len(common):
        return np.ones(len(digests), dtype=bool)
    idx = np.minimum(np.searchsorted(common, digests), len(common) - 1)
    is_keeper = keeper_ids[idx] == doc_ids.fill_null(0).to_numpy()
    return (
        (common[idx] != digests)
        | is_keeper
        | doc_ids.is_null().to_numpy(zero_copy_only=False)
    )


def _to_arrow_strings(texts: list[bytes]) -> pa.Array:
    """Convert UTF-8 bytes to Arrow strings, decoding only if invalid bytes must be replaced."""
    try:
        return pa.array(texts, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _drop_lines(text: bytes, to_drop: set[bytes]) -> tuple[int, int, str]:
    lines = text.split(b"\n")
    kept_lines = (
        [line for line in lines if _hash_line(line) not in to_drop]
        if to_drop
        else lines
    )
    return (
        len(lines),
        len(lines) - len(kept_lines),
        b"\n".join(kept_lines).decode(errors="replace"),
    )
