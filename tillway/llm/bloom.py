"""Bloom filters over 64-bit hashes, stored as byte arrays that can be folded to save space.

A filter's length is a power of two, so ORing its two halves produces a smaller filter that still
contains every hash. Large sets are sharded by hash, with one filter per shard.
"""

import numpy as np

from tillway.llm.arrays import mix64

_BYTES_PER_HASH = 2
_NUM_PROBES = 4
# At this fill ratio, the false positive rate is about 1 in 250.
_MAX_FILL_RATIO = 0.25


def empty(capacity: int) -> np.ndarray:
    """Create an empty filter sized for ``capacity`` hashes."""
    return np.zeros(
        1 << max(capacity * _BYTES_PER_HASH - 1, 0).bit_length(), dtype=np.uint8
    )


def add(bits: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashes to a filter in place."""
    byte_indices, masks = _probe_positions(hashes, len(bits))
    np.bitwise_or.at(bits, byte_indices.ravel(), masks.ravel())


def might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    byte_indices, masks = _probe_positions(hashes, len(bits))
    return (bits[byte_indices] & masks).all(axis=1)


def fold_filter(bits: np.ndarray, max_bytes: int) -> np.ndarray:
    """Shrink a filter as far as the fill ratio limit allows, or further to fit ``max_bytes``."""
    while len(bits) > 1:
        folded = np.bitwise_or(*np.split(bits, 2))
        fill_ratio = int.from_bytes(folded.tobytes(), "little").bit_count() / (
            8 * len(folded)
        )
        if fill_ratio > _MAX_FILL_RATIO and len(bits) <= max_bytes:
            break
        bits = folded
    return bits


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each hash. Sorted hashes produce sorted shard IDs."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_shards) >> shift).astype(np.int64)


def shards_might_contain(
    bits: np.ndarray, shard_sizes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Like ``might_contain``, but for concatenated per-shard filters of the given byte sizes."""
    shard_ids = assign_shards(hashes, len(shard_sizes))[:, None]
    byte_indices, masks = _probe_positions(hashes, shard_sizes[shard_ids])
    shard_offsets = np.cumsum(shard_sizes) - shard_sizes
    return (bits[shard_offsets[shard_ids] + byte_indices] & masks).all(axis=1)


def _probe_positions(
    hashes: np.ndarray, num_bytes: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte indices and bit masks to probe for each hash."""
    probe_hashes = mix64(
        hashes[:, None] + np.arange(_NUM_PROBES, dtype=np.uint64)
    ).view(np.int64)
    return (probe_hashes >> 3) & (num_bytes - 1), (1 << (probe_hashes & 7)).astype(
        np.uint8
    )
