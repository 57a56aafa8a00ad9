"""Test that folded and sharded Bloom filters have no false negatives and few false positives."""

import numpy as np
import pytest

from tillway.llm import bloom


def random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def build_bloom_filter(hashes: np.ndarray, capacity: int) -> np.ndarray:
    bits = bloom.empty(capacity)
    bloom.add(bits, hashes)
    return bits


@pytest.mark.parametrize("max_bytes", [1, 3, 100, 1 << 20])
def test_folded_filter_has_no_false_negatives(max_bytes):
    hashes = random_hashes(0, 5000)
    bits = bloom.fold_filter(build_bloom_filter(hashes, 100_000), max_bytes)
    assert len(bits) <= max_bytes and bloom.might_contain(bits, hashes).all()


def test_folded_filter_is_compact_with_low_false_positive_rate():
    bits = bloom.fold_filter(
        build_bloom_filter(random_hashes(0, 5000), 1_000_000), 1 << 30
    )
    assert (
        len(bits) <= 4 * 5000
        and bloom.might_contain(bits, random_hashes(1, 100_000)).mean() < 0.005
    )


def test_empty_filter_folds_to_one_byte_and_matches_nothing():
    bits = bloom.fold_filter(bloom.empty(1000), 1000)
    assert len(bits) == 1 and not bloom.might_contain(bits, random_hashes(0, 100)).any()


def test_membership_lookup_supports_shards_of_different_sizes():
    boundary_hashes = np.array([0, 2**64 - 1], dtype=np.uint64)
    hashes = np.concatenate(
        [random_hashes(0, 700), random_hashes(1, 5000) // 7, boundary_hashes]
    )
    shard_ids = bloom.assign_shards(hashes, 7)
    shards = [
        bloom.fold_filter(build_bloom_filter(hashes[shard_ids == i], 10_000), 1 << 20)
        for i in range(7)
    ]
    bits = np.concatenate(shards)
    sizes = np.array([len(shard) for shard in shards])

    assert len(set(sizes)) > 1 and bloom.shards_might_contain(bits, sizes, hashes).all()
    assert (
        bloom.shards_might_contain(bits, sizes, random_hashes(2, 100_000)).mean()
        < 0.005
    )
