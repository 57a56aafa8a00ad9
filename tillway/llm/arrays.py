"""Small NumPy building blocks for the work inside tasks."""

import numpy as np

# The multipliers of the SplitMix64 finalizer, and its odd increment.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into evenly spread 64-bit hashes."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def find_runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    is_start = np.ones(len(ordered), dtype=bool)
    is_start[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(ordered))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is far faster here than ``np.unique``'s hash table."""
    ordered = np.sort(values)
    is_new = np.ones(len(ordered), dtype=bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_new]


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    starts, counts = find_runs(ordered)
    return ordered[starts], counts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce every ``width`` consecutive values."""
    count = max(len(values) - width + 1, 0)
    reduced = values[:count].copy()
    for offset in range(1, width):
        combine(reduced, values[offset : offset + count], out=reduced)
    return reduced


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position on, as little-endian integers."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
