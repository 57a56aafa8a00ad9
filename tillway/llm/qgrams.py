"""Approximate search for benchmark passages using a q-gram filter followed by banded alignment.

If a passage of n characters occurs with at most k edits, then at least n + 1 - q (k + 1) of its
q-grams occur unchanged, on at most k + 1 adjacent diagonals. Counting shared q-grams in
overlapping bands of diagonals therefore has no false negatives and few false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillway.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    sliding_uint64_view,
    concat_ranges,
    find_runs,
    unique_counts,
)

_PASSAGES_PER_STRIP = 16
_SLAB_CHARS = 1 << 16
_MAX_SLAB_HITS = 1 << 20
_REGIONS_AT_ONCE = 2048
# Normalized text contains no line feeds, so runs of them can safely separate texts.
_SEPARATOR = "\n"


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a benchmark passage in a document.

    Attributes:
        passage_chars: Length of the passages an item is split into. Shorter items are not split.
        stride: Offset between passage starts. The last passage is aligned to the end of the item.
        edit_percent: Maximum edit distance as a percentage of passage length, rounded down.
        min_chars: Minimum item length. Shorter items would match by chance and are skipped.
        q: The filter's q-gram length, at most 8. Does not affect the results.
    """

    passage_chars: int = 64
    stride: int = 16
    edit_percent: int = 10
    min_chars: int = 32
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            not 1 <= self.q <= 8
            or not len(lengths)
            or self.shared_grams(lengths).min() < 1
        ):
            raise ValueError(
                "the edits could spoil every q-gram; lower q or edit_percent"
            )

    def edits(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return length * self.edit_percent // 100

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a passage shares with any valid match."""
        return length + 1 - self.q * (self.edits(length) + 1)


def normalize(text: str) -> str:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    return " ".join(text.lower().split())


class PassageIndex:
    """Inverted index from q-grams to strips (groups of consecutive passages of a benchmark item)."""

    def __init__(self, items: Sequence[str], rules: MatchRules) -> None:
        self._rules = rules
        self._edits = rules.edits(rules.passage_chars)
        self._bin_shift = self._edits.bit_length()
        texts = [normalize(item) for item in items]
        self.item_chars = np.array([len(text) for text in texts], dtype=np.int64)
        self._chars = code_points(
            "".join(texts) + _SEPARATOR * (rules.passage_chars + 8)
        )

        lengths = np.minimum(self.item_chars, rules.passage_chars)
        max_start = self.item_chars - lengths
        counts = np.where(
            self.item_chars >= rules.min_chars, -(-max_start // rules.stride) + 1, 0
        )
        idx = concat_ranges(np.zeros_like(counts), counts)
        self._item = np.repeat(np.arange(len(texts)), counts)
        self._length = lengths[self._item]
        item_start = np.cumsum(self.item_chars) - self.item_chars
        self._start = item_start[self._item] + np.minimum(
            idx * rules.stride, max_start[self._item]
        )

        self._strip_first = np.flatnonzero(idx % _PASSAGES_PER_STRIP == 0)
        self._strip_passages = np.diff(self._strip_first, append=len(idx))
        self._strip_needs = rules.shared_grams(self._length[self._strip_first])
        self._strip_chars = rules.passage_chars + rules.stride * _PASSAGES_PER_STRIP
        self._index_strips()

    def _index_strips(self) -> None:
        starts = self._start[self._strip_first]
        last = self._strip_first + self._strip_passages - 1
        n_grams = self._start[last] + self._length[last] - starts - self._rules.q + 1
        self._slot_bits = min(max(int(n_grams.sum()).bit_length() + 4, 10), 23)
        slots = self._slots(self._chars)[concat_ranges(starts, n_grams)]
        order = np.argsort(slots, kind="stable")
        self._posted_strip = np.repeat(np.arange(len(starts), dtype=np.int32), n_grams)[
            order
        ]
        self._posted_offset = concat_ranges(np.zeros_like(n_grams), n_grams).astype(
            np.int32
        )[order]
        slot_counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = slot_counts > 0
        self._slot_start = np.concatenate([[0], np.cumsum(slot_counts)]).astype(
            np.int32
        )

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions only add false positives."""
        grams = sliding_uint64_view(chars.astype(np.uint8)) << np.uint64(
            64 - 8 * self._rules.q
        )
        grams *= GOLDEN_RATIO_64
        grams >>= np.uint64(64 - self._slot_bits)
        return grams.view(np.int64)

    def search(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return text index, item index, matched characters and minimum edits per matching pair."""
        normalized = [normalize(text) for text in texts]
        gap = _SEPARATOR * (2 * self._edits + 1)
        padding = _SEPARATOR * (2 * self._strip_chars + 8)
        chars = code_points(padding + gap.join(normalized) + padding)
        text_ends = len(padding) + np.cumsum(
            [len(text) + len(gap) for text in normalized]
        )

        regions = np.unique(np.concatenate(list(self._regions(chars))), axis=0)
        batches = np.split(
            regions, range(_REGIONS_AT_ONCE, len(regions), _REGIONS_AT_ONCE)
        )
        passage, end, edits = np.hstack(
            [self._align(chars, *batch.T) for batch in batches]
        )
        text = np.searchsorted(text_ends, end + self._edits)

        order = np.lexsort((passage, text))
        text, passage, edits = text[order], passage[order], edits[order]
        starts, _ = find_runs(text * len(self.item_chars) + self._item[passage])
        new_chars = np.minimum(
            np.diff(self._start[passage], prepend=0), self._length[passage]
        )
        new_chars[starts] = self._length[passage[starts]]
        matched = np.add.reduceat(new_chars, starts)
        min_edits = np.minimum.reduceat(edits, starts)
        return text[starts], self._item[passage[starts]], matched, min_edits

    def _regions(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Scan overlapping chunks, yielding (strip, lowest diagonal) for bands with enough hits."""
        overlap = self._rules.passage_chars + self._edits + 8
        chunks = [(start, _SLAB_CHARS) for start in range(0, len(chars), _SLAB_CHARS)]
        while chunks:
            start, size = chunks.pop()
            slots = self._slots(chars[start : start + size + overlap])
            positions = np.flatnonzero(self._occupied[slots])
            slots = slots[positions]
            slot_starts = self._slot_start[slots]
            counts = self._slot_start[slots + 1] - slot_starts
            if counts.sum() > _MAX_SLAB_HITS and size > overlap:
                chunks += [(start, size // 2), (start + size // 2, size // 2)]
                continue

            postings = concat_ranges(slot_starts, counts)
            diagonals = np.repeat(positions + self._strip_chars, counts)
            diagonals -= self._posted_offset[postings]
            keys = self._posted_strip[postings].astype(np.int64) << 32
            bins, hits = unique_counts(keys | diagonals >> self._bin_shift)
            # Each band spans two adjacent bins, so bands overlap by more than the edit budget.
            hits[:-1] += hits[1:] * (np.diff(bins) == 1)
            bands = bins[hits >= self._strip_needs[bins >> 32]]
            min_diagonals = (
                ((bands & 0xFFFFFFFF) << self._bin_shift) - self._strip_chars + start
            )
            yield np.column_stack([bands >> 32, min_diagonals])

    def _align(
        self, chars: np.ndarray, strips: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the passage index, end offset in ``chars`` and edit distance of in-band matches.

        Computes the banded edit-distance tables one row at a time, vectorized across passages, and
        prunes passages as soon as they exceed their edit budget.
        """
        counts = self._strip_passages[strips]
        first = self._strip_first[strips]
        passage = concat_ranges(first, counts)
        origin = np.repeat(diagonals - self._start[first] - self._edits, counts)
        origin += self._start[passage]
        band = np.arange((1 << self._bin_shift) + 2 * self._edits)[:, None]
        costs = np.zeros((len(band), len(passage)), dtype=np.int16)
        matches = [np.zeros((3, 0), dtype=np.int64)]
        row = 0
        while len(passage):
            expected = self._chars[self._start[passage] + row]
            next_costs = costs + (
                chars.take(origin + row + band, mode="clip") != expected
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for shift in (1 << power for power in range(self._bin_shift)):
                np.minimum(
                    next_costs[shift:],
                    next_costs[:-shift] + shift,
                    out=next_costs[shift:],
                )
            costs, row = next_costs, row + 1
            min_costs = costs.min(axis=0)
            length = self._length[passage]
            within_budget = min_costs <= self._rules.edits(length)
            done = within_budget & (length == row)
            active = within_budget & (length > row)
            if done.any():
                ends = origin[done] + row + costs[:, done].argmin(axis=0)
                matches.append(np.stack([passage[done], ends, min_costs[done]]))
            if not active.all():
                passage = passage[active]
                origin = origin[active]
                costs = costs[:, active]
        return np.hstack(matches)
