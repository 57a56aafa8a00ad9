"""Vectorized tokenization and hashing for a chunk of texts, avoiding a Python object per word.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tillway.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64_view,
    sliding_reduce,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """The words of a chunk of UTF-8 texts, indexed consecutively across texts.

    Attributes:
        data: The concatenated bytes, with spaces around each text.
        starts, lengths: The byte offset and length of each word in ``data``.
        hashes: A 64-bit hash of each word.
        owner: The index of the text that contains each word.
        first, counts: The first word index and word count of each text.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        buffer = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(buffer, np.uint8)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_bounds[::2]
        self.lengths = word_bounds[1::2] - word_bounds[::2]
        self.hashes = _hash_words(buffer, self.starts, self.lengths)

        text_bounds = np.searchsorted(
            self.starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.first = text_bounds[:-1]
        self.counts = np.diff(text_bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        num_ngrams = max(len(self.hashes) - width + 1, 0)
        ngram_hashes = np.zeros(num_ngrams, dtype=np.uint64)
        for offset in range(width):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += self.hashes[offset : offset + num_ngrams]
        return mix64(ngram_hashes)

    def inside(self, width: int) -> np.ndarray:
        """Return a mask of the n-grams that do not cross a text boundary."""
        end_text_ids = self.owner[width - 1 :]
        return self.owner[: len(end_text_ids)] == end_text_ids

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        starts = np.flatnonzero(self.inside(width))
        keys = self.windows(width)[starts] + self.owner[starts].astype(np.uint64)
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        start_mask = np.zeros(len(self.hashes) + width - 1, dtype=bool)
        start_mask[
            starts[order[np.concatenate([duplicates, duplicates + 1])]] + width - 1
        ] = True
        return sliding_reduce(np.logical_or, start_mask, width)

    def count(self, selected: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.owner[selected], minlength=len(self.counts))


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = sliding_uint64_view(buffer)
    hashes = mix64(
        mix64(lengths) ^ (uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            buffer[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def count_bytes(texts: Sequence[bytes], byte_values: bytes) -> np.ndarray:
    """Count the bytes in each text that match any of ``byte_values``."""
    return np.array(
        [len(text) - len(text.translate(None, byte_values)) for text in texts], np.int64
    )
