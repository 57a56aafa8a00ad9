"""Pre-tokenization of texts into the words that a byte-level BPE encodes independently.

A word is a run of letters, numbers or other symbols, with an optional leading space; an English
contraction; or a run of whitespace, excluding its last character if another word follows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillway.llm.arrays import code_points

_SIGN, _LETTER, _NUMBER, _BLANK, _BREAK = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode whitespace. Excludes the four information separators that str.isspace() also accepts.
_WHITESPACE_CODE_POINTS = [
    point
    for point in range(0x3001)
    if chr(point).isspace() and not 0x1C <= point <= 0x1F
]


def split_words(texts: Sequence[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return all words as UTF-8, with a separator after each text, and the separators' indices."""
    joined = "\0".join([*texts, ""])
    points = code_points(joined)
    text_ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    categories = _classify_code_points(points)
    categories[text_ends] = _BREAK

    is_start = np.ones(len(points), dtype=bool)
    is_start[1:] = categories[1:] != categories[:-1]
    precedes_word = (categories[:-1] == _BLANK) & (categories[1:] < _BLANK)
    is_start[:-1] |= precedes_word
    is_start[1:] &= ~(precedes_word & (points[:-1] == ord(" ")))
    is_start[text_ends] = True
    _merge_contractions(points, is_start)

    encoded = joined.encode()
    is_start_byte = (np.frombuffer(encoded, np.uint8) & 0xC0) != 0x80
    is_start_byte[is_start_byte.copy()] = is_start
    offsets = np.append(np.flatnonzero(is_start_byte), len(encoded))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.flatnonzero(categories[is_start] == _BREAK)


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(points.max() + 1, dtype=np.uint8)
    lookup[points[points > 0x7F]] = lookup[:0x80] = 1
    unique_points = np.flatnonzero(lookup)
    chars = pa.array(map(chr, unique_points), pa.string())
    masks = [
        np.asarray(predicate(chars))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    ]
    masks.append(np.isin(unique_points, _WHITESPACE_CODE_POINTS))
    lookup[unique_points] = np.select(masks, [_LETTER, _NUMBER, _BLANK], _SIGN)
    return lookup[points]


def _merge_contractions(points: np.ndarray, is_start: np.ndarray) -> None:
    apostrophes = np.flatnonzero(is_start & (points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
