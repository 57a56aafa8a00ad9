"""Heuristic labelling functions for weak supervision of text quality.

Each function votes good, votes junk or abstains. Their votes can overlap and conflict.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillway.llm.arrays import unique_counts
from tillway.llm.quality_rules import (
    REPEAT_NGRAM_SIZE,
    SYMBOLS,
    WORD_CHAR_BYTES,
    count_duplicate_lines,
)
from tillway.llm.words import TokenizedTexts, count_bytes

JUNK, ABSTAIN, GOOD = 0, 1, 2

# Very common function words of English, German, French and Spanish.
_STOP_WORDS = b"""the of and to a in is that it with der die das und ist nicht mit von den
    de la le les et des un une en que el los las y se con"""


@dataclass(frozen=True)
class LabellingFunction:
    """Votes junk if a signal is outside ``tolerated``, good if inside ``typical``, else abstains."""

    signal: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] = (math.inf, math.inf)

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return ``JUNK``, ``GOOD`` or ``ABSTAIN`` for each signal value."""
        is_junk = (values < self.tolerated[0]) | (values > self.tolerated[1])
        is_good = (values >= self.typical[0]) & (values <= self.typical[1])
        return np.where(is_junk, JUNK, np.where(is_good, GOOD, ABSTAIN))


LABELLING_FUNCTIONS = (
    LabellingFunction("words", tolerated=(3, math.inf)),
    LabellingFunction("symbols_per_word", tolerated=(0, 0.1)),
    LabellingFunction("capitals_per_char", tolerated=(0, 0.3)),
    LabellingFunction(
        "punctuation_per_char", tolerated=(0, 0.12), typical=(0.01, 0.08)
    ),
    LabellingFunction("punctuated_words", tolerated=(0, 0.45), typical=(0.05, 0.3)),
    LabellingFunction("sentence_ends", tolerated=(0.01, 0.5), typical=(0.03, 0.2)),
    LabellingFunction("stop_words", tolerated=(0.03, 1), typical=(0.1, 0.5)),
    LabellingFunction("top_word_repeats", tolerated=(0, 0.2), typical=(0, 0.1)),
    LabellingFunction("repeated_runs", tolerated=(0, 0.3)),
    LabellingFunction("distinct_word_pairs", tolerated=(0.6, 1), typical=(0.85, 1)),
    LabellingFunction("duplicate_lines", tolerated=(0, 0.4)),
)


def compute_signals(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute quality signals per text. Most are per-word ratios, and 0 for a text with no words."""
    words = TokenizedTexts([text.lower() for text in texts])
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(count_bytes(texts, WORD_CHAR_BYTES), 1)
    last_bytes = words.data[words.starts + words.lengths - 1]
    punctuation = string.punctuation.encode()

    def fraction_ending_in(chars: bytes) -> np.ndarray:
        return (
            words.count(np.isin(last_bytes, np.frombuffer(chars, np.uint8))) / n_words
        )

    text_indices, word_counts = _count_ngrams_per_text(words, 1)
    top_word_repeats = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(top_word_repeats, text_indices, word_counts - 1)
    n_distinct_bigrams = np.bincount(
        _count_ngrams_per_text(words, 2)[0], minlength=len(texts)
    )
    return {
        "words": words.counts,
        "symbols_per_word": count_bytes(texts, SYMBOLS) / n_words,
        "capitals_per_char": count_bytes(texts, string.ascii_uppercase.encode())
        / n_chars,
        "punctuation_per_char": count_bytes(texts, punctuation) / n_chars,
        "punctuated_words": fraction_ending_in(punctuation),
        "sentence_ends": fraction_ending_in(b".!?"),
        "stop_words": words.count(
            np.isin(words.hashes, TokenizedTexts([_STOP_WORDS]).hashes)
        )
        / n_words,
        "top_word_repeats": top_word_repeats / n_words,
        "repeated_runs": words.count(words.repeated(REPEAT_NGRAM_SIZE)) / n_words,
        "distinct_word_pairs": n_distinct_bigrams / np.maximum(words.counts - 1, 1),
        "duplicate_lines": np.array(
            [count_duplicate_lines(t) / (t.count(b"\n") + 1) for t in texts]
        ),
    }


def _count_ngrams_per_text(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct n-gram in each text."""
    starts = np.flatnonzero(words.inside(width))
    hashes = (words.windows(width)[starts] >> np.uint64(24)).view(np.int64)
    keys, counts = unique_counts(words.owner[starts] << 40 | hashes)
    return keys >> 40, counts


def build_label_matrix(
    texts: Sequence[bytes], labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Build a matrix of votes with one row per text and one column per labelling function."""
    signals = compute_signals(texts)
    return np.column_stack([lf.vote(signals[lf.signal]) for lf in labellers]).astype(
        np.uint8
    )
