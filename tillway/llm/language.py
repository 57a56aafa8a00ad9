"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random bipolar vector. An n-gram's vector is the product of its letter
vectors, each rotated by its position, and is nearly orthogonal to that of any other n-gram. A
text's profile bundles (sums) the vectors of its distinct n-grams, and a language's prototype
bundles the profiles of its texts. The predicted language is the one whose prototype has the
highest cosine similarity to the text's profile.

Prototype size is independent of the amount of training text. Profiles are summed as integers, so
the result does not depend on aggregation order.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from tillway.llm.arrays import code_points, distinct, mix64
from tillway.llm.frames import text_bytes
from tillway.llm.tasks import (
    Columns,
    with_kernel_columns,
    decode_texts,
    map_partition_chunks,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
# Maximum number of bits that can be summed in a uint8 without overflow.
_MAX_UINT8_SUM = 255


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with an L2-normalized prototype for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def compute_profiles(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Return the profile vector of each text, or all zeros for a text with no letters.

    Texts are lowercased, combining marks count as letters, and runs of other characters collapse
    to a single space.
    """
    lowered = [f" {text.lower()} " for text in texts]
    points = code_points("".join(lowered))
    unique_points = np.flatnonzero(np.bincount(points))
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in unique_points]
    )
    letters = unique_points[categories == "L"]
    marks = unique_points[categories == "M"]
    alphabet = np.concatenate([[ord(" ")], marks, letters])
    symbol_ids = np.zeros(unique_points[-1] + 1, dtype=np.int64)
    symbol_ids[alphabet] = np.arange(len(alphabet))

    # Store signs as bits so that element-wise multiplication becomes XOR.
    vectors = mix64(alphabet[:, None] << 32 | np.arange(dimensions // 64))
    rotated = [np.roll(vectors, position, axis=1) for position in range(_NGRAM_SIZE)]
    profiles = np.zeros((len(texts), dimensions), dtype=np.int32)
    ends = np.cumsum([len(text) for text in lowered])
    for profile, symbols in zip(profiles, np.split(symbol_ids[points], ends[:-1])):
        if symbols.max() > len(marks):
            _bundle_ngrams(_extract_ngrams(symbols), rotated, profile)
    return profiles


def _extract_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return a text's distinct n-grams as packed integers. The text must start with a space."""
    symbols = np.append(0, symbols[1:][(symbols[1:] | symbols[:-1]) > 0])
    count = len(symbols) - _NGRAM_SIZE + 1
    shifted = (symbols[i : i + count] << i * _LETTER_BITS for i in range(_NGRAM_SIZE))
    return distinct(sum(shifted))


def _bundle_ngrams(
    ngrams: np.ndarray, rotated: list[np.ndarray], profile: np.ndarray
) -> None:
    mask = (1 << _LETTER_BITS) - 1
    for start in range(0, len(ngrams), _MAX_UINT8_SUM):
        batch = ngrams[start : start + _MAX_UINT8_SUM]
        vectors = rotated[0].take(batch & mask, axis=0)
        for position in range(1, _NGRAM_SIZE):
            vectors ^= rotated[position].take(
                batch >> position * _LETTER_BITS & mask, axis=0
            )
        sign_bits = np.unpackbits(vectors.view(np.uint8), axis=1)
        profile += sign_bits.view(np.uint64).sum(axis=0).view(np.uint8)
    profile[:] = len(ngrams) - 2 * profile


def _iter_profile_batches(
    chunk: pa.RecordBatch, dimensions: int
) -> Iterator[np.ndarray]:
    """Yield profiles in batches of 1,000 to bound memory, as a chunk may hold many short texts."""
    texts = decode_texts(chunk)
    return (
        compute_profiles(texts[i : i + 1000], dimensions)
        for i in range(0, len(texts), 1000)
    )


def fit_language_model(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Fit one prototype per ``lang``, ignoring rows with a null label or no letters."""
    if dimensions < 64 * _NGRAM_SIZE or dimensions % 64:
        raise ValueError(
            f"dimensions must be a multiple of 64 from {64 * _NGRAM_SIZE} on"
        )

    def sum_profiles(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(dimensions, dtype=np.int64))
        for chunk in chunks:
            languages = iter(chunk.column("lang").to_pylist())
            for profiles in _iter_profile_batches(chunk, dimensions):
                for profile, language in zip(profiles, languages):
                    totals[language] += profile
            _validate_language_count(len(totals))
        yield list(totals), list(totals.values())

    df = labelled_docs.select(text_bytes(), col("lang").cast("string")).filter(
        "lang is not null"
    )
    profile_sums = (
        map_partition_chunks(df, sum_profiles, "lang string, profile array<long>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("dimension", "value")))["value"])
    )
    rows = profile_sums.orderBy("lang").take(MAX_LANGUAGES + 1)
    _validate_language_count(len(rows))
    by_lang = {language: values for language, values in rows if any(values)}
    prototypes = np.array(list(by_lang.values()), dtype=np.float64).reshape(
        -1, dimensions
    )
    return LanguageModel(
        tuple(by_lang), prototypes / np.linalg.norm(prototypes, axis=1)[:, None]
    )


def _validate_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its cosine similarity ``score``, floored at 0.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties resolve to the first language. Rows are scored independently, without a shuffle.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    dimensions = model.prototypes.shape[1]

    def classify(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(profiles, axis=1)
        cosines = profiles @ model.prototypes.T / np.maximum(norms, 1)[:, None]
        best = np.column_stack([cosines, np.where(norms > 0, -np.inf, np.inf)]).argmax(
            axis=1
        )
        return labels[best], np.minimum(cosines.max(axis=1, initial=0), 1).round(9)

    def predict(chunk: pa.RecordBatch) -> Columns:
        return map(
            np.concatenate,
            zip(*map(classify, _iter_profile_batches(chunk, dimensions))),
        )

    return with_kernel_columns(docs, predict, "lang_pred string, score double")
