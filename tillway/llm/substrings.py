"""Passage-level deduplication using relative Lempel-Ziv parsing.

The reference is the corpus itself, split into blocks of words. Each document is factorized against
everything that precedes it: documents with smaller ids and its own earlier words.

1. Blocks are indexed by their windows of ``window`` words. Identical windows share a minimizer (the
   half-length n-gram with the smallest hash), so only windows with a repeated minimizer are indexed.
2. The index gives each document the candidate blocks that contain an earlier copy of one of its
   windows. There are one or two candidates per window, regardless of the number of copies.
3. The document is factorized greedily against those blocks. Windows that cross a factor boundary
   are also checked, since a match spanning the boundary would otherwise be split.

Factors are verified against the actual words, so a hash collision can never remove a word.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, struct, when

from tillway.llm.arrays import sliding_reduce
from tillway.llm.frames import select_texts_with_id, left_join_lookup, text_bytes
from tillway.llm.repeats import Occurrences, Repeats, find_repeats
from tillway.llm.tasks import (
    Columns,
    with_kernel_columns,
    get_text_bytes,
    map_partition_chunks,
)
from tillway.llm.words import TokenizedTexts

WINDOW_WORDS = 20
BLOCK_WORDS = 128

_SHORT_WORD_BYTES = 4
_PARSE_RESULT_SCHEMA = """n_words long, n_removed long, kept_text string,
    spans array<struct<start: long, length: long, source_id: long, source_start: long>>"""

# (document id, position of the first word in that document, words)
Block = tuple[int, int, list[bytes]]
# (start position, length in words, source document id, source start position)
Factor = tuple[int, int, int, int]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and
    ``spans`` (the factors and their source positions; adjacent spans may overlap). Words are split
    on ASCII whitespace and matched against the original input without normalisation.

    Occurrences are ordered by id, then word position, so duplicate rows get the same result and
    are not deduplicated against each other. Rows with a null id have no words removed and are
    never used as a source. Null and empty texts have no words.
    """
    if window < 2 or block_words < 1:
        raise ValueError("a window needs two words, and a block one")
    candidates = _find_candidate_blocks(docs, window, block_words)
    blocks = _extract_blocks(docs, candidates, window, block_words)
    references = (
        candidates.join(blocks, ["source_id", "start"])
        .groupBy("doc_id")
        .agg(collect_set(struct("source_id", "start", "words")).alias("blocks"))
    )

    def parse_chunk(chunk: pa.RecordBatch) -> Columns:
        doc_ids = chunk.column("doc_id").to_pylist()
        doc_blocks = chunk.column("blocks").to_pylist()
        return zip(
            *map(
                partial(_parse_document, window=window),
                doc_ids,
                get_text_bytes(chunk),
                doc_blocks,
            )
        )

    joined, lookup_col = left_join_lookup(docs, col("doc_id"), references)
    inputs = [text_bytes(), col("doc_id"), col(lookup_col)["blocks"].alias("blocks")]
    return with_kernel_columns(joined, parse_chunk, _PARSE_RESULT_SCHEMA, inputs).drop(
        lookup_col
    )


def factorize(
    doc_id: int, words: list[bytes], blocks: Sequence[Block], window: int
) -> Iterator[Factor]:
    """Yield factors of at least ``window`` words, matching greedily from left to right."""
    index: dict[tuple[bytes, ...], tuple[int, int, int]] = {}
    for block_index, (source_id, start, reference) in enumerate(blocks):
        for source_position, key in enumerate(
            zip(*(reference[shift:] for shift in range(window))), start
        ):
            entry = (source_id, source_position, block_index)
            if entry < index.setdefault(key, entry):
                index[key] = entry

    position = 0
    while index and position + window <= len(words):
        entry = index.get(tuple(words[position : position + window]))
        if entry is None or entry[:2] >= (doc_id, position):
            position += 1
            continue
        source_id, source_position, block_index = entry
        _, start, reference = blocks[block_index]
        length = window
        max_length = min(
            len(words) - position, len(reference) - (source_position - start)
        )
        while (
            length < max_length
            and words[position + length] == reference[source_position - start + length]
        ):
            length += 1
        yield position, length, source_id, source_position
        # Resume at the first window that crosses the end of this factor.
        position += length - window + 1


def _parse_document(
    doc_id: int, text: bytes, found: list[dict] | None, window: int
) -> tuple:
    words = text.split()
    blocks = sorted(
        (b["source_id"], b["start"], b["words"].split()) for b in found or ()
    )
    factors = list(factorize(doc_id, words, blocks, window))
    kept_words, prev_end = [], 0
    for start, length, _, _ in factors:
        kept_words += words[prev_end:start]
        prev_end = start + length
    kept_words += words[prev_end:]
    return (
        len(words),
        len(words) - len(kept_words),
        b" ".join(kept_words).decode(errors="replace"),
        factors,
    )


def _join_texts_with_lists(docs: DataFrame, positions_by_doc: DataFrame) -> DataFrame:
    """Join each id and text to its ``numbers`` array; unmatched rows get id 0 and empty values.

    This uses the same join as the final parse, so Spark can reuse a single shuffle of the texts.
    """
    joined, lookup_col = left_join_lookup(
        docs.select("doc_id", "text"), col("doc_id"), positions_by_doc
    )
    is_matched = col(lookup_col).isNotNull()
    return joined.select(
        when(is_matched, col("doc_id")).otherwise(0).cast("long").alias("doc_id"),
        when(is_matched, text_bytes()).otherwise(lit(b"")).alias("text"),
        coalesce(col(lookup_col)["numbers"], array()).alias("numbers"),
    )


def _compute_minimizers(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all half-window n-grams and the minimum hash in each window."""
    ngram_hashes = words.windows(window // 2)
    return ngram_hashes, sliding_reduce(
        np.minimum, ngram_hashes, window - window // 2 + 1
    )


def _select_occurrences(
    chunk: pa.RecordBatch, words: TokenizedTexts, hashes: np.ndarray, mask: np.ndarray
) -> Occurrences:
    word_indices = np.flatnonzero(mask)
    row_indices = words.owner[word_indices]
    return (
        hashes[word_indices],
        chunk.column("doc_id").to_numpy()[row_indices],
        word_indices - words.first[row_indices],
    )


def _find_candidate_blocks(docs: DataFrame, window: int, block_words: int) -> DataFrame:
    """Return the ``source_id`` and ``start`` of the candidate reference blocks for each ``doc_id``."""
    texts = select_texts_with_id(docs)
    ngrams_per_window = window - window // 2 + 1

    def extract_minimizers(chunk: pa.RecordBatch) -> Occurrences:
        words = TokenizedTexts(get_text_bytes(chunk))
        ngram_hashes, minimizers = _compute_minimizers(words, window)
        padded = np.pad(minimizers * words.inside(window), ngrams_per_window - 1)
        is_minimizer = (
            sliding_reduce(np.maximum, padded, ngrams_per_window)[: len(ngram_hashes)]
            == ngram_hashes
        )
        return _select_occurrences(chunk, words, ngram_hashes, is_minimizer)

    def extract_candidate_windows(chunk: pa.RecordBatch) -> Occurrences:
        words = TokenizedTexts(get_text_bytes(chunk))
        positions = chunk.column("numbers")
        ngram_hashes, minimizers = _compute_minimizers(words, window)
        word_indices = (
            np.repeat(words.first, pc.list_value_length(positions))
            + positions.flatten().to_numpy()
        )
        # A position may be out of bounds if it comes from a longer text with the same id.
        is_candidate = np.isin(
            minimizers, ngram_hashes[word_indices[word_indices < len(ngram_hashes)]]
        )
        return _select_occurrences(
            chunk, words, words.windows(window), is_candidate & words.inside(window)
        )

    def get_source_blocks(repeats: Repeats) -> Columns:
        has_earlier_copy = (repeats.doc_id != repeats.source_id) | (
            repeats.place != repeats.source_place
        )
        block_starts = (
            repeats.source_place[has_earlier_copy] // block_words * block_words
        )
        return (
            repeats.doc_id[has_earlier_copy],
            repeats.source_id[has_earlier_copy],
            block_starts,
        )

    estimated_words = (
        texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // _SHORT_WORD_BYTES
    repeated_minimizers = find_repeats(
        texts,
        extract_minimizers,
        2 * estimated_words // ngrams_per_window,
        lambda found: (found.doc_id, found.place),
        "doc_id long, place long",
    )
    positions_by_doc = repeated_minimizers.groupBy("doc_id").agg(
        collect_set("place").alias("numbers")
    )
    return find_repeats(
        _join_texts_with_lists(docs, positions_by_doc),
        extract_candidate_windows,
        estimated_words,
        get_source_blocks,
        "doc_id long, source_id long, start long",
    ).distinct()


def _extract_blocks(
    docs: DataFrame, candidates: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Extract each candidate block's words, extended to cover the last window that starts in it."""

    def slice_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            blocks = []
            for row in chunk.to_pylist():
                words = row["text"].split()
                for start in row["numbers"]:
                    block = words[start : start + block_words + window - 1]
                    blocks.append((row["doc_id"], start, b" ".join(block)))
            yield zip(*dict.fromkeys(blocks))

    block_starts = candidates.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("start").alias("numbers")
    )
    return map_partition_chunks(
        _join_texts_with_lists(docs, block_starts),
        slice_blocks,
        "source_id long, start long, words binary",
    )
