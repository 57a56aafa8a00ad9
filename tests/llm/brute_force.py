"""Brute-force reference implementations of the corpus operators over an ID-to-text mapping."""

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

Corpus = dict[int, str | None]

_WHITESPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{_WHITESPACE}]+", text or "")


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := windows(words, 5))
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").translate(_LOWER))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def find_similar_pairs(
    corpus: Corpus, width: int = 5, percent: int = 75
) -> dict[tuple, float]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(corpus.items())
    }
    inverted_index, pairs = defaultdict(list), {}
    for right_id, right_shingles in shingle_sets.items():
        for left_id, overlap in Counter(
            other_id for s in right_shingles for other_id in inverted_index[s]
        ).items():
            union_size = len(right_shingles) + len(shingle_sets[left_id]) - overlap
            if 100 * overlap >= percent * union_size:
                pairs[left_id, right_id] = overlap / union_size
        for shingle in right_shingles:
            inverted_index[shingle].append(right_id)
    return pairs


def components(nodes, edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for node in sorted(nodes):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = node
                stack += neighbours[current]
    return component_ids


def jaccard_classes(corpus: Corpus, width: int = 5, percent: int = 75) -> list[tuple]:
    component_ids = components(corpus, find_similar_pairs(corpus, width, percent))
    return [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in corpus.items()
    ]


def without_repeated_passages(corpus: Corpus, width: int = 20) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(corpus.items()):
        words, removed_positions = split_words(text), set()
        for pos, ngram in enumerate(windows(words, width)):
            if ngram in seen:
                removed_positions.update(range(pos, pos + width))
            seen.add(ngram)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), kept_text))
    return rows


def without_common_lines(
    corpus: Corpus, select_doc_id=max, min_chars: int = 40, min_docs: int = 5
) -> list:
    def normalize_line(line: str) -> str:
        return line.strip(_WHITESPACE).translate(_LOWER)

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in corpus.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    common_lines = [
        key
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    ]
    canonical_doc_ids = {
        key: select_doc_id(doc_ids_by_line[key]) for key in common_lines
    }
    rows = []
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return rows


def infix_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to a substring of ``text`` (full DP)."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, dtype=int)
    for char in passage:
        row = costs + 1
        row[1:] = np.minimum(row[1:], costs[:-1] + (code_points != ord(char)))
        costs = np.minimum.accumulate(row - offsets) + offsets
    return int(costs.min())


def find_benchmark_overlaps(corpus: Corpus, benchmark: Corpus, rules) -> list[tuple]:
    rows = []
    for item_id, item in benchmark.items():
        item = " ".join((item or "").lower().split())
        length = min(len(item), rules.passage_chars)
        starts = {*range(0, len(item) - length, rules.stride), len(item) - length}
        for doc_id, text in corpus.items() if len(item) >= rules.min_chars else ():
            text = " ".join((text or "").lower().split())
            distances = {
                start: infix_distance(item[start : start + length], text)
                for start in starts
            }
            matched_starts = [
                start
                for start in starts
                if 100 * distances[start] <= rules.edit_percent * length
            ]
            if matched_starts:
                matched_chars = len(
                    {start + i for start in matched_starts for i in range(length)}
                )
                rows.append(
                    (doc_id, item_id, len(item), matched_chars, min(distances.values()))
                )
    return rows
