"""Weakly supervised document quality classifier.

1. Heuristic labelling functions vote on every document, and the corpus is aggregated into a
   document count per vote pattern.
2. Expectation-maximisation (EM) uses their agreement to estimate each function's vote distribution
   on good and junk documents, which gives the posterior probability that each pattern is good.
3. The posteriors are soft labels for a logistic regression over hashed word, word-shape and
   repetition features. Only this model scores the corpus, so it can generalise beyond the
   heuristics.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillway.llm.arrays import mix64, sigmoid, unique_counts
from tillway.llm.frames import text_bytes
from tillway.llm.labellers import (
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    build_label_matrix,
)
from tillway.llm.tasks import (
    Columns,
    with_kernel_columns,
    get_text_bytes,
    map_partition_chunks,
)
from tillway.llm.words import TokenizedTexts

MAX_TRAINING_ROWS = 4000
FEATURE_BITS = 14

# Prior pseudo-counts. Rows are the true class (junk, good); columns are votes (junk, abstain, good).
_PRIOR_VOTES = np.array([[2.0, 2.0, 1.0], [0.2, 2.0, 2.8]])
_EM_STEPS = 200
_DESCENT_STEPS = 300
_WEIGHT_DECAY = 1e-4
# Word shapes map letters and digits to their character class and leave other ASCII unchanged.
_SHAPE_OF_BYTE = np.array(
    [
        (
            ord("A" if c.isupper() else "0" if c.isdigit() else "a")
            if c.isalnum()
            else ord(c)
        )
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labelling function's class-conditional vote probabilities."""

    good_share: float
    vote_chances: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = (
            self.vote_chances
            * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        correct = joint[:, 0, JUNK] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, JUNK]
        return correct / (correct + incorrect)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        log_ratios = np.log(self.vote_chances[:, 1] / self.vote_chances[:, 0])
        evidence = log_ratios[np.arange(len(log_ratios)), patterns].sum(axis=1)
        return sigmoid(evidence + np.log(self.good_share / (1 - self.good_share)))


@dataclass(frozen=True)
class QualityModel:
    """A label model and the parameters of the logistic regression trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse feature matrix in COO format, with one L2-normalised row per text."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * errors[self.rows], 1 << FEATURE_BITS
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model with EM over distinct vote patterns, weighted by document count.

    Patterns with at least two junk votes are initialised as junk to break the class symmetry.
    """
    one_hot_votes = np.eye(3)[patterns]
    p_good = ((patterns == JUNK).sum(axis=1) < 2).astype(np.float64)
    for _ in range(_EM_STEPS):
        class_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
        vote_counts = (
            np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + _PRIOR_VOTES
        )
        class_prior = (class_counts[:, 1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            float(class_prior), vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        p_good, prev_p_good = model.posterior(patterns), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
            break
    return model


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on a hash sample of up to ``max_rows``.

    Rows are not deduplicated. On empty input, the model predicts 0.5 for every document.
    """

    def count_patterns(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = Counter(
            row.tobytes()
            for c in chunks
            for row in build_label_matrix(get_text_bytes(c), labellers)
        )
        yield list(counts), list(counts.values())

    texts = docs.select(text_bytes(), xxhash64("doc_id", "text").alias("draw"))
    partial_counts = map_partition_chunks(
        texts.select("text"), count_patterns, "pattern binary, documents long"
    )
    pattern_counts = dict(
        sorted(partial_counts.groupBy("pattern").sum("documents").collect())
    )
    patterns = np.frombuffer(b"".join(pattern_counts), np.uint8).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(
        patterns, np.array(list(pattern_counts.values()), dtype=np.float64)
    )

    def build_examples(chunk: pa.RecordBatch) -> Columns:
        features = _extract_features(get_text_bytes(chunk))
        offsets = np.searchsorted(features.rows, np.arange(chunk.num_rows + 1))
        return (
            label_model.posterior(build_label_matrix(get_text_bytes(chunk), labellers)),
            pa.ListArray.from_arrays(offsets, features.columns.astype(np.int16)),
            pa.ListArray.from_arrays(offsets, features.values.astype(np.float32)),
        )

    # Pre-filter to avoid sorting most rows; the limit enforces the maximum sample size.
    sample_fraction = 1.1 * max_rows / max(sum(pattern_counts.values()), 1)
    sampled_texts = texts.filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
    examples = with_kernel_columns(
        sampled_texts,
        build_examples,
        "good double, columns array<short>, values array<float>",
    )
    table = examples.drop("text").orderBy("draw").limit(max_rows).toArrow()
    rows = np.repeat(
        np.arange(table.num_rows), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = _SparseFeatures(table.num_rows, rows, columns.astype(np.int64), values)
    return QualityModel(label_model, *_fit_scorer(features, table["good"].to_numpy()))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``kept`` (``score >= threshold``).

    Texts with no words score 0. Rows are scored independently without a shuffle, so null and
    duplicate ids are allowed.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        features = _extract_features(get_text_bytes(chunk))
        has_words = np.bincount(features.rows, minlength=features.height) > 0
        scores = sigmoid(features.times(model.weights) + model.bias) * has_words
        return scores, scores >= threshold

    return with_kernel_columns(docs, score_chunk, "score double, kept boolean")


def _extract_features(texts: Sequence[bytes]) -> _SparseFeatures:
    """Return square-root relative frequencies of hashed words, word shapes and repetition flags."""
    words = TokenizedTexts(texts)
    first_shape = _SHAPE_OF_BYTE[words.data[words.starts]]
    last_shape = _SHAPE_OF_BYTE[words.data[words.starts + words.lengths - 1]]
    shapes = first_shape << 16 | last_shape << 8 | np.minimum(words.lengths // 2, 6) + 2
    hashes = np.concatenate([words.hashes, mix64(shapes), mix64(words.repeated(3))])
    columns = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    flat_indices, counts = unique_counts(
        np.tile(words.owner, 3) << FEATURE_BITS | columns
    )
    rows = flat_indices >> FEATURE_BITS
    frequencies = counts / (3 * words.counts[rows])
    return _SparseFeatures(
        len(texts), rows, flat_indices & (1 << FEATURE_BITS) - 1, np.sqrt(frequencies)
    )


def _fit_scorer(
    features: _SparseFeatures, soft_labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Nesterov-accelerated gradient descent; return (weights, bias)."""
    params = lookahead = np.zeros((1 << FEATURE_BITS) + 1)
    for step in range(_DESCENT_STEPS if features.height else 0):
        errors = (
            sigmoid(features.times(lookahead) + lookahead[-1]) - soft_labels
        ) / features.height
        gradient = features.transposed_times(errors) + _WEIGHT_DECAY * lookahead[:-1]
        # Unit-norm rows plus a bias bound the curvature at about 0.5, allowing a step size of 2.
        params, prev_params = lookahead - 2 * np.append(gradient, errors.sum()), params
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])
