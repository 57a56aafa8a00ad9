"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is fixed. Labels are used to learn an insult lexicon, in any language, and to calibrate
the sum of a document's clause scores into a probability. The default lexicon is ``COMMON_INSULTS``.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
    xxhash64,
)

from tillway.llm.abuse_grammar import (
    COMMON_INSULTS,
    WORD_CLASSES,
    AbuseGrammar,
    tokenize,
)
from tillway.llm.arrays import sigmoid
from tillway.llm.frames import select_texts_with_id, checkpoint_to_parquet
from tillway.llm.tasks import (
    Columns,
    with_kernel_columns,
    decode_texts,
    map_partition_chunks,
)
from tillway.plans.workspace import materialize

MAX_TRAINING_ROWS = 100_000
MAX_INSULTS = 50_000

_COMMON_INSULT_WEIGHT = 0.9
# Pseudo-count, in documents, for smoothing each word's toxic rate.
_PRIOR_DOCUMENTS = 1.0
# High enough to exclude rare words that appear in two toxic documents by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_MIN_INSULT_WEIGHT = 0.5
# The most words a toxic label is attributed to, and their minimum strength relative to the top one.
_WORDS_PER_LABEL, _MIN_RELATIVE_STRENGTH = 4, 0.35
# Before calibration, one untargeted insult scores about 0.33 and one targeted insult about 0.8.
_PRIOR_COEFFICIENTS = (-3.0, 3.6)
_PRIOR_STRENGTH = 0.2
_COUNTING_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights, plus the intercept and slope that map log evidence to log-odds."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, _COMMON_INSULT_WEIGHT)
    )
    curve: tuple[float, float] = _PRIOR_COEFFICIENTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_clauses`` (matched clauses) and ``evidence`` (total weight).

    Null or empty text gets the same score as text with no matches. Rows are scored independently,
    so ids may be null or duplicated, and no shuffle is needed.
    """
    grammar, (intercept, slope) = AbuseGrammar(model.insults), model.curve

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        clauses = [list(grammar.clause_scores(text)) for text in decode_texts(chunk)]
        evidence = np.array([sum(scores) for scores in clauses], dtype=np.float64)
        return (
            sigmoid(intercept + slope * np.log1p(evidence)),
            list(map(len, clauses)),
            evidence,
        )

    return with_kernel_columns(
        docs, score_chunk, "score double, n_clauses long, evidence double"
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_rows`` labelled ids are used, sampled by hash. Null ids and labels are skipped,
    and an id with conflicting labels counts as toxic. With no labels, returns the default model.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    train_df = select_texts_with_id(docs).join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    train_df = checkpoint_to_parquet(train_df, "examples")
    uncalibrated = ToxicityModel(
        _select_insult_weights(train_df, _find_candidate_insults(train_df))
    )
    scored_df = score_toxicity(train_df, uncalibrated)
    histogram = (
        scored_df.groupBy(F.round(log1p("evidence"), 2), "toxic").count().collect()
    )
    return ToxicityModel(
        uncalibrated.insults, _fit_calibration_curve(sorted(histogram))
    )


def _find_candidate_insults(train_df: DataFrame) -> list[Row]:
    """Find words associated with toxic labels; ``weight`` measures excess over the base rate."""

    def count_doc_frequencies(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            doc_freq, toxic_doc_freq = Counter(), Counter()
            for text, is_toxic in zip(
                decode_texts(chunk), chunk.column("toxic").to_pylist()
            ):
                words = set(tokenize(text))
                doc_freq.update(words)
                toxic_doc_freq.update(words if is_toxic else ())
            yield list(doc_freq), list(doc_freq.values()), [
                toxic_doc_freq[w] for w in doc_freq
            ]

    toxic_count, total_count = train_df.agg(count_if("toxic"), F.count("*")).first()
    base_rate = toxic_count / (total_count + 1)
    is_common_insult = col("word").isin(COMMON_INSULTS)
    prior = when(
        is_common_insult, base_rate + _COMMON_INSULT_WEIGHT * (1 - base_rate)
    ).otherwise(base_rate)
    smoothed_rate = (col("toxic") + _PRIOR_DOCUMENTS * prior) / (
        col("holders") + _PRIOR_DOCUMENTS
    )
    non_toxic_count = col("holders") - col("toxic")
    llr = _log_likelihood_term(col("toxic"), base_rate) + _log_likelihood_term(
        non_toxic_count, 1 - base_rate
    )
    is_significant = (llr >= _MIN_LOG_LIKELIHOOD_RATIO) & (
        col("weight") >= _MIN_INSULT_WEIGHT
    )
    candidates_df = (
        map_partition_chunks(
            train_df,
            count_doc_frequencies,
            "word string, holders long, toxic long",
            _COUNTING_CHUNK_BYTES,
        )
        .groupBy("word")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "weight", greatest((smoothed_rate - base_rate) / (1 - base_rate), lit(0.0))
        )
        .filter(
            (is_common_insult | is_significant) & ~col("word").isin(list(WORD_CLASSES))
        )
        .orderBy(is_common_insult.desc(), desc("toxic"), "word")
        .limit(MAX_INSULTS)
    )
    return candidates_df.collect()


def _log_likelihood_term(count: Column, base_rate: float) -> Column:
    """Return one class's contribution to a word's log-likelihood ratio against the base rate."""
    ratio = try_divide(count, base_rate * col("holders"))
    return when(count > 0, count * log(ratio)).otherwise(0)


def _select_insult_weights(
    train_df: DataFrame, candidates: list[Row]
) -> dict[str, float]:
    """Return weights for the common insults and the top candidates in each toxic document.

    Other candidates merely co-occur with insults, e.g. rare words in an often duplicated toxic text.
    """
    weights = {
        **ToxicityModel().insults,
        **{row.word: row.weight for row in candidates},
    }
    strength = {row.word: row.weight * row.toxic for row in candidates}

    def select_top_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        selected = set()
        for chunk in chunks:
            for text in decode_texts(chunk):
                ranked = sorted(
                    strength.keys() & tokenize(text), key=lambda w: (-strength[w], w)
                )
                cutoff = _MIN_RELATIVE_STRENGTH * strength[ranked[0]] if ranked else 0
                selected.update(
                    word
                    for word in ranked[:_WORDS_PER_LABEL]
                    if strength[word] >= cutoff
                )
        yield [list(selected)]

    top_words = (
        map_partition_chunks(train_df.filter("toxic"), select_top_words, "word string")
        .distinct()
        .collect()
    )
    return {
        word: weights[word]
        for word in sorted({*COMMON_INSULTS, *(w for (w,) in top_words)})
    }


def _fit_calibration_curve(
    histogram: list[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit a logistic regression of the label on log evidence, regularized towards the prior."""
    log_evidence, labels, counts = (
        np.array(histogram, dtype=np.float64).reshape(-1, 3).T
    )
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    hessian_bound = features.T @ (
        features * counts[:, None]
    ) / 4 + _PRIOR_STRENGTH * np.eye(2)
    inverse_bound = np.linalg.inv(hessian_bound)
    coefs = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(5000):
        errors = counts * (sigmoid(features @ coefs) - labels)
        coefs -= inverse_bound @ (
            features.T @ errors + _PRIOR_STRENGTH * (coefs - _PRIOR_COEFFICIENTS)
        )
    return float(coefs[0]), float(coefs[1])
