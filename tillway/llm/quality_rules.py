"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, the entire host is rejected, since its passing
documents are likely junk that the rules missed. Failure rates are shrunk towards a beta prior
fitted to all hosts, so a host with two bad documents is not treated like one with two thousand.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    try_parse_url,
    var_pop,
)

from tillway.llm.frames import left_join_lookup
from tillway.llm.tasks import Columns, with_kernel_columns, get_text_bytes
from tillway.llm.words import TokenizedTexts, count_bytes
from tillway.plans.sizing import broadcast_if_small
from tillway.plans.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5

# In UTF-8, every code point except ASCII whitespace contains exactly one of these bytes.
WORD_CHAR_BYTES = bytes(
    b for b in range(256) if not bytes([b]).isspace() and b >> 6 != 0b10
)
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# Bounds on the prior's effective sample size, in documents.
_MIN_PRIOR_WEIGHT, _MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. The first two reject a document; any failure counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 3
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the document metric columns."""

        def exceeds_percent(metric: str, percent: int) -> Column:
            return 100 * col(metric) > percent * col("n_words")

        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": exceeds_percent("n_repeat_words", self.max_repeat_percent),
            "symbol_heavy": exceeds_percent(
                "n_symbols", self.max_symbols_per_100_words
            ),
            "repeated_lines": exceeds_percent(
                "n_dup_lines", self.max_dup_lines_per_100_words
            ),
        }


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the rules. All are 0 for null or empty text.

    The columns are ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words covered by a 5-gram that occurs
    more than once in the text).
    """

    def compute_metrics(chunk: pa.RecordBatch) -> Columns:
        texts = get_text_bytes(chunk)
        words = TokenizedTexts(texts)
        return (
            words.counts,
            count_bytes(texts, WORD_CHAR_BYTES),
            count_bytes(texts, SYMBOLS),
            [count_duplicate_lines(text) for text in texts],
            words.count(words.repeated(REPEAT_NGRAM_SIZE)),
        )

    return with_kernel_columns(docs, compute_metrics, _METRICS_SCHEMA)


def extract_host(source_col: str) -> Column:
    """Return the URL host or plain source name, lowercased and without ``www.``; null if blank."""
    source = trim(col(source_col).cast("string"))
    host = lower(coalesce(try_parse_url(source, lit("HOST")), source))
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return (alpha, beta).

    Hosts are weighted equally, so one large host cannot dominate the prior. The expected sampling
    variance is subtracted from the observed variance.
    """
    rate = col("failed") / col("documents")
    mean, variance, mean_inverse_count = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_count
    weight = (
        max_variance * (1 - mean_inverse_count) / excess_variance - 1
        if excess_variance > 1e-12
        else _MAX_PRIOR_WEIGHT
    )
    weight = min(max(weight, _MIN_PRIOR_WEIGHT), _MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(
    doc_metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Return each host's document count, per-rule failures, smoothed rate and rejection flag."""
    failures = rules.failures()
    counts = doc_metrics.groupBy(extract_host(source_col).alias("host")).agg(
        count("*").alias("documents"),
        *(count_if(failed).alias(rule) for rule, failed in failures.items()),
        count_if(reduce(or_, failures.values())).alias("failed"),
    )
    host_stats = materialize(counts.filter(col("host").isNotNull()))
    alpha, beta = fit_beta_prior(host_stats)
    rate = (col("failed") + alpha) / (col("documents") + alpha + beta)
    return host_stats.withColumns(
        {"failure_rate": rate, "rejected": rate > rules.max_host_failure_rate}
    )


def evaluate_documents(
    doc_metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Add ``base_failed``, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A document is kept unless it is too short, too repetitive or from a rejected host. Without a
    source, its host failure rate is null and only the document-level rules apply. Rows are not
    deduplicated. The input is scanned twice, which is cheaper than shuffling the text.
    """
    host_results = evaluate_hosts(doc_metrics, rules, source_col).select(
        "host", "failure_rate", "rejected"
    )
    joined, host_col = left_join_lookup(
        doc_metrics, extract_host(source_col), broadcast_if_small(host_results)
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    host_rejected = coalesce(col(host_col)["rejected"], lit(False))
    new_columns = {
        "base_failed": base_failed,
        "host_failure_rate": col(host_col)["failure_rate"],
        "host_rejected": host_rejected,
        "kept": ~base_failed & ~host_rejected,
    }
    return joined.withColumns(new_columns).drop(host_col)
