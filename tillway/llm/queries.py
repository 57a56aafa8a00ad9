"""Queries that run each corpus operator on the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tillway.llm.bpe import Vocabulary, encode_documents
from tillway.llm.decontamination import flag_contaminated
from tillway.llm.jaccard import jaccard_classes
from tillway.llm.language import fit_language_model, identify_language
from tillway.llm.lines import remove_common_lines
from tillway.llm.pii import pseudonymize
from tillway.llm.quality_model import fit_quality_model, score_quality
from tillway.llm.quality_rules import evaluate_documents, compute_document_metrics
from tillway.llm.schema import BENCHMARK, DOCUMENTS, LABELS
from tillway.llm.substrings import remove_repeated_passages
from tillway.llm.toxicity import fit_toxicity_model, score_toxicity
from tillway.plans.workspace import materialize

VOCABULARY_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
# This example key makes results reproducible but is not secure; pass a secret key for real data.
EXAMPLE_KEY = b"tillway example key"


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained only on heuristic labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "score", "kept"
    )


def round_trip_digests() -> list[Column]:
    """Return columns for the id, token count, and digests of the token ids and decoded text."""
    return [
        col("doc_id"),
        col("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of both forms."""
    docs = DOCUMENTS.read(spark, data_dir)
    vocabulary = Vocabulary.named(VOCABULARY_FILE)
    return encode_documents(docs, vocabulary, decode=True).select(round_trip_digests())


def clause_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the ids."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_toxicity_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its document- and host-level rule results."""
    doc_metrics = compute_document_metrics(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text", "source")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_documents(materialize(doc_metrics.drop("text")))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_failure_rate"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` passages, with matched item count and coverage."""
    flagged = flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "n_items", "coverage")


def hypervector_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the ids from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shingle_jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_classes(DOCUMENTS.read(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, returning word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each common line only under its largest id; return line counts and a text digest."""
    deduplicated = remove_common_lines(DOCUMENTS.read(spark, data_dir), keep="last")
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: bytes = EXAMPLE_KEY
) -> DataFrame:
    """Replace PII with surrogates, returning each document's text and replacement count."""
    return pseudonymize(DOCUMENTS.read(spark, data_dir), key).select(
        "doc_id", "text", "n_replaced"
    )
