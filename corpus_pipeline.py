"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns. ``sf_dir`` is the directory containing
the ``documents`` and ``benchmark`` tables. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillway.llm.bpe import Vocabulary, encode_documents
from tillway.llm.decontamination import flag_contaminated
from tillway.llm.frames import checkpoint_to_parquet
from tillway.llm.jaccard import drop_near_duplicates
from tillway.llm.lines import remove_common_lines
from tillway.llm.quality_rules import evaluate_documents, compute_document_metrics
from tillway.llm.queries import VOCABULARY_FILE, round_trip_digests
from tillway.llm.schema import BENCHMARK, DOCUMENTS


def _rename_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename columns outside the documents schema so operator outputs cannot overwrite them."""
    schema_columns = DOCUMENTS.schema.names
    return docs.toDF(
        *(
            c if c in schema_columns else f"extra_{i}"
            for i, c in enumerate(docs.columns)
        )
    )


def _restore_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(_rename_extra_columns(docs).columns).toDF(*docs.columns)


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, too short, repetitive or from a blocked host."""
    evaluated_df = evaluate_documents(
        compute_document_metrics(_rename_extra_columns(docs))
    )
    return _restore_input_columns(docs, evaluated_df.filter("kept"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more documents from all but the one with the largest ID.

    No rows are dropped. ``text`` and ``n_chars`` are updated only where lines were removed.
    All other rows, including those with a null text or ID, are unchanged.
    """
    deduplicated_df = remove_common_lines(_rename_extra_columns(docs), keep="last")
    new_values = {"text": col("kept_text"), "n_chars": length("kept_text")}
    updates = {
        name: when(col("n_dropped") > 0, value).otherwise(col(name))
        for name, value in new_values.items()
        if name in docs.columns
    }
    return _restore_input_columns(docs, deduplicated_df.withColumns(updates))


def keep_one_per_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group.

    Rows with no words or a null ID are excluded from grouping and always retained.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are retained."""
    flagged_df = flag_contaminated(
        _rename_extra_columns(docs), BENCHMARK.read(spark, sf_dir)
    )
    return _restore_input_columns(docs, flagged_df.filter("NOT contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``token_ids`` with digests of the IDs and the decoded text.

    Null text is encoded as an empty string.
    """
    encoded_df = encode_documents(docs, Vocabulary.named(VOCABULARY_FILE), decode=True)
    return encoded_df.select(*round_trip_digests(), "token_ids")


STAGES = [
    ("quality_rules", keep_quality_documents),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", keep_one_per_duplicate_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
