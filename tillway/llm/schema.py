"""Schemas of the corpus tables."""

from pyspark.sql.types import StructType

from tillway.sources.catalog import Table

DOCUMENTS = Table(
    "documents",
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
    .add("n_chars", "long"),
)
BENCHMARK = Table(
    "benchmark", StructType().add("item_id", "long").add("text", "string")
)
LABELS = Table(
    "labels",
    StructType()
    .add("doc_id", "long")
    .add("quality", "integer")
    .add("toxic", "integer"),
)
