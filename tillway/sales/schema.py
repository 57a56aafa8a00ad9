"""Schemas for the sales feed."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_SALE_LINE_FIELDS = [
    StructField("transaction_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("product", StringType()),
    StructField("category", StringType()),
    StructField("price", DoubleType()),
    StructField("quantity", IntegerType()),
]

# One row of an export, with fields in CSV column order.
RAW_SALE_SCHEMA = StructType(
    [*_SALE_LINE_FIELDS, StructField("transaction_date", StringType())]
)

CLEAN_SALE_SCHEMA = StructType(
    [
        *_SALE_LINE_FIELDS,
        StructField("transaction_date", DateType()),
        StructField("total_amount", DoubleType()),
    ]
)
