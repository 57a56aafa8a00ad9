"""Parsing and validation of JSON messages, one per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillway.operators.cleaning import with_column_evaluated_once

# By default, Spark's JSON parser accepts single quotes and parses the string "NaN" as a number.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_damage"


def is_blank(body: Column) -> Column:
    """Check whether a line is null, empty or only whitespace."""
    return body.isNull() | (~body.startswith("{") & ~body.rlike(r"(?U)\S"))


def _is_single_json_object(body: Column) -> Column:
    """Check whether a string is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the string
    in an array with a sentinel derived from its hash, which must parse as the second element.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    items = from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS)
    return body.rlike(r"\A\s*\{") & get(items, 1)["seal"].eqNullSafe(sentinel)


def parse_and_validate_messages(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed fields of ``body`` and the ``is_object`` and ``has_unfit_field`` flags.

    A field that is missing or has the wrong type becomes null without affecting the others. All
    fields are null unless the body is exactly one JSON object.
    """
    body, message = col("body"), col("_message")
    parse_schema = StructType([*schema]).add(_CORRUPT_RECORD_COLUMN, "string")
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed_df = lines_df.withColumn("_message", from_json(body, parse_schema, options))

    # Fast path: an object whose only closing brace is its last character has no trailing content.
    # This avoids a second parse for nearly all messages.
    first_brace_pos = octet_length(substring_index(body, "}", 1)) + 1
    is_simple_object = message[_CORRUPT_RECORD_COLUMN].isNull() & (
        first_brace_pos == octet_length(body)
    )
    validated_df = with_column_evaluated_once(
        parsed_df, "is_object", is_simple_object | _is_single_json_object(body)
    )
    return validated_df.select(
        *lines_df.columns,
        *(when(col("is_object"), message[name]).alias(name) for name in schema.names),
        "is_object",
        message[_CORRUPT_RECORD_COLUMN].isNotNull().alias("has_unfit_field"),
    )


def parse_messages(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank ``body`` into typed columns, followed by the other input columns."""
    passthrough_columns = [name for name in lines_df.columns if name != "body"]
    messages_df = parse_and_validate_messages(
        lines_df.filter(~is_blank(col("body"))), schema
    )
    return messages_df.select(*schema.names, *passthrough_columns)
