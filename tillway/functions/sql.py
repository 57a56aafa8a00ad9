"""DuckDB SQL equivalents of the shared expressions, used in the tests' reference queries."""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?"
)

# Parses the ``timestamp`` column. DuckDB does not accept hour-only times, and accepts an offset
# only after seconds; the unsupported formats are tested without SQL.
EVENT_TIME = f"""CASE WHEN regexp_full_match(trim("timestamp"), '{_ISO_TIMESTAMP_PATTERN}')
                       AND trim("timestamp") >= '0001'
    THEN CASE WHEN regexp_matches("timestamp", ':.*[+-]')
         THEN make_timestamp(epoch_us(try_cast(trim("timestamp") AS TIMESTAMPTZ)))
         ELSE try_cast(trim("timestamp") AS TIMESTAMP) END END"""

ARRIVAL_TIME = "make_timestamp(epoch_us(arrived_at))"


def select_with_parsed_timestamps(table: str) -> str:
    """Build a query that selects a feed's rows with event and arrival times as UTC timestamps."""
    return f"""SELECT * REPLACE ({EVENT_TIME} AS "timestamp", {ARRIVAL_TIME} AS arrived_at)
               FROM {table}"""


def bucket_start(bucket_seconds: int) -> str:
    """Build an expression for the start of the time bucket containing ``timestamp``."""
    return f'time_bucket(INTERVAL {bucket_seconds} SECOND, "timestamp")'


def gap_filled_series(
    source_query: str, bucket_seconds: int, agg_expr: str, alias: str
) -> str:
    """Build a query that aggregates ``source_query`` by time bucket, filling gaps with 0."""
    return f"""
    WITH sparse AS (
        SELECT {bucket_start(bucket_seconds)} AS bucket_start, {agg_expr} AS figure
        FROM ({source_query}) WHERE "timestamp" IS NOT NULL GROUP BY bucket_start),
    spine AS (
        SELECT unnest(generate_series(min(bucket_start), max(bucket_start),
                                      INTERVAL {bucket_seconds} SECOND)) AS bucket_start
        FROM sparse)
    SELECT bucket_start, coalesce(figure, 0) AS {alias}
    FROM spine LEFT JOIN sparse USING (bucket_start)"""


def format_thousands(value: str) -> str:
    """Build an expression that truncates a number toward zero and adds thousands separators."""
    return f"format('{{:,}}', trunc({value})::BIGINT)"
