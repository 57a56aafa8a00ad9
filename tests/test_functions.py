"""Tests for timestamp parsing, aggregate measures and label formatting."""

import re
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_rows
from tests.frames import create_df
from tillway.functions import labels, times
from tillway.functions.keys import row_hash
from tillway.functions.measures import top_label, money_sum, nan_as_null, sum_or_zero
from tillway.plans.execution import session_setting


def evaluate(spark, function, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


VALID_TIMESTAMPS = {
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-12-01T10:20:30": datetime(2025, 12, 1, 10, 20, 30),
    "2025-12-01T10:20:30Z": datetime(2025, 12, 1, 10, 20, 30),
    " 2025-12-01 10:20:30\t": datetime(2025, 12, 1, 10, 20, 30),
    "2025-12-01 10:20:30.1234567": datetime(2025, 12, 1, 10, 20, 30, 123456),
    "2025-12-01 10:20:30+07:00": datetime(2025, 12, 1, 3, 20, 30),
    "2025-12-01T10:20-0130": datetime(2025, 12, 1, 11, 50),
    "2025-12-01 10:20+07": datetime(2025, 12, 1, 3, 20),
    "2025-12-01T10": datetime(2025, 12, 1, 10),
    "2024-02-29": datetime(2024, 2, 29),
    "1500-01-01 00:00:00": datetime(1500, 1, 1),
}
# Synthetic inputs, each deliberately malformed in one way.
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2025",
    "2025-12",
    "10:20:30",
    "1764578397",
    "01/12/2025 10:20:30",
    "2025-1-1 10:20:30",
    "2025-12-01 10:20:3Z",
    "2025-12-01 1:2:3+01",
    "2025-12-01T",
    "2025-11-31 10:20:30",
    "2025-12-01 24:00:00",
    "2025-12-01 10:20:60",
    "2025-12-01 10:20:30+25:00",
    "2025-12-01 10:20:30 Asia/Tokyo",
    "0000-01-01 00:00:00",
    "0000-01-01",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_timestamps_parse_as_utc_in_any_session_time_zone(spark, zone):
    with session_setting(spark, "spark.sql.session.timeZone", zone):
        assert evaluate(spark, times.iso_timestamp, VALID_TIMESTAMPS) == [
            *VALID_TIMESTAMPS.values()
        ]
        assert set(evaluate(spark, times.iso_timestamp, INVALID_TIMESTAMPS)) == {None}


def single_edit_variants(text: str) -> set[str]:
    """Return variants of ``text`` with at most one character substituted, inserted or deleted."""
    return {
        text[:position] + inserted + text[position + n_deleted :]
        for position in range(len(text) + 1)
        for n_deleted in (0, 1)
        for inserted in ["", *"019 -:TZ.+x"]
    }


def double_edit_variants(text: str) -> list[str]:
    return sorted(
        {
            second_edit
            for first_edit in single_edit_variants(text)
            for second_edit in single_edit_variants(first_edit)
        }
    )


def python_time(text: str) -> datetime | None:
    offset_pattern = r"Z|[+-](0\d|1[0-7])(:?[0-5]\d)?"
    timestamp_pattern = (
        rf"\d\d\d\d-\d\d-\d\d([ T]\d\d(:\d\d(:\d\d(\.\d+)?)?)?({offset_pattern})?)?"
    )
    try:
        parsed = datetime.fromisoformat(
            re.fullmatch(timestamp_pattern, text.strip())[0]
        )
    except (TypeError, ValueError):
        return None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def python_date(text: str) -> date | None:
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


@pytest.mark.parametrize(
    ("function", "by_python", "text"),
    [
        (times.iso_timestamp, python_time, "2024-02-19 13:05:09"),
        (times.strict_date, python_date, "2024-02-29"),
    ],
)
def test_parsing_mutated_input_matches_python_reference(
    spark, function, by_python, text
):
    variants = double_edit_variants(text)
    results = zip(variants, evaluate(spark, function, variants), strict=True)
    assert [
        (text, actual) for text, actual in results if actual != by_python(text)
    ] == []


def test_time_buckets_are_start_inclusive_and_round_down_before_epoch(spark):
    texts = ["2025-12-01 00:00:09.999", "2025-12-01 00:00:10", "1969-12-31 23:59:59.5"]

    def evaluate_on_timestamps(function) -> list:
        return evaluate(spark, lambda text: function(times.iso_timestamp(text)), texts)

    assert evaluate_on_timestamps(
        lambda timestamp: times.bucket_start(timestamp, 10)
    ) == [
        datetime(2025, 12, 1),
        datetime(2025, 12, 1, 0, 0, 10),
        datetime(1969, 12, 31, 23, 59, 50),
    ]
    assert evaluate_on_timestamps(times.utc_hour) == [0, 0, 23]
    assert evaluate_on_timestamps(times.utc_date)[-1] == date(1969, 12, 31)


def test_money_labels_truncate_toward_zero(spark):
    amounts = [1103.0, 367.99, -1234.9, -0.5, 1e20, None]
    assert evaluate(spark, labels.money_label, amounts, "double") == [
        "Rp 1,103",
        "Rp 367",
        "Rp -1,234",
        "Rp 0",
        "Rp 100,000,000,000,000,000,000",
        None,
    ]


def test_count_and_hour_labels(spark):
    assert evaluate(spark, labels.count_label, [0, 2**53 + 1], "long") == [
        "0",
        f"{2**53 + 1:,}",
    ]
    assert evaluate(spark, labels.hour_label, [8, 23, None], "int") == [
        "8:00",
        "23:00",
        None,
    ]


def test_sums_skip_nan_and_default_to_zero(spark):
    def sum_ignoring_nan(value):
        return sum_or_zero(nan_as_null(value))

    assert evaluate(
        spark, sum_ignoring_nan, [1.5, float("nan"), None, -0.25], "double"
    ) == [1.25]
    assert evaluate(spark, sum_ignoring_nan, [float("nan"), None], "double") == [0.0]


def test_money_sum_is_exact_when_scale_is_given(spark):
    assert evaluate(spark, lambda value: money_sum(value, 2), [0.1, 0.2], "double") == [
        0.3
    ]
    assert evaluate(spark, money_sum, [0.1, 0.2], "double") == [0.1 + 0.2]


def test_top_label_skips_null_and_breaks_ties_by_name(spark):
    scores_df = create_df(
        spark, [(None, 9), ("b", 5), ("a", 5), ("c", 4)], "label string, score long"
    )
    assert collect_rows(scores_df.agg(top_label(col("label"), col("score")))) == [
        ("a",)
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = create_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2
