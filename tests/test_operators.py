"""Tests for the cleaning, ranking, aggregate, set and time series operators."""

import operator
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df
from tillway.operators import aggregates, cleaning, ranking, sets, timeseries
from tillway.operators.merging import keep_stored, merge_rows
from tillway.plans import sizing
from tillway.plans.execution import session_setting

NAN = float("nan")


def timestamp_at(minute: int, second: int = 0) -> datetime:
    return datetime(2025, 12, 1, 8, minute, second)


class TestCleaning:
    @pytest.fixture
    def times(self, spark):
        return create_df(
            spark, [("2025-12-01 08:00:00",), (None,), ("soon",)], "timestamp string"
        )

    def test_invalid_timestamp_is_nulled_or_dropped(self, times):
        assert_rows(
            cleaning.parse_timestamp(times, on_error="null"),
            [(timestamp_at(0),), (None,), (None,)],
        )
        assert_rows(
            cleaning.parse_timestamp(times, on_error="drop"), [(timestamp_at(0),)]
        )

    def test_strict_parse_fails_on_invalid_timestamp_but_allows_null(self, times):
        with pytest.raises(Exception, match="unreadable time: soon"):
            cleaning.parse_timestamp(times).collect()
        valid_df = times.filter(~col("timestamp").eqNullSafe("soon"))
        assert_rows(cleaning.parse_timestamp(valid_df), [(timestamp_at(0),), (None,)])

    def test_parse_timestamp_is_idempotent(self, times):
        parsed_df = cleaning.parse_timestamp(times, on_error="null")
        assert_rows(
            cleaning.parse_timestamp(parsed_df, on_error="drop"), [(timestamp_at(0),)]
        )

    def test_rejects_unknown_error_mode(self, times):
        with pytest.raises(ValueError, match="on_error"):
            cleaning.parse_timestamp(times, on_error="skip")

    def test_parse_date_keeps_only_valid_dates_in_exact_format(self, spark):
        date_strings = [
            "29/02/2024",
            "29/02/2025",
            "1/2/2024",
            " 01/02/2024",
            "2024-02-01",
            "",
            None,
        ]
        dates_df = create_df(spark, [(value,) for value in date_strings], "day string")
        assert_rows(
            cleaning.parse_date(dates_df, "day", "dd/MM/yyyy"), [(date(2024, 2, 29),)]
        )

    def test_required_and_positive_filters_drop_nan(self, spark):
        prices_df = create_df(spark, [(1.0,), (0.0,), (NAN,), (None,)], "price double")
        assert_rows(cleaning.require_columns(prices_df, ["price"]), [(1.0,), (0.0,)])
        assert_rows(cleaning.keep_positive(prices_df, ["price"]), [(1.0,)])

    def test_dimension_filter_is_exact_and_optional(self, spark):
        cities_df = create_df(spark, [("A",), ("a",), ("",), (None,)], "city string")
        assert_rows(cleaning.filter_dimension(cities_df, "city", ""), [("",)])
        assert_rows(cleaning.filter_dimension(cities_df, "city"), cities_df)


class TestRanking:
    def test_ranks_are_consecutive_across_partitions(self, spark):
        rng = random.Random(1)
        rows = [(f"k{n}", rng.choice([7, 7, rng.randrange(50)])) for n in range(2000)]
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            ranked_df = ranking.rank_by(
                create_df(spark, rows, "key string, n long"), "n", "key"
            )
        assert ranked_df.rdd.getNumPartitions() == 8
        sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
        assert collect_rows(ranked_df) == [
            (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
        ]

    def test_top_k_breaks_ties_by_key_with_null_last(self, spark):
        df = create_df(
            spark, [(None, 5), ("b", 5), ("a", 5), ("c", 9)], "key string, n long"
        )
        top_df = ranking.top_k(df, ranking.measure_sort_order("n", "key"), 3)
        assert collect_rows(top_df) == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]

    def test_latest_rows_ascending_returns_same_rows_in_reverse_order(self, spark):
        newest_first = [
            (1.0, timestamp_at(9)),
            (1.0, timestamp_at(9)),
            (NAN, timestamp_at(9)),
            (None, timestamp_at(9)),
            (0.0, timestamp_at(1)),
        ]
        df = create_df(
            spark, [(5.0, None), *newest_first[::-1]], "x double, timestamp timestamp"
        )
        assert_rows(
            ranking.get_latest_rows(df, 5),
            [(1 + n, *row) for n, row in enumerate(newest_first)],
        )
        assert_rows(
            ranking.get_latest_rows_ascending(df, 5),
            [(5 - n, *row) for n, row in enumerate(newest_first)],
        )

    def test_newest_row_breaks_ties_with_null_last(self, spark):
        rows = [(None, timestamp_at(9)), (NAN, timestamp_at(9)), (1.0, timestamp_at(1))]
        df = create_df(spark, rows, "x double, timestamp timestamp")
        assert_rows(df.agg(ranking.newest_row(["x"])["x"]), [(NAN,)])

    def test_preview_returns_first_rows(self, spark):
        assert ranking.preview(spark.range(100), 2) == [{"id": 0}, {"id": 1}]


class TestAggregates:
    def test_row_count(self, spark):
        assert_rows(aggregates.row_count(spark.range(7)), [(7,)])

    def test_share_is_null_when_total_is_zero(self, spark):
        totals_df = create_df(spark, [(4.0,), (-4.0,)], "x double")
        assert_rows(
            aggregates.with_share(totals_df, "x", "share"), [(4.0, None), (-4.0, None)]
        )


class TestSets:
    def test_union_matches_columns_by_name_and_keeps_duplicates(self, spark):
        old_schema_df = create_df(spark, [("x", 1), ("x", 1)], "b string, a int")
        new_schema_df = create_df(spark, [(2, "y", 0.5)], "a int, b string, c double")
        assert_rows(
            sets.union_all(new_schema_df, old_schema_df),
            [(2, "y", 0.5), (1, "x", None), (1, "x", None)],
        )

    @pytest.mark.parametrize("broadcast_limit", [sizing.MAX_BROADCAST_BYTES, 0])
    def test_find_new_rows_uses_null_and_nan_safe_equality(
        self, spark, monkeypatch, broadcast_limit
    ):
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_limit)
        schema = "a string, x double"
        existing_df = create_df(spark, [(None, NAN), ("a", 0.0), ("a", None)], schema)
        incoming_df = create_df(
            spark, [(None, NAN), ("a", -0.0), ("", NAN), (None, None)], schema
        )
        assert_rows(
            sets.find_new_rows(incoming_df, existing_df), [("", NAN), (None, None)]
        )

    def test_explode_range_generates_complete_large_range_across_partitions(
        self, spark
    ):
        ranges_df = create_df(spark, [(400_000,), (1,), (0,)], "last long")
        exploded_df = sets.explode_range(ranges_df, lit(1), col("last"), "n")
        partition_count = count_distinct("task")
        grouped = exploded_df.withColumn("task", spark_partition_id()).groupBy("last")
        assert_rows(
            grouped.agg(
                count("*"), count_distinct("n"), F.max("n"), partition_count > 1
            ),
            [(400_000, 400_000, 400_000, 400_000, True), (1, 1, 1, 1, False)],
        )

    def test_merge_applies_rules_only_to_matched_keys(self, spark):
        schema = "key string, n long, born string, seen string"
        existing_df = create_df(
            spark, [(None, 1, "old", "old"), ("a", 2, "old", "old")], schema
        )
        updates_df = create_df(
            spark, [(None, 10, "new", None), ("b", 20, "new", "new")], schema
        )
        merged_df = merge_rows(
            existing_df, updates_df, ["key"], {"n": operator.add, "born": keep_stored}
        )
        assert_rows(
            merged_df,
            [(None, 11, "old", None), ("a", 2, "old", "old"), ("b", 20, "new", "new")],
        )


class TestTimeSeries:
    @pytest.fixture
    def events(self, spark):
        return create_df(
            spark,
            [(timestamp_at(0),), (timestamp_at(0, 59),), (timestamp_at(3),), (None,)],
            "timestamp timestamp",
        )

    @pytest.fixture
    def minutes(self, events):
        return timeseries.aggregate_by_time_bucket(events, 60, count("*").alias("n"))

    def test_gaps_are_filled_with_zeros(self, minutes):
        filled_df = timeseries.fill_gaps(minutes, 60)
        assert_rows(
            filled_df,
            [
                (timestamp_at(0), 2),
                (timestamp_at(1), 0),
                (timestamp_at(2), 0),
                (timestamp_at(3), 1),
            ],
        )

    def test_span_sets_first_and_last_bucket(self, minutes):
        time_range = (
            timestamp_at(2, 30).replace(tzinfo=timezone.utc),
            timestamp_at(4).replace(tzinfo=timezone.utc),
        )
        filled_df = timeseries.fill_gaps(minutes, 60, span=time_range)
        assert_rows(
            filled_df,
            [(timestamp_at(2), 0), (timestamp_at(3), 1), (timestamp_at(4), 0)],
        )

    def test_rejects_timezone_naive_span(self, minutes):
        with pytest.raises(ValueError, match="time zone"):
            timeseries.fill_gaps(minutes, 60, span=(timestamp_at(0), timestamp_at(1)))

    def test_fill_missing_dates_uses_global_date_range_for_each_key(self, spark):
        first = date(2024, 2, 28)
        middle = date(2024, 2, 29)
        last = date(2024, 3, 1)
        rows = [(None, first, 1.5), ("a", last, 2.5)]
        daily_df = create_df(spark, rows, "key string, day date, x double")
        assert_rows(
            timeseries.fill_missing_dates(daily_df, "day", ["key"]),
            [(None, first, 1.5), (None, middle, 0.0), (None, last, 0.0)]
            + [("a", first, 0.0), ("a", middle, 0.0), ("a", last, 2.5)],
        )

    @pytest.mark.parametrize(("n", "kept"), [(1, 1), (2, 3), (3, 3), (4, 4)])
    def test_latest_buckets_filter_keeps_whole_buckets_or_all_rows(
        self, events, minutes, n, kept
    ):
        assert (
            timeseries.filter_to_latest_buckets(events, minutes, "n", n).count() == kept
        )

    def test_consecutive_buckets_are_grouped_by_key_and_split_at_gaps(self, spark):
        rows = [
            ("a", timestamp_at(0)),
            ("a", timestamp_at(1)),
            ("b", timestamp_at(2)),
            ("a", timestamp_at(3)),
        ]
        buckets_df = create_df(spark, rows, "key string, bucket_start timestamp")
        assert_rows(
            timeseries.aggregate_consecutive_buckets(buckets_df, 60, "key", count("*")),
            [
                ("a", timestamp_at(0), timestamp_at(2), 2),
                ("a", timestamp_at(3), timestamp_at(4), 1),
                ("b", timestamp_at(2), timestamp_at(3), 1),
            ],
        )
