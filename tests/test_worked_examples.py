"""Test metrics on small synthetic datasets with hand-computed expected values."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_rows
from tests.crashing import Crash, inject_crash
from tests.frames import create_df
from tillway.crossfeed.metrics import daily_city_metrics, revenue_by_channel
from tillway.sales import habits
from tillway.sales.cleaning import clean_sales, filter_valid_sales
from tillway.sales.schema import RAW_SALE_SCHEMA
from tillway.shop.metrics import kpis_by_city
from tillway.shop.schema import TRANSACTION_MESSAGE_SCHEMA
from tillway.sources import upsert
from tillway.trips import alerts, charts, metrics, validation
from tillway.trips.schema import TRIP_MESSAGE
from tillway.trips.summary import merge_into_daily_summary

TRIPS = [
    ("T1", "Car", "East", 1.0, 80_000, "2024-01-01 08:00:00"),
    ("T1", "Car", "East", 1.0, 80_000, "2024-01-01 08:00:00"),
    ("T2", "Bus", "East", 2.0, 100_001, "2024-01-01 09:00:00"),
    ("T2", "Bus", "East", 2.0, 10, "2024-01-01 09:59:59"),
    ("T3", None, "West", 3.0, None, "2024-01-02 23:00:00"),
    ("T3", None, "West", 3.0, None, "2024-01-02 23:00:00"),
    ("T3", "Car", "West", 3.0, 5, "junk"),
    ("T4", "Car", None, 4.0, 20_000, "2024-01-01 08:59:59"),
]
PURCHASES = [
    (1, "Lamp", 10.0, "East", "2024-01-01 10:00:00"),
    (2, "Lamp", float("nan"), "East", "2024-01-03 10:00:00"),
    (3, "Sofa", 30.0, None, "2024-01-01 10:00:00"),
    (4, None, None, "West", "junk"),
]
SALES = [
    ("S1", "Ada", "Lamp", None, 5.0, 2, "2024-01-05"),
    ("S1", "Ada", "Lamp", None, 5.0, 2, "2024-01-05"),
    ("S1", "Ada", "Desk", None, 20.0, 1, "2024-01-05"),
    ("S1", "Bo", "Lamp", None, 5.0, 1, "2024-01-31"),
    ("S2", "Ada", "Lamp", None, 5.0, 1, "2024-03-01"),
    ("S2", "Ada", "Desk", None, 20.0, 1, "2024-03-01"),
    ("S2", "Ada", "Rug", None, 1.0, 1, "2024-03-01"),
    ("S3", "Cy", None, None, 7.0, 1, "2024-02-29"),
]


@pytest.fixture(scope="module")
def received(spark):
    return create_df(spark, TRIPS, TRIP_MESSAGE)


@pytest.fixture(scope="module")
def trips(received):
    return metrics.timed_trips(received)


@pytest.fixture(scope="module")
def purchases(spark):
    return create_df(spark, PURCHASES, TRANSACTION_MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def raw_sales(spark):
    return create_df(spark, SALES, RAW_SALE_SCHEMA)


def test_id_collisions(received):
    expected = [("T1", 2, 1, "repeated"), ("T2", 2, 2, "reused"), ("T3", 3, 2, "both")]
    assert_rows(validation.find_id_collisions(received), expected)


def test_anomaly_rates(trips):
    expected = [
        ("East", "Car", 2, 0, 0, 0.0, 80_000),
        ("East", "Bus", 2, 1, 1, 0.5, 100_001),
    ]
    assert_rows(alerts.anomaly_rates(trips), expected)


def test_downsamples_fares_into_two_buckets(trips):
    def make_timestamp(*time_parts: int) -> datetime:
        return datetime(2024, 1, 1, *time_parts)

    assert_rows(
        charts.downsample_fares(trips, points=2),
        [
            (
                0,
                make_timestamp(8),
                make_timestamp(8, 59, 59),
                3,
                20_000,
                80_000,
                60_000.0,
            ),
            (1, make_timestamp(9), make_timestamp(9, 59, 59), 2, 10, 100_001, 50_005.5),
        ],
    )


def test_kpis_by_location(trips):
    expected = [("East", 4, 260_011, 8, 2, "Bus"), ("West", 2, 0, 23, 2, None)]
    assert_rows(metrics.compute_kpis_by_location(trips), expected)


def test_kpis_by_city(purchases):
    assert_rows(
        kpis_by_city(purchases),
        [
            (False, "East", 2, 10.0, 10.0, 1),
            (False, "West", 1, 0.0, None, 1),
            (True, None, 4, 40.0, 20.0, 3),
        ],
    )


def test_revenue_by_channel(raw_sales, purchases):
    assert_rows(
        revenue_by_channel(clean_sales(raw_sales), purchases),
        [
            ("Lamp", 3, 20.0, 2, 10.0, 30.0),
            ("Desk", 2, 40.0, 0, 0.0, 40.0),
            ("Rug", 1, 1.0, 0, 0.0, 1.0),
            ("Sofa", 0, 0.0, 1, 30.0, 30.0),
        ],
    )


def test_daily_city_metrics(purchases, received):
    assert_rows(
        daily_city_metrics(purchases, received),
        [
            ("East", date(2024, 1, 1), 1, 10.0, 4, 260_011),
            ("East", date(2024, 1, 3), 1, 0.0, 0, 0),
            ("West", date(2024, 1, 2), 0, 0.0, 2, 0),
        ],
    )


def test_customer_retention(raw_sales):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    assert_rows(
        habits.customer_retention(clean_sales(raw_sales)),
        [
            (january, january, 2, 2, 1.0, 35.0),
            (january, february, 2, 0, 0.0, 0.0),
            (january, march, 2, 1, 0.5, 26.0),
            (february, february, 1, 1, 1.0, 7.0),
            (february, march, 1, 0, 0.0, 0.0),
        ],
    )


def test_products_bought_together(raw_sales):
    pairs_df = habits.products_bought_together(filter_valid_sales(raw_sales))
    assert_rows(pairs_df, [("Desk", "Lamp", 2, 2, 3, 1.0)])


def test_rejects_load_id_reused_for_different_trips_even_after_crash(
    spark, received, tmp_path
):
    def merge_and_count_trips(rows: list[tuple]) -> int:
        summary_df = merge_into_daily_summary(
            create_df(spark, rows, TRIP_MESSAGE), str(tmp_path), "monday"
        )
        return summary_df.groupBy().sum("trip_count").first()[0]

    # Same aggregates as TRIPS, but the duplicated trip has a different ID.
    conflicting_trips = [("T9", *TRIPS[0][1:])] * 2 + TRIPS[2:]
    with inject_crash(upsert, "replace_partitions"), pytest.raises(Crash):
        merge_and_count_trips(TRIPS)
    for replayed_trips in (TRIPS, TRIPS[::-1]):
        with pytest.raises(ValueError, match="is taken"):
            merge_and_count_trips(conflicting_trips)
        assert merge_and_count_trips(replayed_trips) == 7
