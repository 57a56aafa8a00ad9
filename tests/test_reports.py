"""Test the shop and trip dashboards on synthetic messages with hand-computed expected values."""

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df, write_lines, write_rows
from tillway.shop import metrics as shop_metrics
from tillway.shop.report import refresh_transaction_kpis, run_transaction_report
from tillway.shop.schema import LAKE_TRANSACTION_SCHEMA, TRANSACTION_MESSAGE_SCHEMA
from tillway.trips import alerts, metrics
from tillway.trips.report import refresh_trip_kpis, run_trip_report
from tillway.trips.schema import LAKE_TRIP, TRIP_MESSAGE

TRANSACTIONS = [
    (100, "Laptop", 1000, "North", "2024-01-01 10:00:00"),
    (101, "Mouse", 51, "North", "2024-01-01 10:00:09"),
    (100, "Mouse", 52, "South", "2024-01-01 10:00:30"),
]
TRIPS = [
    ("TRIP-1", "Car", "South", 1.5, 80_000, "2024-01-01 08:00:00"),
    ("TRIP-2", "Bus", "South", 2.0, 100_000, "2024-01-01 08:00:09"),
    ("TRIP-3", "Car", "East", 3.0, 80_001, "2024-01-01 09:00:00"),
    ("TRIP-4", "Taxi", "East", 4.0, 99_999, "2024-01-01 09:00:10"),
    ("TRIP-5", None, None, 5.0, 15_000, "2024-01-01 07:59:59"),
    ("TRIP-6", "Car", "North", 6.0, 150_000, "junk"),
]


def land(base_dir, filename: str, schema, rows) -> list[str]:
    messages = (json.dumps(dict(zip(schema.names, row))) for row in rows)
    write_lines(base_dir / "landing" / filename, *messages)
    return [str(base_dir / subdir) for subdir in ("landing", "lake", "checkpoint")]


def column(df, name: str) -> list:
    return [value for (value,) in collect_rows(df.orderBy(df.columns[0]).select(name))]


@pytest.fixture(scope="module")
def shop_lake(spark, tmp_path_factory):
    paths = land(
        tmp_path_factory.mktemp("shop"),
        "1.json",
        TRANSACTION_MESSAGE_SCHEMA,
        TRANSACTIONS,
    )
    refresh_transaction_kpis(spark, *paths)
    return paths[1]


def test_shop_dashboard_for_all_cities(spark, shop_lake, tmp_path):
    tables = run_transaction_report(spark, shop_lake, str(tmp_path))

    assert {table_dir.name for table_dir in tmp_path.iterdir()} == set(tables)
    assert_rows(tables["kpis"], [(3, 1103.0, 1103 / 3, 2, "3", "Rp 1,103", "Rp 367")])
    assert_rows(tables["cities"], [(1, "North"), (2, "South")])
    assert_rows(tables["product_revenue"], [(1, "Mouse", 103.0), (2, "Laptop", 1000.0)])
    assert_rows(
        tables["city_revenue"],
        [(1, "North", 1051.0, 1051 / 1103), (2, "South", 52.0, 52 / 1103)],
    )
    assert column(tables["revenue_trend"], "revenue") == [1051, 0, 0, 52]
    assert column(tables["latest_transactions"], "price") == [52, 51, 1000]


def test_shop_dashboard_with_city_filter_still_lists_all_cities(
    spark, shop_lake, tmp_path
):
    tables = run_transaction_report(spark, shop_lake, str(tmp_path), city="South")

    assert_rows(tables["kpis"], [(1, 52.0, 52.0, 1, "1", "Rp 52", "Rp 52")])
    assert column(tables["cities"], "city") == ["North", "South"]
    assert_rows(tables["revenue_trend"], [(datetime(2024, 1, 1, 10, 0, 30), 52.0)])
    assert column(tables["latest_transactions"], "city") == ["South"]


@pytest.mark.parametrize("damaged", ["timestamp", "user_id"])
def test_file_with_corrupt_column_is_excluded_from_all_panels(spark, tmp_path, damaged):
    for name in ("sound", "damaged"):
        path = tmp_path / f"lake/{name}.parquet"
        write_rows(
            path,
            LAKE_TRANSACTION_SCHEMA,
            [(1, "Lamp", 100.0, name, datetime(2024, 1, 1))],
        )
    chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(LAKE_TRANSACTION_SCHEMA.names.index(damaged))
    )
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset)
        # Overwrite the column chunk to simulate a bad disk block.
        file.write(b"\xff" * chunk.total_compressed_size)

    tables = run_transaction_report(spark, f"{tmp_path}/lake", f"{tmp_path}/report")

    assert column(tables["kpis"], "total_revenue") == [100.0]
    assert column(tables["revenue_trend"], "revenue") == [100.0]
    assert column(tables["latest_transactions"], "city") == column(
        tables["cities"], "city"
    )


def test_span_excludes_outlier_timestamps_from_time_series(spark, tmp_path):
    timestamps = [datetime(1970, 1, 1), datetime(2024, 1, 1, 0, 1)]
    span = tuple(
        datetime(2024, 1, 1, 0, minute, tzinfo=timezone.utc) for minute in (0, 1)
    )
    purchases = [(1, "P", 2.0, "A", ts) for ts in timestamps]
    write_rows(tmp_path / "shop/1.parquet", LAKE_TRANSACTION_SCHEMA, purchases)
    write_rows(
        tmp_path / "trips/1.parquet",
        LAKE_TRIP,
        [("T", "V", "A", 1.0, 2, ts) for ts in timestamps],
    )
    shop_df, trips_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("shop", "trips")
    )

    shop_tables = run_transaction_report(
        spark, f"{tmp_path}/shop", f"{tmp_path}/a", span=span
    )
    trip_tables = run_trip_report(
        spark, f"{tmp_path}/trips", f"{tmp_path}/b", span=span
    )

    expected_trend = [0, 0, 0, 0, 0, 0, 2]
    assert column(shop_tables["revenue_trend"], "revenue") == expected_trend
    assert (
        column(shop_metrics.revenue_trend(shop_df, span=span), "revenue")
        == expected_trend
    )
    assert (
        column(metrics.compute_mobility_trend(trips_df, span=span), "total_fare")
        == expected_trend
    )
    assert column(
        metrics.compute_traffic_per_window(trips_df, span=span), "trip_count"
    ) == [0, 1]
    assert column(trip_tables["traffic_per_minute"], "trip_count") == [0, 1]
    assert column(trip_tables["kpis"], "total_trips") == [2]


def test_each_refresh_reads_point_in_time_snapshot(spark, tmp_path):
    first_df, second_df = (
        refresh_transaction_kpis(
            spark, *land(tmp_path, filename, TRANSACTION_MESSAGE_SCHEMA, rows)
        )
        for filename, rows in [
            ("1.json", TRANSACTIONS[:1]),
            ("2.json", TRANSACTIONS[1:]),
        ]
    )
    assert_rows(first_df, [(1, 1000.0, 1000.0, 1)])
    assert_rows(second_df, [(3, 1103.0, 1103 / 3, 2)])


def test_cities_covered_counts_null_city(spark):
    df = create_df(spark, [*TRANSACTIONS, (None,) * 5], TRANSACTION_MESSAGE_SCHEMA)
    assert_rows(shop_metrics.cities_covered(df), [(3,)])


def test_trip_dashboard(spark, tmp_path):
    paths = land(tmp_path, "1.json", TRIP_MESSAGE, TRIPS)
    assert_rows(refresh_trip_kpis(spark, *paths), [(5, 375_000, 3, "East", 8)])

    tables = run_trip_report(spark, paths[1], str(tmp_path / "report"))

    assert_rows(
        tables["kpis"],
        [(5, 375_000, "East", 8, False, False, "5", "Rp 375,000", "8:00")],
    )
    assert column(tables["traffic_per_minute"], "trip_count") == [1, 2, *[0] * 59, 2]
    assert column(tables["latest_anomalies"], "trip_id") == [
        "TRIP-2",
        "TRIP-3",
        "TRIP-4",
    ]
    assert column(tables["latest_trips"], "distance") == [5.0, 1.5, 2.0, 3.0, 4.0]
    assert column(tables["recent_fare_series"], "fare") == [
        15_000,
        80_000,
        100_000,
        80_001,
        99_999,
    ]
    assert_rows(
        tables["recent_breakdowns"].drop("breakdown"),
        [
            ("East", 180_000, 1),
            ("South", 180_000, 2),
            ("Car", 2, 1),
            ("Bus", 1, 2),
            ("Taxi", 1, 3),
        ],
    )


@pytest.mark.parametrize(
    ("run_report", "kpis"),
    [
        (run_transaction_report, (0, 0.0, None, 0, "0", "Rp 0", None)),
        (run_trip_report, (0, 0, "-", None, False, False, "0", "Rp 0", None)),
    ],
)
def test_missing_lake_produces_empty_report(spark, tmp_path, run_report, kpis):
    tables = run_report(spark, str(tmp_path / "missing"), str(tmp_path / "report"))
    assert_rows(tables.pop("kpis"), [kpis])
    assert all(df.isEmpty() for df in tables.values())


def create_timed_trips_df(spark, rows):
    return metrics.timed_trips(create_df(spark, rows, TRIP_MESSAGE))


def test_ties_are_broken_by_location_name_and_earliest_hour(spark):
    assert_rows(
        metrics.get_top_location(create_timed_trips_df(spark, TRIPS)), [("East",)]
    )
    assert_rows(metrics.get_peak_hour(create_timed_trips_df(spark, TRIPS)), [(8, 2)])
    assert_rows(
        metrics.get_top_location(create_timed_trips_df(spark, TRIPS[4:])), [("-",)]
    )
    assert_rows(metrics.get_peak_hour(create_timed_trips_df(spark, TRIPS[5:])), [])


def test_alerts_fire_strictly_above_thresholds(spark):
    assert_rows(alerts.active_alerts(create_timed_trips_df(spark, TRIPS[1:2] * 50)), [])
    assert_rows(
        alerts.active_alerts(create_timed_trips_df(spark, TRIPS[1:2] * 51)),
        [(1, "high_traffic_volume", 51, 50)],
    )
    assert_rows(
        alerts.active_alerts(
            create_timed_trips_df(spark, TRIPS), [alerts.fare_alert(99_999)]
        ),
        [(1, "high_fare", 100_000, 99_999)],
    )
