"""Tests that live view results are independent of micro-batch boundaries, restarts and replays."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.activity import recorded
from tests.comparing import assert_rows, collect_rows
from tests.crashing import Crash
from tests.frames import list_data_files, create_df, write_rows
from tests.odd_tables import generate_edge_case_transactions, generate_edge_case_trips
from tillway.commands import VIEWS
from tillway.plans.execution import session_setting
from tillway.shop.lake import load_transactions
from tillway.shop.report import run_live_transaction_report, run_transaction_report
from tillway.sources import appended
from tillway.sources.readers import read_parquet_stream
from tillway.streaming import views
from tillway.streaming.sinks import write_batches
from tillway.streaming.views import AppendView, LiveView
from tillway.trips import live
from tillway.trips.lake import load_trips
from tillway.trips.report import run_live_trip_report, run_trip_report
from tillway.trips.schema import RECEIVED_TRIP


@pytest.fixture(autouse=True)
def early_compaction():
    """Compact two batches at a time, so four batches reach the maximum compaction level."""
    with patch.multiple(appended, FAN_IN=2, MERGES_UNTIL_SETTLED=2):
        yield


class Site:
    """Test harness for a view with its own landing directory. Each run restarts the query."""

    def __init__(self, spark, view: LiveView, folder: Path):
        self.spark, self.view = spark, view
        self.landing = folder / "landing"
        self.folder = folder / "view"
        self.files = 0

    def land(self, rows: list[tuple]) -> "Site":
        self.files += 1
        write_rows(self.landing / f"{self.files}.parquet", self.view.feed, rows)
        return self

    def run(self):
        stream_df = read_parquet_stream(
            self.spark, str(self.landing), self.view.feed, max_files=1
        )
        return self.view.catch_up(stream_df, str(self.folder))

    def run_until_a_batch_is_stored_but_not_committed(self) -> None:
        def write_batches_with_crash(stream_df, write_batch, *args):
            def write_then_crash(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise Crash

            return write_batches(stream_df, write_then_crash, *args)

        with (
            patch.object(views, "write_batches", write_batches_with_crash),
            pytest.raises(StreamingQueryException, match="Crash"),
        ):
            self.run()


@pytest.mark.parametrize("name", VIEWS)
def test_micro_batches_with_restarts_and_replays_match_single_batch(
    spark, tmp_path, name
):
    view = VIEWS[name]
    rows = (
        generate_edge_case_trips()
        if view.feed == RECEIVED_TRIP
        else generate_edge_case_transactions()
    )
    rows.sort(key=lambda row: row[-1])
    first_split = len(rows) // 5
    second_split = len(rows) // 5 * 3
    harness = Site(spark, view, tmp_path / "cut")

    for batch in (rows[:first_split], rows[first_split:second_split]):
        harness.land(batch)
        if not isinstance(view, AppendView):
            harness.run_until_a_batch_is_stored_but_not_committed()
        harness.run()
    result_df = harness.land([]).land(rows[second_split:]).run()

    expected = collect_rows(Site(spark, view, tmp_path / "whole").land(rows).run())
    assert expected
    assert_rows(result_df, expected)


@pytest.mark.parametrize("name", VIEWS)
def test_view_is_readable_before_first_batch(spark, tmp_path, name):
    zeros = dict.fromkeys(
        ["total_transactions", "total_revenue", "cities_covered"], 0.0
    )
    metrics = {**zeros, "avg_transaction": None}
    kpi_rows = [
        (True, None, "kpi", label, amount, None) for label, amount in metrics.items()
    ]
    expected_by_view = {
        "shop-kpis": [(0, 0.0, None, 0)],
        "trip-kpis": [(0, 0, "-", None)],
        "shop-dashboard": kpi_rows,
    }
    assert_rows(VIEWS[name].read(spark, str(tmp_path)), expected_by_view.get(name, []))


START = datetime(2025, 12, 1)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_trip(
    seconds: int, delay: float = 0, fare: int = 100, trip_id: str = "TRIP-1"
) -> tuple:
    return (
        trip_id,
        "Cab",
        "A",
        2.0,
        fare,
        str(timestamp_at(seconds)),
        timestamp_at(seconds + delay),
    )


def test_late_trip_updates_minute_bucket_without_rewriting_files(spark, tmp_path):
    harness = Site(spark, live.TRAFFIC_PER_MINUTE, tmp_path)
    harness.land([make_trip(-60), make_trip(60)]).run()
    files_before = list_data_files(harness.folder / "table")

    traffic_df = harness.land([make_trip(-1, delay=10**7)]).run()

    assert_rows(
        traffic_df,
        [(timestamp_at(-60), 2), (timestamp_at(0), 0), (timestamp_at(60), 1)],
    )
    assert files_before < list_data_files(harness.folder / "table")


def make_purchase(
    seconds: float, price: float = 1.0, user: int = 1, city: str = "A"
) -> tuple:
    return (user, "Lamp", price, city, str(timestamp_at(seconds)), START)


def test_trend_update_reads_and_writes_only_affected_buckets(spark, tmp_path):
    harness = Site(spark, VIEWS["shop-revenue-trend"], tmp_path)
    with patch.object(appended, "FAN_IN", 8):
        harness.land([make_purchase(10 * n) for n in range(8000)]).run()
        with recorded(spark) as metrics:
            buckets_df = harness.land(
                [make_purchase(0), make_purchase(5), make_purchase(70_000)]
            ).run()
    assert (metrics.rows_scanned, metrics.rows_written) == (3, 2)
    assert_rows(
        buckets_df.filter("revenue > 1"),
        [("A", timestamp_at(0), 3, 3.0), ("A", timestamp_at(70_000), 2, 2.0)],
    )


def test_deduplicating_small_batch_scans_small_fraction_of_day(spark, tmp_path):
    harness = Site(spark, live.DISTINCT_TRIPS, tmp_path)
    trip_count = 80_000
    with patch.object(appended, "FAN_IN", 8):
        harness.land([make_trip(second) for second in range(trip_count)]).run()
        with recorded(spark) as metrics:
            distinct_df = harness.land(
                [
                    make_trip(7, delay=10**7),
                    make_trip(trip_count - 1),
                    make_trip(trip_count),
                ]
            ).run()
    assert metrics.rows_scanned < trip_count / 20 and metrics.rows_written == 1
    assert distinct_df.count() == trip_count + 1


def test_duplicate_is_dropped_after_original_is_fully_compacted(spark, tmp_path):
    harness = Site(spark, live.DISTINCT_TRIPS, tmp_path)
    day_offsets = [0, -1, 0, 30, 0, -1, 30]
    for day in day_offsets:
        harness.land([make_trip(86_400 * day)])
    assert_rows(
        harness.run().select("timestamp"),
        [(timestamp_at(86_400 * day),) for day in set(day_offsets)],
    )


def test_late_purchase_extends_and_merges_sessions(spark, tmp_path):
    harness = Site(spark, VIEWS["shop-visits"], tmp_path)
    separate_sessions = [
        (2, timestamp_at(0), timestamp_at(0), 1, 1.0),
        (2, timestamp_at(1800.5), timestamp_at(1800.5), 1, 1.0),
    ]
    harness.land(
        [
            make_purchase(-1800),
            make_purchase(1800),
            make_purchase(0, user=2),
            make_purchase(1800.5, user=2),
        ]
    )
    assert harness.run().count() == 4
    harness.land([make_purchase(0, price=float("nan"))])
    sessions_df = harness.land([make_purchase(-1000), make_purchase(3600)]).run()
    assert_rows(
        sessions_df,
        [(1, timestamp_at(-1800), timestamp_at(3600), 5, 4.0), *separate_sessions],
    )


def test_live_chart_filters_by_city_and_time_range(spark, tmp_path):
    harness = Site(spark, VIEWS["shop-revenue-chart"], tmp_path)
    outlier = (1, "Lamp", 9.0, "B", "1970-01-01", START)
    harness.land([make_purchase(20), outlier, make_purchase(0, 5.0, city="B")]).land(
        [make_purchase(-10)]
    ).run()
    time_range = tuple(
        timestamp_at(seconds).replace(tzinfo=timezone.utc) for seconds in (0, 10)
    )

    city_df = harness.view.read(spark, str(harness.folder), city="A")
    time_range_df = harness.view.read(spark, str(harness.folder), span=time_range)

    assert_rows(
        city_df,
        [
            (timestamp_at(-10), 1.0),
            (timestamp_at(0), 0.0),
            (timestamp_at(10), 0.0),
            (timestamp_at(20), 1.0),
        ],
    )
    assert_rows(time_range_df, [(timestamp_at(0), 5.0), (timestamp_at(10), 0.0)])


DASHBOARDS = {
    "shop-dashboard": (
        load_transactions,
        run_transaction_report,
        run_live_transaction_report,
    ),
    "trip-dashboard": (load_trips, run_trip_report, run_live_trip_report),
}


@pytest.mark.parametrize("name", DASHBOARDS)
def test_live_panels_match_batch_report(spark, tmp_path, name):
    (load_lake, run_batch_report, run_live_report), harness = DASHBOARDS[name], Site(
        spark, VIEWS[name], tmp_path
    )
    is_shop = name == "shop-dashboard"
    rows = generate_edge_case_transactions() if is_shop else generate_edge_case_trips()
    harness.land(rows[::3]).land(rows[1::3]).run()
    harness.land(rows[2::3]).run()
    load_lake(create_df(spark, rows, harness.view.feed), f"{tmp_path}/lake")

    for filters in (
        [{}, {"city": next(row[3] for row in rows if row[3])}] if is_shop else [{}]
    ):
        expected = run_batch_report(
            spark, f"{tmp_path}/lake", f"{tmp_path}/batch", **filters
        )
        panels = run_live_report(
            spark, str(harness.folder), f"{tmp_path}/live", **filters
        )
        assert panels.keys() == expected.keys()
        for panel in panels:
            assert_rows(panels[panel], expected[panel])


def test_dashboard_snapshot_excludes_partially_written_batch(spark, tmp_path):
    harness = Site(spark, live.DASHBOARD, tmp_path)
    original_append = appended.AppendOnlyTable.append

    def crash_on_minutes_append(table, *args) -> None:
        if table.path.endswith("minutes"):
            raise Crash
        original_append(table, *args)

    def count_rows_per_table() -> list[int]:
        tables = harness.view.snapshot(spark, str(harness.folder))
        return [tables[name].count() for name in ("minutes", "newest")]

    harness.land([make_trip(0)]).run()
    with patch.object(appended.AppendOnlyTable, "append", crash_on_minutes_append):
        with pytest.raises(StreamingQueryException):
            harness.land([make_trip(60)]).run()
    assert count_rows_per_table() == [1, 1]
    harness.run()
    assert count_rows_per_table() == [2, 2]


def test_window_is_emitted_once_after_grace_period(spark, tmp_path):
    harness = Site(spark, live.build_closed_window_view(), tmp_path)
    too_early = make_trip(1, delay=-0.5)
    too_late = make_trip(2, delay=600.5)

    assert_rows(
        harness.land([too_early, make_trip(0), too_late, make_trip(609)]).run(), []
    )
    assert_rows(
        harness.land([make_trip(9, delay=600), make_trip(610)]).run(),
        [(timestamp_at(0), 2, 200)],
    )
    assert_rows(
        harness.land([make_trip(1210)]).run(),
        [(timestamp_at(0), 2, 200), (timestamp_at(600), 1, 100)],
    )


@pytest.mark.parametrize(
    "name", ["trip-kpis", "trip-location-status", "trip-closed-windows"]
)
def test_state_store_does_not_inherit_high_shuffle_partition_count(
    spark, tmp_path, name
):
    harness = Site(spark, VIEWS[name], tmp_path)
    with session_setting(spark, "spark.sql.shuffle.partitions", "2000"):
        harness.land([make_trip(0)]).run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert 0 < len(list((harness.folder / "checkpoint/state/0").glob("[0-9]*"))) <= 64


def test_alert_is_written_in_triggering_batch(spark, tmp_path):
    harness = Site(spark, live.LOCATION_HOUR_ALERTS, tmp_path)
    assert_rows(harness.land([make_trip(0, fare=100_000)] * 50).run(), [])
    assert_rows(
        harness.land([make_trip(3599, fare=100_001), make_trip(3600)]).run(),
        [
            ("A", timestamp_at(0), "high_traffic_volume", 51),
            ("A", timestamp_at(0), "high_fare", 100_001),
        ],
    )


def test_late_trip_updates_location_totals_but_not_latest_trip(spark, tmp_path):
    harness = Site(spark, live.LOCATION_STATUS, tmp_path)
    status_df = (
        harness.land([make_trip(60, trip_id="newer")])
        .land([make_trip(0, delay=999, fare=5)])
        .run()
    )
    assert_rows(status_df, [("A", 2, 105, timestamp_at(60), "newer", 100)])


def test_view_tolerates_out_of_range_timestamp(spark, tmp_path):
    year_zero_trip = (*make_trip(0)[:5], "0001-01-01T00:00:00+01:00", timestamp_at(0))
    harness = Site(spark, live.DISTINCT_TRIPS, tmp_path)
    assert (
        harness.land([year_zero_trip])
        .land([year_zero_trip, make_trip(0)])
        .run()
        .count()
        == 2
    )


def test_shopper_sketches_merge_and_ignore_null_user_ids(spark, tmp_path):
    def make_transactions(city: str, user_ids) -> list[tuple]:
        return [(user_id, None, None, city, str(START), START) for user_id in user_ids]

    harness = Site(spark, VIEWS["shop-city-shoppers"], tmp_path)
    harness.land(
        make_transactions("Busy", range(30_000))
        + make_transactions("Anonymous", [None])
    )
    harness.land(
        make_transactions("Busy", range(20_000, 50_000))
        + make_transactions("Anonymous", [None])
    )

    assert sorted(collect_rows(harness.run().drop("event_date"))) == [
        ("Anonymous", 2, 0),
        ("Busy", 60_000, pytest.approx(50_000, rel=0.03)),
    ]


def test_scoring_resumes_without_duplicating_flagged_trips(spark, tmp_path):
    schema = "vehicle_type string, base_fare double, fare_per_km double, rmse double"
    models_df = create_df(spark, [("Cab", 50.0, 25.0, 10.0)], schema)
    harness = Site(spark, live.build_overpriced_view(models_df), tmp_path)

    harness.land([make_trip(0, fare=130), make_trip(0, fare=140)]).run()
    flagged_df = harness.land([make_trip(0, fare=150)]).run()

    assert_rows(
        flagged_df.select("fare", "expected_fare", "score"),
        [(140, 100.0, 4.0), (150, 100.0, 5.0)],
    )
