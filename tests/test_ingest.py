"""Tests for JSON ingestion into the lakes: types, restarts, validation, strict loads, compaction.

All messages are synthetic, including the deliberately malformed ones.
"""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.comparing import assert_rows
from tests.crashing import Crash, inject_crash
from tests.frames import backdate, list_data_files, create_df, write_lines, write_rows
from tillway.shop.lake import (
    InvalidTimestampError,
    ingest_transactions,
    load_transactions,
    read_transactions,
)
from tillway.shop.schema import RECEIVED_TRANSACTION_SCHEMA
from tillway.sources import published
from tillway.sources.readers import read_parquet_stream
from tillway.streaming.ingest import read_landing, read_raw_landing
from tillway.streaming.sinks import AVAILABLE_NOW_TRIGGER, Pace
from tillway.trips import live, validation
from tillway.trips.lake import compact_trips, ingest_trips, read_trip_files, read_trips
from tillway.trips.reconcile import reconcile_trips
from tillway.trips.schema import LAKE_TRIP, RAW_MESSAGE, TRIP_MESSAGE

TEXT = "2025-12-01 08:00:00"
TIME = datetime(2025, 12, 1, 8)


def make_message(**fields) -> str:
    return json.dumps({"timestamp": TEXT, **fields})


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "lake", "checkpoint")]


def test_ingest_nulls_only_invalid_fields_and_tolerates_malformed_json(
    spark, tmp_path, folders
):
    write_lines(
        tmp_path / "landing/1.json",
        make_message(trip_id=7, location="Café", distance=3, fare=500, note={"a": 1}),
        make_message(trip_id="quoted", distance="3.5", fare="500"),
        make_message(trip_id="unfit", distance="NaN", fare=2**31),
        make_message(trip_id="timeless", fare=1.5, timestamp="soon"),
        "",
        make_message(trip_id="cut")[:-1],
    )
    ingest_trips(spark, *folders, AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert_rows(
        read_trip_files(spark, folders[1]),
        [
            ("7", None, "Café", 3.0, 500, TIME),
            ("quoted", None, None, None, None, TIME),
            ("unfit", None, None, None, None, TIME),
            ("timeless", None, None, None, None, None),
            (None,) * 6,
        ],
    )
    assert read_trips(spark, folders[1]).count() == 3


def test_restart_ingests_only_new_files(spark, tmp_path, folders):
    def run_ingest() -> list[int]:
        query = ingest_transactions(spark, *folders, Pace(files_per_batch=1))
        query.awaitTermination()
        return [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ]

    write_lines(
        tmp_path / "landing/1.json", make_message(user_id=1), make_message(user_id=1)
    )
    write_lines(tmp_path / "landing/2.json", make_message(user_id=2))
    assert run_ingest() == [2, 1]
    assert run_ingest() == []
    write_lines(tmp_path / "landing/3.json", make_message(user_id=3))
    assert run_ingest() == [1]
    assert_rows(
        read_transactions(spark, folders[1]).select("user_id"), [(1,), (1,), (2,), (3,)]
    )


def test_every_stream_processes_backdated_file_exactly_once(spark, tmp_path, folders):
    valid_path, quarantine_path, checkpoint_path, view_path = (
        str(tmp_path / name) for name in ("ok", "bad", "at", "view")
    )

    def run_and_count() -> tuple[int, int, int]:
        ingest_trips(spark, *folders, AVAILABLE_NOW_TRIGGER).awaitTermination()
        raw_df = read_raw_landing(spark, folders[0], AVAILABLE_NOW_TRIGGER)
        validation.validate_trips(
            raw_df, valid_path, quarantine_path, checkpoint_path
        ).awaitTermination()
        kpis_df = live.KPIS.catch_up(
            read_landing(spark, folders[0], TRIP_MESSAGE, AVAILABLE_NOW_TRIGGER),
            view_path,
        )
        ingested_count, validated_count = (
            read_trips(spark, path).count() for path in (folders[1], valid_path)
        )
        return ingested_count, validated_count, kpis_df.first().total_trips

    write_lines(tmp_path / "landing/new.json", make_message(fare=1))
    assert run_and_count() == (1, 1, 1)
    write_lines(tmp_path / "landing/old.json", make_message(fare=2))
    backdate(tmp_path / "landing/old.json", days=30)
    assert run_and_count() == run_and_count() == (2, 2, 2)


def test_running_stream_ingests_files_on_arrival(spark, tmp_path, folders):
    write_lines(tmp_path / "landing/1.json", make_message(fare=1))
    query = ingest_trips(spark, *folders)
    try:
        query.processAllAvailable()
        write_lines(tmp_path / "writing.json", make_message(fare=2))
        (tmp_path / "writing.json").rename(tmp_path / "landing/2.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(read_trips(spark, folders[1]).select("fare"), [(1,), (2,)])


def test_strict_ingest_does_not_commit_batch_with_invalid_timestamp(
    spark, tmp_path, folders
):
    write_lines(
        tmp_path / "landing/1.json", make_message(), make_message(timestamp="soon")
    )
    with pytest.raises(StreamingQueryException, match="unreadable time"):
        ingest_transactions(
            spark, *folders, AVAILABLE_NOW_TRIGGER, on_bad_time="fail"
        ).awaitTermination()
    assert read_transactions(spark, folders[1]).count() == 0

    ingest_transactions(spark, *folders, AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert read_transactions(spark, folders[1]).count() == 2


def test_strict_load_is_atomic(spark, tmp_path):
    lake_path = tmp_path / "lake"

    def load_strict(*timestamps: str | None) -> None:
        rows = [(1, "Lamp", 5.0, "A", timestamp, TIME) for timestamp in timestamps]
        load_transactions(
            create_df(spark, rows, RECEIVED_TRANSACTION_SCHEMA),
            str(lake_path),
            strict=True,
        )

    with pytest.raises(InvalidTimestampError) as exc_info:
        load_strict(TEXT, "", "soon", "soon")
    assert_rows(exc_info.value.offenders, [("", 1, TIME), ("soon", 2, TIME)])
    assert not lake_path.exists()

    load_strict(TEXT, None)
    assert_rows(
        read_transactions(spark, str(lake_path)).select("timestamp"), [(TIME,), (None,)]
    )


MESSAGES_BY_OUTCOME = {
    "accepted": [
        make_message(fare=-(2**31), distance=7),
        make_message(
            fare=None, Fare="other case", trip_id=[1], location={"a": 1}, damage="x"
        ),
        f"  {make_message(timestamp=' 2025-12-01 ')} ",
    ],
    "blank": ["", " \t"],
    "broken_json": [
        "retry later",
        "null",
        "12",
        f"[{make_message()}]",
        make_message()[:-1],
        make_message(fare="5")[:-1],
        f"{make_message()} and more",
        make_message() * 2,
        f"{make_message()},{make_message()}",
        make_message() + "]}",
        make_message() + ',{"seal":"0"}]',
        make_message().replace('"', "'"),
        make_message(distance=float("nan")),
    ],
    "unfit_number": [
        make_message(fare="5"),
        make_message(fare=5.0),
        make_message(fare=2**31),
        make_message(fare={"a": [1]}),
        make_message(distance=""),
        make_message(distance="NaN"),
        make_message(distance=True, timestamp="soon"),
    ],
    "bad_time": [
        "{}",
        make_message(timestamp=None),
        make_message(timestamp=1764576000),
    ],
}


def test_classify_messages_assigns_first_matching_status(spark):
    expected = [
        (body, status)
        for status, bodies in MESSAGES_BY_OUTCOME.items()
        for body in bodies
    ]
    messages_df = create_df(spark, [(body,) for body, _ in expected], "body string")
    assert_rows(
        validation.classify_messages(messages_df).select("body", "status"), expected
    )


def test_malformed_messages_yield_one_null_row_each_and_blanks_are_skipped(
    spark, tmp_path
):
    malformed = [
        *MESSAGES_BY_OUTCOME["broken_json"],
        "[]",
        f"[{make_message()},{make_message()}]",
    ]
    well_formed = make_message(
        fare=5, price=5, distance="far", user_id=0.5, note={"a": "}"}
    )
    write_lines(
        tmp_path / "landing/1.json",
        *malformed,
        *MESSAGES_BY_OUTCOME["blank"],
        f" {well_formed} ",
    )
    landing_path, trips_path, shop_path = (
        str(tmp_path / name) for name in ("landing", "trips", "shop")
    )

    ingest_trips(
        spark, landing_path, trips_path, f"{trips_path}-progress", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    ingest_transactions(
        spark, landing_path, shop_path, f"{shop_path}-progress", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    stream_df = read_landing(spark, landing_path, TRIP_MESSAGE, AVAILABLE_NOW_TRIGGER)

    trip = (None, None, None, None, 5, TIME)
    purchase = (None, None, 5.0, None, TIME)
    assert_rows(
        read_trip_files(spark, trips_path), [trip, *[(None,) * 6] * len(malformed)]
    )
    assert_rows(
        read_transactions(spark, shop_path), [purchase, *[(None,) * 5] * len(malformed)]
    )
    assert_rows(
        live.TRAFFIC_PER_MINUTE.catch_up(stream_df, f"{tmp_path}/view"), [(TIME, 1)]
    )


def test_validation_is_exactly_once_after_crash_between_writes(spark, tmp_path):
    lake_path, quarantine_path, checkpoint_path = (
        str(tmp_path / name) for name in ("lake", "bad", "progress")
    )

    def run_validation() -> None:
        messages_df = read_parquet_stream(spark, str(tmp_path / "in"), RAW_MESSAGE)
        validation.validate_trips(
            messages_df, lake_path, quarantine_path, checkpoint_path
        ).awaitTermination()

    write_rows(
        tmp_path / "in/1.parquet",
        RAW_MESSAGE,
        [(1, TIME, make_message(fare=5)), (2, TIME, "{")],
    )
    with inject_crash(validation, "write_table", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_validation()
    write_rows(
        tmp_path / "in/2.parquet", RAW_MESSAGE, [(3, TIME, make_message(fare=5))]
    )
    run_validation()

    assert_rows(read_trips(spark, lake_path), [(None, None, None, None, 5, TIME)] * 2)
    assert_rows(
        spark.read.parquet(quarantine_path).drop("batch_id"),
        [(2, TIME, "{", "broken_json")],
    )


class TestReconciliation:
    RIGHT_FARES = [(1,), (1,), (2,), (4,), (None,)]

    def stream_in(self, spark, base_path, filename: str, *fares: int) -> None:
        write_lines(
            base_path / "taken" / filename, *(make_message(fare=fare) for fare in fares)
        )
        paths = (str(base_path / subdir) for subdir in ("taken", "lake", "progress"))
        ingest_trips(spark, *paths, AVAILABLE_NOW_TRIGGER).awaitTermination()

    @pytest.fixture
    def faulty(self, spark, tmp_path) -> tuple[str, str]:
        """Build a lake with a missing and an extra duplicate, one extra trip and two missing."""
        self.stream_in(spark, tmp_path, "1.json", 1, 2, 2, 3)
        source_messages = [make_message(fare=fare) for fare in (1, 1, 2, 4)]
        write_lines(tmp_path / "landing/1.json", *source_messages, "{")
        return f"{tmp_path}/landing", f"{tmp_path}/lake"

    def test_repairs_lake_idempotently_after_crash(self, spark, faulty, tmp_path):
        with inject_crash(published, "write_table", after=True), pytest.raises(Crash):
            reconcile_trips(spark, *faulty)
        assert read_trip_files(spark, faulty[1]).count() == 4

        first_run_df = reconcile_trips(spark, *faulty)
        files_before = set(tmp_path.glob("lake/**/*"))
        second_run_df = reconcile_trips(spark, *faulty)

        assert_rows(first_run_df, [(TIME.date(), 4, 2, 2, 4, 8), (None, 0, 1, 0, 1, 0)])
        assert_rows(
            second_run_df, [(TIME.date(), 4, 0, 0, 4, 8), (None, 1, 0, 0, 1, 0)]
        )
        assert set(tmp_path.glob("lake/**/*")) == files_before
        compact_trips(spark, faulty[1], str(tmp_path))
        compacted_df = spark.read.parquet(f"{tmp_path}/trips_by_date")
        assert_rows(compacted_df.select("fare"), self.RIGHT_FARES)

    def test_removes_backfilled_trip_once_stream_ingests_it(
        self, spark, faulty, tmp_path
    ):
        reconcile_trips(spark, *faulty)
        self.stream_in(spark, tmp_path, "2.json", 4)

        summary_df = reconcile_trips(spark, *faulty)

        assert_rows(summary_df.select("missing_rows", "surplus_rows"), [(0, 1), (0, 0)])
        assert_rows(read_trip_files(spark, faulty[1]).select("fare"), self.RIGHT_FARES)

    def test_lake_is_unchanged_when_in_sync_or_landing_is_missing(
        self, spark, faulty, tmp_path
    ):
        files_before = set(tmp_path.glob("lake/**/*"))
        summary_df = reconcile_trips(spark, f"{tmp_path}/taken", faulty[1])
        assert_rows(summary_df, [(TIME.date(), 4, 0, 0, 4, 8)])
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            reconcile_trips(spark, f"{tmp_path}/mistyped", faulty[1])
        assert set(tmp_path.glob("lake/**/*")) == files_before


class TestCompaction:
    def test_writes_all_rows_to_one_file_per_date_idempotently(self, spark, tmp_path):
        timestamps = [TIME, datetime(2025, 12, 2), None]
        for file_index in range(20):
            rows = [
                ("TRIP-1", "Cab", "A", float("nan"), 10, timestamp)
                for timestamp in timestamps
            ]
            write_rows(tmp_path / f"lake/{file_index}.parquet", LAKE_TRIP, rows)
        lake_path = str(tmp_path / "lake")
        output_path = str(tmp_path)

        compact_trips(spark, lake_path, output_path)
        summary_df = compact_trips(spark, lake_path, output_path)

        assert_rows(
            summary_df,
            [(day, 20, 200, 1) for day in (TIME.date(), date(2025, 12, 2), None)],
        )
        target_path = f"{output_path}/trips_by_date"
        assert len(list_data_files(target_path)) == 3
        assert_rows(
            read_trip_files(spark, target_path), read_trip_files(spark, lake_path)
        )

    def test_skips_partitions_before_since_date(self, spark, tmp_path):
        rows = [
            (None, None, None, None, 10, timestamp)
            for timestamp in (TIME, datetime(2025, 12, 2), None)
        ]
        lake_path = str(tmp_path / "lake")
        output_path = str(tmp_path)
        write_rows(tmp_path / "lake/1.parquet", LAKE_TRIP, rows)
        compact_trips(spark, lake_path, output_path)
        write_rows(tmp_path / "lake/2.parquet", LAKE_TRIP, rows)

        summary_df = compact_trips(
            spark, lake_path, output_path, since=date(2025, 12, 2)
        )

        expected = [
            (TIME.date(), 1, 10, 1),
            (date(2025, 12, 2), 2, 20, 1),
            (None, 2, 20, 1),
        ]
        assert_rows(summary_df, expected)

    def test_missing_lake_does_not_truncate_target_table(self, spark, tmp_path):
        write_rows(tmp_path / "trips_by_date/kept.parquet", LAKE_TRIP, [])
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            compact_trips(spark, str(tmp_path / "mistyped"), str(tmp_path))
        assert list_data_files(tmp_path / "trips_by_date") == {"kept.parquet"}

    @pytest.mark.parametrize("lake", [".", "trips_by_date/", "trips_by_date/lake"])
    def test_rejects_overlapping_lake_and_target_paths(self, spark, tmp_path, lake):
        write_rows(tmp_path / lake / "kept.parquet", LAKE_TRIP, [])
        with pytest.raises(ValueError, match="overlap"):
            compact_trips(spark, f"{tmp_path}/{lake}", str(tmp_path))
        assert (tmp_path / lake / "kept.parquet").exists()
