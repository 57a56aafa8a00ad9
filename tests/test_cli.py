"""End-to-end tests that run every CLI command on a few synthetic records."""

import json
import shlex
from pathlib import Path

import pytest

from tests.frames import write_lines
from tillway.cli import build_parser, main
from tillway.commands import COMMANDS, QUERIES, VIEWS
from tillway.sales.schema import RAW_SALE_SCHEMA


@pytest.fixture
def tillway(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns stdout without spaces."""

    def run(command_line: str) -> str:
        main(
            [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command_line)],
            spark,
        )
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_streaming_trigger_interval_and_batch_size_defaults():
    def parse_trigger_options(command_line: str) -> tuple:
        options = build_parser().parse_args(
            f"{command_line} --landing a --lake b --checkpoint c".split()
        )
        return options.interval, options.files_per_batch

    assert parse_trigger_options("shop-ingest") == ("5 seconds", 1)
    assert parse_trigger_options("trips-ingest") == ("0 seconds", 0)
    assert parse_trigger_options("shop-ingest --catch-up --files-per-batch 50") == (
        None,
        50,
    )


def test_docs_list_every_command_view_and_query():
    root = Path(__file__).parents[1]
    docs_text = (root / "README.md").read_text() + (
        root / "docs/queries.md"
    ).read_text()
    commands = [command.__name__.replace("_", "-") for command in COMMANDS]
    assert [
        name for name in [*commands, *VIEWS, *QUERIES] if f"`{name}`" not in docs_text
    ] == []


def test_missing_path_argument_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["sales-batch", "--source", "in"])
    assert "--lake" in capsys.readouterr().err


def test_sales_commands(tillway, tmp_path):
    header = ",".join(RAW_SALE_SCHEMA.names)
    write_lines(
        tmp_path / "first/a.csv", header, "T1,C1,Lamp,Light,5,2,2024-01-05", "T2"
    )
    write_lines(tmp_path / "next/a.csv", header, "T3,C1,Lamp,Light,5,4,2024-02-05")

    assert "'removed_count':1" in tillway("sales-batch --source @first --lake @lake")
    tillway("sales-merge --source @next --lake @lake --export-id february")
    tillway("sales-compact --lake @lake")
    assert "of2sales" in tillway("sales-serving --lake @lake")
    assert "|1|Light|30.0|" in tillway("sales-chart --lake @lake")
    assert "|missing_value|1|" in tillway(
        "sales-quarantine --source @first --lake @lake"
    )
    assert "|serving_total_revenue|1|10.0|" in tillway(
        "sales-all --source @first --lake @lake"
    )


def test_shop_commands(tillway, tmp_path, small_data):
    purchase = {"price": 1500, "city": "A", "timestamp": "2025-12-01 08:00:00"}
    write_lines(tmp_path / "in/1.json", json.dumps(purchase))
    path_args = "--landing @in --lake @lake --checkpoint @progress"

    tillway(f"shop-ingest {path_args} --catch-up")
    assert "|1|1500.0|" in tillway(f"shop-refresh {path_args}")
    assert "Rp1,500" in tillway("shop-report --lake @lake --output @report --city A")
    for view in ("shop-kpis", "shop-revenue-trend"):
        tillway(f"live-start --view {view} --landing @in --folder @views --catch-up")
        assert "|1|1500.0|" in tillway(f"live-show --view {view} --folder @views")
    for view in ("shop-dashboard", "shop-revenue-chart"):
        tillway(f"live-start --view {view} --landing @in --folder @views --catch-up")
    assert "Rp1,500" in tillway(
        "shop-live-report --folder @views --output @panels --city A"
    )
    span_args = "--span 2025-12-01T08:00 2025-12-01T09:00:10+01:00"
    assert "08:00:10|0.0|" in tillway(
        f"live-show --view shop-revenue-chart --folder @views {span_args}"
    )
    with pytest.raises(SystemExit, match="takes no city"):
        tillway("live-show --view shop-kpis --folder @views --city A")
    with pytest.raises(SystemExit, match="unreadable times"):
        tillway(
            f"shop-load --source {small_data}/shop_transactions.parquet --lake @bulk --strict"
        )


def test_trip_commands(spark, tillway, tmp_path):
    def make_trip_json(distance: int, fare: int) -> str:
        fields = {
            "vehicle_type": "Cab",
            "location": "A",
            "timestamp": "2025-12-01 08:00:00",
        }
        return json.dumps({**fields, "distance": distance, "fare": fare})

    normal_trips = [make_trip_json(km, 1000 * km) for km in range(1, 40)]
    write_lines(tmp_path / "in/1.json", *normal_trips, make_trip_json(20, 220_000), "{")
    path_args = "--landing @in --lake @lake --checkpoint @progress"

    tillway(f"trips-ingest {path_args} --catch-up")
    assert "|40|1000000|1|A|8|" in tillway(f"trips-refresh {path_args}")
    assert "Rp1,000,000" in tillway("trips-report --lake @lake --output @report")
    assert "|2025-12-01|40|0|0|40|" in tillway(
        "trips-reconcile --landing @in --lake @lake"
    )
    tillway("live-start --view trip-dashboard --landing @in --folder @views --catch-up")
    assert "Rp1,000,000" in tillway(
        "trips-live-report --folder @views --output @panels"
    )
    assert "|2025-12-01|40|1000000|1|" in tillway(
        "trips-compact --lake @lake --output @compact"
    )
    assert "|inserted|1|" in tillway(
        "trips-summarize --source @lake --output @days --load-id one"
    )

    assert "|Cab|40|" in tillway(
        "trips-fit-fares --lake @compact/trips_by_date --models @models"
    )
    tillway(
        "trips-score-fares --landing @in --models @models --folder @views --catch-up"
    )
    [flagged_row] = spark.read.parquet(
        f"{tmp_path}/views/trip-overpriced/table"
    ).collect()
    assert flagged_row.fare == 220_000

    output_args = "--lake @sound --quarantine @refused"
    tillway(
        f"trips-validate --landing @in {output_args} --checkpoint @sorted --catch-up"
    )
    [quarantined_row] = spark.read.parquet(f"{tmp_path}/refused").collect()
    assert (quarantined_row.source_file, quarantined_row.body) == ("1.json", "{")


def test_query_prints_or_writes_results(spark, tillway, tmp_path, small_data):
    assert "high_traffic_volume" in tillway(
        f"query --name trip_alerts --data {small_data}"
    )
    tillway(f"query --name sales_top_products --data {small_data} --output @top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5


def test_query_does_not_overwrite_existing_output_directory(
    tillway, tmp_path, small_data
):
    write_lines(tmp_path / "mine/notes.txt", "keep")
    with pytest.raises(SystemExit, match="already exists"):
        tillway(f"query --name trip_alerts --data {small_data} --output @mine")
    assert (tmp_path / "mine/notes.txt").exists()
