"""End-to-end tests for the sales jobs, from CSV exports to every output table."""

from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from tests.activity import recorded
from tests.comparing import assert_rows, collect_rows
from tests.crashing import Crash, inject_crash
from tests.frames import list_data_files, create_df, write_lines
from tests.odd_tables import generate_edge_case_sales
from tillway.sales import batch, cleaning, incremental, serving
from tillway.sales.lake import SalesLake
from tillway.sales.schema import CLEAN_SALE_SCHEMA, RAW_SALE_SCHEMA
from tillway.sources import upsert
from tillway.sources.writers import write_table

HEADER = ",".join(RAW_SALE_SCHEMA.names)

# Synthetic sales: three are valid, and each of the others violates one cleaning rule.
EXPORT_LINES = [
    "T1,C1,Laptop,Computing,100.50,2,2024-01-05",
    "T1,C1,Laptop,Computing,100.5,2,2024-01-05",
    "T1,C1,Mouse,Accessories,10.00,3,2024-01-05",
    ",C2,Phone,Electronics,50.00,1,2024-01-06",
    "T3,,Phone,Electronics,50.00,1,2024-01-06",
    "T4,C2,Phone,Electronics,abc,1,2024-01-06",
    "T5,C2,Phone,Electronics,NaN,1,2024-01-06",
    "T6,C2,Phone,Electronics,50.00,2.0,2024-01-06",
    "T7,C2,Phone,Electronics,0,1,2024-01-06",
    "T8,C2,Phone,Electronics,50.00,-1,2024-01-06",
    "T9,C2,Phone,Electronics,50.00,1,2024-02-30",
    "T10,C2,Phone,Electronics,50.00,1,2024-1-5",
    "T11,C2,,,20.00,3,2024-02-29",
]
NEXT_EXPORT_LINES = [
    "T11,C2,,,20,3,2024-02-29",
    "T1,C1,Mouse,Accessories,10.00,4,2024-02-01",
    "T12,C3,Lamp,Photo/Video,5,9,2024-03-01",
]


def write_export(export_dir: Path, lines: list[str]) -> str:
    write_lines(export_dir / "export.csv", HEADER, *lines)
    return str(export_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return SalesLake(spark, str(tmp_path / "lake"))


@pytest.fixture
def built(lake, tmp_path):
    batch.run_sales_batch(
        lake.spark, write_export(tmp_path / "first", EXPORT_LINES), lake.root
    )
    return lake


def read_curated_table(lake: SalesLake, table_name: str):
    return lake.spark.read.parquet(lake.curated_path(table_name))


def test_csv_fields_are_cast_independently(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "",
        HEADER,
        '"T1", C1,"12\\" lamp, red",,"12,90",3,2024-1-5,extra',
        "",
        "T2,C2",
        HEADER,
    )
    write_lines(tmp_path / "2024/only-header.csv", HEADER)
    assert_rows(
        batch.read_exports(spark, str(tmp_path)),
        [
            ("T1", " C1", '12" lamp, red', None, None, 3, "2024-1-5"),
            ("T2", "C2", None, None, None, None, None),
            (*RAW_SALE_SCHEMA.names[:4], None, None, "transaction_date"),
        ],
    )


def test_clean_and_rejected_rows_reconcile_with_input(spark):
    rows = generate_edge_case_sales(seed=5)
    raw_df = create_df(spark, rows, RAW_SALE_SCHEMA)
    clean_df = cleaning.clean_sales(raw_df)
    assert_rows(
        cleaning.extract_clean_sales(cleaning.clean_sales_with_counts(raw_df)), clean_df
    )
    assert clean_df.count() + cleaning.rejected_sales(raw_df).count() == len(rows)


def test_batch_job_returns_summary_and_writes_all_tables(lake, tmp_path):
    summary = batch.run_sales_batch(
        lake.spark, write_export(tmp_path / "in", EXPORT_LINES), lake.root
    )

    assert (summary.raw_count, summary.clean_count, summary.removed_count) == (
        13,
        3,
        10,
    )
    assert [row["product"] for row in summary.top_products] == ["Mouse", None, "Laptop"]
    assert len(summary.category_revenue) == 3
    assert_rows(
        read_curated_table(lake, "category_revenue"),
        [("Computing", 201.0), (None, 60.0), ("Accessories", 30.0)],
    )
    assert_rows(
        read_curated_table(lake, "avg_transaction").select(
            "customer_id", "avg_transaction_value"
        ),
        [("C1", 115.5), ("C2", 60.0)],
    )
    uncategorized = ("T11", "C2", None, None, 20.0, 3, date(2024, 2, 29), 60.0)
    assert_rows(lake.read_category(None), [uncategorized])


def test_clean_table_and_counts_share_single_scan(lake, tmp_path):
    raw_df = batch.read_exports(lake.spark, write_export(tmp_path / "in", EXPORT_LINES))
    with recorded(lake.spark) as activity:
        batch.write_clean_sales(raw_df, lake)
    assert activity.rows_scanned == len(EXPORT_LINES)


def test_full_rebuild_removes_data_from_previous_exports(built, tmp_path):
    source = write_export(tmp_path / "next", NEXT_EXPORT_LINES)
    incremental.run_sales_merge(built.spark, source, built.root, "next")

    outputs_df = serving.run_sales_lake(
        built.spark, write_export(tmp_path / "new", EXPORT_LINES[:1]), built.root
    )

    assert {(count, total) for _, count, total in collect_rows(outputs_df)} == {
        (1, 201.0),
        (1, 2.0),
    }
    assert outputs_df.count() == 9


def test_rerun_recovers_from_crash_between_stages(lake, tmp_path):
    source = write_export(tmp_path / "in", EXPORT_LINES)
    with inject_crash(serving, "run_sales_serving"), pytest.raises(Crash):
        serving.run_sales_lake(lake.spark, source, lake.root)
    outputs_df = serving.run_sales_lake(lake.spark, source, lake.root)
    assert_rows(
        outputs_df.drop("output_name"),
        [(3, 291.0)] * 4 + [(3, 8.0)] * 2 + [(2, 175.5)] * 2 + [(1, 291.0)],
    )


def test_exports_without_valid_rows_produce_empty_outputs(lake, tmp_path):
    outputs_df = serving.run_sales_lake(
        lake.spark, write_export(tmp_path / "in", EXPORT_LINES[3:5]), lake.root
    )
    assert_rows(
        outputs_df.filter("row_count > 0"), [("serving_total_revenue", 1, None)]
    )


def test_serving_files_have_header_and_are_sorted_descending(built):
    assert serving.run_sales_serving(built.spark, built.root) == 3

    def read_lines(table_name: str) -> list[str]:
        [file] = Path(built.serving_path(table_name)).glob("*.csv")
        return file.read_text().splitlines()

    assert read_lines("total_revenue") == ["total_revenue", "291.0"]
    assert read_lines("top_products") == [
        "product,total_quantity",
        "Mouse,3",
        ",3",
        "Laptop,2",
    ]
    assert read_lines("category_revenue") == [
        "category,category_revenue",
        "Computing,201.0",
        ",60.0",
        "Accessories,30.0",
    ]
    assert read_lines("avg_transaction")[0] == "customer_id,avg_transaction_value"


def test_serving_uses_stored_amounts_and_chart_recomputes_them(lake):
    schema = "customer_id string, product string, category string, price double, quantity long"
    sales_df = create_df(
        lake.spark, [("C", "P", "A", 2.0, 5), ("C", "P", "B", 3.0, 1)], schema
    )
    stored_amount = when(col("category") == "B", 99).cast("decimal(9, 2)")
    write_table(sales_df.withColumn("total_amount", stored_amount), lake.clean_path())

    assert serving.run_sales_serving(lake.spark, lake.root) == 1
    assert_rows(lake.read_serving("category_revenue"), [("B", 99.0)])
    assert_rows(
        serving.run_category_chart(lake.spark, lake.root),
        [(1, "A", 10.0), (2, "B", 3.0)],
    )


def test_serving_raises_when_clean_layer_is_missing(lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        serving.run_sales_serving(lake.spark, lake.root)


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    """Return a lake fully rebuilt from both exports."""
    base_dir = tmp_path_factory.mktemp("rebuilt")
    batch.run_sales_batch(
        spark,
        write_export(base_dir / "in", EXPORT_LINES + NEXT_EXPORT_LINES),
        f"{base_dir}/lake",
    )
    return SalesLake(spark, f"{base_dir}/lake")


class TestMerge:
    @pytest.fixture
    def merge(self, built, tmp_path):
        source = write_export(tmp_path / "next", NEXT_EXPORT_LINES)
        return partial(incremental.run_sales_merge, built.spark, source, built.root)

    def assert_same_tables(self, lake: SalesLake, expected_lake: SalesLake):
        def read_tables(sales_lake: SalesLake) -> list:
            return [
                sales_lake.read_clean().select(CLEAN_SALE_SCHEMA.names),
                sales_lake.read_by_category().select(CLEAN_SALE_SCHEMA.names),
                sales_lake.read_category("Accessories"),
                sales_lake.read_customers().select(
                    "customer_id", "sale_rows", "avg_transaction_value"
                ),
                read_curated_table(sales_lake, "category_revenue"),
                read_curated_table(sales_lake, "top_products"),
            ]

        for actual_df, expected_df in zip(
            read_tables(lake), read_tables(expected_lake)
        ):
            assert_rows(actual_df, expected_df)

    def test_matches_full_rebuild_without_rewriting_existing_sales(
        self, built, merge, rebuilt
    ):
        files_before = list_data_files(built.clean_path())
        merge("next")
        self.assert_same_tables(built, rebuilt)
        assert files_before < list_data_files(built.clean_path())
        assert_rows(
            incremental.read_customers_with_change_type(built, "next").select(
                "customer_id", "change_kind"
            ),
            [("C1", "updated"), ("C2", "unchanged"), ("C3", "inserted")],
        )

    def test_is_idempotent_regardless_of_export_id(self, built, merge, rebuilt):
        for export_id in ("next", "next", "sent-again"):
            merge(export_id)
        self.assert_same_tables(built, rebuilt)

    def test_rejects_export_id_reused_for_different_rows(self, built, merge, tmp_path):
        merge("next")
        write_export(tmp_path / "next", NEXT_EXPORT_LINES[1:])
        with pytest.raises(ValueError, match="is taken"):
            merge("next")

    def test_recovers_from_crash_after_each_step(self, built, merge, rebuilt):
        for module, step in [
            (incremental, "write_sorted"),
            (upsert, "replace_partitions"),
        ]:
            with inject_crash(module, step, after=True), pytest.raises(Crash):
                merge("next")
        merge("next")
        self.assert_same_tables(built, rebuilt)

    def test_writes_only_changed_customers(self, built, merge):
        files_before = list_data_files(built.customers_path)
        merge("next")
        assert files_before < list_data_files(built.customers_path)
        added_df = read_curated_table(built, "avg_transaction").filter(
            "export_id = 'next'"
        )
        assert_rows(added_df.select("customer_id"), [("C1",), ("C3",)])

    def test_customer_compaction_recovers_from_crash(self, built, merge, rebuilt):
        with patch.object(incremental, "MAX_CUSTOMER_PARTS", 1):
            for after in (False, True):
                with inject_crash(batch, "write_sorted", after=after), pytest.raises(
                    Crash
                ):
                    merge("next")
            merge("next")
        self.assert_same_tables(built, rebuilt)
        assert_rows(
            read_curated_table(built, "avg_transaction"),
            read_curated_table(rebuilt, "avg_transaction"),
        )

    def test_does_not_scan_dates_absent_from_export(self, lake):
        def make_sale(index: int, day: str) -> tuple:
            return (f"T{index}", "C", "P", "A", 1.0, 1, day)

        other_sales = [
            make_sale(n, day)
            for day in ("2024-01-31", "2024-02-02")
            for n in range(100_000)
        ]
        batch.write_clean_sales(
            create_df(
                lake.spark, [*other_sales, make_sale(0, "2024-02-01")], RAW_SALE_SCHEMA
            ),
            lake,
        )
        export_df = create_df(
            lake.spark,
            [make_sale(0, "2024-02-01"), make_sale(1, "2024-02-01")],
            RAW_SALE_SCHEMA,
        )
        with recorded(lake.spark) as activity:
            incremental.merge_export(export_df, lake, "next")
        assert activity.rows_scanned < len(other_sales) / 20
        assert lake.read_clean("next").count() == 1

    @pytest.mark.parametrize("export_id", ["base", "../up", "2026", ""])
    def test_rejects_unsafe_export_ids(self, lake, export_id):
        with pytest.raises(ValueError, match="export id"):
            incremental.merge_export(
                create_df(lake.spark, [], RAW_SALE_SCHEMA), lake, export_id
            )
