"""Round trips through files, damaged lakes, and stored tables that are stopped half-way."""

import operator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.types import StructType

from tests.comparing import assert_rows
from tests.crashing import Crash, inject_crash
from tests.frames import list_data_files, create_df, write_rows
from tests.odd_tables import NAMES
from tillway.operators.aggregates import make_totals_combiner
from tillway.sources import appended, filesystem, published, upsert
from tillway.sources.appended import AppendOnlyTable
from tillway.sources.catalog import Table
from tillway.sources.published import VersionedTable
from tillway.sources.readers import read_lake, read_parquet_stream, read_table
from tillway.sources.text_partitions import read_text_partition, write_text_partitioned
from tillway.sources.upsert import UnfinishedLoad, UpsertTable
from tillway.sources.writers import read_written_csv, write_csv, write_table
from tillway.streaming.sinks import write_stream

NAME_COUNT_SCHEMA = StructType().add("name", "string").add("n", "long")


class TestLakeSnapshot:
    def test_missing_and_empty_folders_give_no_rows(self, spark, tmp_path):
        for folder in (tmp_path, tmp_path / "missing"):
            lake = read_lake(spark, str(folder), NAME_COUNT_SCHEMA)
            assert (lake.schema, lake.count()) == (NAME_COUNT_SCHEMA, 0)

    def test_a_missing_table_is_an_error(self, spark, tmp_path):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_table(spark, str(tmp_path / "missing"), NAME_COUNT_SCHEMA)
        with pytest.raises(FileNotFoundError):
            Table("missing", NAME_COUNT_SCHEMA).stream(spark, str(tmp_path))

    @pytest.mark.parametrize("file", ["t.parquet", "t.parquet/part-0.parquet"])
    def test_a_named_table_is_a_file_or_a_folder(self, spark, tmp_path, file):
        write_rows(tmp_path / "data" / file, NAME_COUNT_SCHEMA, [("a", 1)])
        write_rows(tmp_path / "data/other.parquet", NAME_COUNT_SCHEMA, [("b", 2)])
        table = Table("t", NAME_COUNT_SCHEMA)
        data = str(tmp_path / "data")
        copy = str(tmp_path / "copy")

        write_stream(
            table.stream(spark, data), copy, f"{tmp_path}/progress"
        ).awaitTermination()

        assert_rows(table.read(spark, data), [("a", 1)])
        assert_rows(read_lake(spark, copy, NAME_COUNT_SCHEMA), [("a", 1)])

    def test_damaged_files_are_skipped_only_on_request(self, spark, tmp_path):
        write_rows(tmp_path / "good.parquet", NAME_COUNT_SCHEMA, [("a", 1)])
        write_rows(tmp_path / "foreign.bak", NAME_COUNT_SCHEMA, [("b", 2)])
        (tmp_path / "empty.parquet").touch()
        # Made-up bytes that stand for a garbled file.
        (tmp_path / "garbled.parquet").write_bytes(b"PAR1 and then nothing of use")

        assert_rows(
            read_lake(spark, str(tmp_path), NAME_COUNT_SCHEMA, skip_corrupt=True),
            [("a", 1)],
        )
        with pytest.raises(Exception, match="garbled.parquet"):
            read_lake(spark, str(tmp_path), NAME_COUNT_SCHEMA).collect()

    def test_columns_are_matched_by_name(self, spark, tmp_path):
        write_rows(
            tmp_path / "1.parquet",
            StructType(NAME_COUNT_SCHEMA.fields[::-1]),
            [(1, "a")],
        )
        write_rows(
            tmp_path / "2.parquet", StructType(NAME_COUNT_SCHEMA.fields[:1]), [("b",)]
        )
        assert_rows(
            read_lake(spark, str(tmp_path), NAME_COUNT_SCHEMA), [("a", 1), ("b", None)]
        )

    def test_a_snapshot_does_not_see_later_files(self, spark, tmp_path):
        write_rows(tmp_path / "1.parquet", NAME_COUNT_SCHEMA, [("a", 1)])
        snapshot = read_lake(spark, str(tmp_path), NAME_COUNT_SCHEMA)
        write_rows(tmp_path / "2.parquet", NAME_COUNT_SCHEMA, [("b", 2)])
        assert_rows(snapshot, [("a", 1)])

    def test_files_that_a_stream_never_committed_are_ignored(self, spark, tmp_path):
        write_rows(tmp_path / "in/1.parquet", NAME_COUNT_SCHEMA, [("a", 1)])
        stream = read_parquet_stream(spark, str(tmp_path / "in"), NAME_COUNT_SCHEMA)
        write_stream(
            stream, str(tmp_path / "lake"), str(tmp_path / "progress")
        ).awaitTermination()
        write_rows(tmp_path / "lake/part-orphan.parquet", NAME_COUNT_SCHEMA, [("a", 1)])
        assert_rows(
            read_lake(spark, str(tmp_path / "lake"), NAME_COUNT_SCHEMA), [("a", 1)]
        )


class TestWriters:
    def test_csv_keeps_any_text(self, spark, tmp_path):
        texts = [*NAMES, "#hash", "name", '"', '\\"', "a,\\", "tab\t", "cr\r\nlf"]
        rows = [(text, number) for number, text in enumerate(texts)]
        write_csv(create_df(spark, rows, NAME_COUNT_SCHEMA), str(tmp_path))
        assert_rows(read_written_csv(spark, str(tmp_path), NAME_COUNT_SCHEMA), rows)

    def test_csv_keeps_a_row_that_is_one_null(self, spark, tmp_path):
        write_csv(create_df(spark, [(None,)], "total double"), str(tmp_path))
        assert_rows(read_written_csv(spark, str(tmp_path), "total double"), [(None,)])

    def test_replacing_a_table_leaves_no_stale_partition(self, spark, tmp_path):
        write_table(
            create_df(spark, [("a", 1), ("b", 2)], NAME_COUNT_SCHEMA),
            str(tmp_path),
            ["n"],
        )
        write_table(
            create_df(spark, [("c", 2)], NAME_COUNT_SCHEMA), str(tmp_path), ["n"]
        )
        assert_rows(read_table(spark, str(tmp_path)), [("c", 2)])

    def test_any_text_can_be_a_partition_and_is_read_alone(self, spark, tmp_path):
        rows = [(name, number) for number, name in enumerate(NAMES)]
        write_text_partitioned(
            create_df(spark, rows, NAME_COUNT_SCHEMA), str(tmp_path), "name"
        )

        assert (tmp_path / "name=Photo%2FVideo").is_dir()
        for row in rows:
            found = read_text_partition(
                spark, str(tmp_path), NAME_COUNT_SCHEMA, "name", row[0]
            )
            assert_rows(found, [row])
            assert len(found.inputFiles()) == 1
        assert_rows(
            read_text_partition(
                spark, str(tmp_path), NAME_COUNT_SCHEMA, "name", "unknown"
            ),
            [],
        )


class TestUpsertTable:
    SCHEMA = "key string, n long, day int"
    FIRST = [("a", 1, 1), ("b", 2, 2), (None, 3, 2)]
    SECOND = [(None, 10, 2), ("c", 20, 3)]
    BOTH = [("a", 1, 1), ("b", 2, 2), (None, 13, 2), ("c", 20, 3)]

    @pytest.fixture
    def table(self, spark, tmp_path):
        return UpsertTable(
            spark, str(tmp_path / "t"), ["key", "day"], "day", {"n": operator.add}
        )

    def load(self, table, rows, load_id):
        table.merge_load(create_df(table.spark, rows, self.SCHEMA), load_id)

    def assert_holds(self, table, rows):
        assert_rows(table.spark.read.parquet(table.path), rows)

    def test_only_touched_partitions_are_rewritten(self, table):
        self.load(table, self.FIRST, "first")
        before = list_data_files(table.path)
        self.load(table, self.SECOND, "second/of *two")
        self.assert_holds(table, self.BOTH)
        assert {
            Path(file).parent.name for file in before & list_data_files(table.path)
        } == {"day=1"}

    def test_no_load_is_applied_twice(self, table):
        for rows, load_id in [(self.FIRST, "a"), (self.SECOND, "b")] * 2:
            self.load(table, rows, load_id)
        self.assert_holds(table, self.BOTH)

    def test_a_first_load_that_stopped_is_not_doubled(self, table):
        with inject_crash(upsert, "replace_partitions", after=True), pytest.raises(
            Crash
        ):
            self.load(table, self.FIRST, "a")
        self.load(table, self.FIRST, "a")
        self.assert_holds(table, self.FIRST)

    @pytest.mark.parametrize("step", ["write_table", "replace_partitions"])
    @pytest.mark.parametrize("after", [False, True])
    def test_a_later_load_can_stop_at_any_step(self, table, step, after):
        self.load(table, self.FIRST, "a")
        with inject_crash(upsert, step, after=after), pytest.raises(Crash):
            self.load(table, self.SECOND, "b")
        self.load(table, self.SECOND, "b")
        self.assert_holds(table, self.BOTH)

    def test_a_partition_emptied_in_the_middle_of_a_commit_is_restored(self, table):
        self.load(table, self.FIRST, "a")
        with inject_crash(upsert, "replace_partitions"), pytest.raises(Crash):
            self.load(table, self.SECOND, "b")
        write_table(
            create_df(table.spark, [], "key string, n long"), f"{table.path}/day=2"
        )
        self.load(table, self.SECOND, "b")
        self.assert_holds(table, self.BOTH)

    def test_a_new_load_waits_for_an_unfinished_one(self, table):
        with inject_crash(upsert, "replace_partitions"), pytest.raises(Crash):
            self.load(table, self.FIRST, "a")
        with pytest.raises(UnfinishedLoad, match="'a'"):
            self.load(table, self.SECOND, "b")

    def test_a_table_without_a_record_of_its_loads_is_left_alone(self, table):
        write_table(
            create_df(table.spark, self.FIRST, self.SCHEMA), table.path, ["day"]
        )
        with pytest.raises(UnfinishedLoad, match="no record"):
            self.load(table, self.SECOND, "b")
        self.assert_holds(table, self.FIRST)


def test_readers_of_a_published_table_get_the_last_complete_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.read() is None
    for version in range(5):
        table.publish(spark.range(version, version + 1), version)
    with inject_crash(published, "write_table", after=True), pytest.raises(Crash):
        table.publish(spark.range(5, 6), 5)
    assert_rows(table.read(), [(4,)])
    assert len(list(tmp_path.iterdir())) == 3


@pytest.mark.parametrize("time", [None, "timestamp"])
def test_an_appended_table_stays_in_few_folders_and_can_stop_at_any_batch(
    spark, tmp_path, time
):
    one = spark.range(1, 2, numPartitions=1).withColumn(
        "timestamp", timestamp_seconds("id")
    )
    table = AppendOnlyTable(
        spark, str(tmp_path), one.schema, make_totals_combiner("timestamp"), time
    )

    def total(batches: int) -> int:
        return table.read(batches).agg(F.sum("id")).first()[0]

    with patch.multiple(appended, FAN_IN=3, MERGES_UNTIL_SETTLED=2):
        for batch_id in range(22):
            if batch_id in (2, 8, 9, 17):
                with inject_crash(filesystem, "touch"), pytest.raises(Crash):
                    table.append(one, batch_id)
                assert total(table.batches()) == batch_id
            table.append(one, batch_id)
            table.append(one, batch_id)

        assert (table.batches(), total(22), total(20)) == (22, 22, 20)
        assert len(table.read(22).inputFiles()) == 4
        assert len(list(tmp_path.glob("runs-[01]/*"))) == 12
        assert len(table.read(22, days=[5]).inputFiles()) == (2 if time else 4)
