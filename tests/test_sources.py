"""Test report files, CSV folders, stored tables and scratch storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.awkward_data import NAMES
from tests.support import sorted_rows
from weftmart.schemas import create_small_dataframe
from weftmart.session import map_concurrently
from weftmart.sources.csv_files import read_csv, write_csv
from weftmart.sources.folders import Folder
from weftmart.sources.scratch import (
    materialize,
    materialized,
    get_shared_folder,
    temporary_storage,
)
from weftmart.sources.tables import StoredTable

ID_SCHEMA = {"id": "bigint"}


def ids(df) -> list[int]:
    return [row_id for (row_id,) in sorted_rows(df, "id")]


def make_failing_df(spark):
    return spark.range(100).filter(
        assert_true(col("id") < 90, "made-up fault").isNull()
    )


def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(spark, folder):
    df = create_small_dataframe(
        spark, list(enumerate([None, *NAMES])), {"id": "int", "name": "string"}
    )
    write_csv(df, folder, "names")
    expected = [(row_id, name or None) for row_id, name in sorted_rows(df)]
    assert sorted_rows(read_csv(folder, "names", df.schema)) == expected


def test_csv_export_is_replaced_only_by_successful_write(spark, folder):
    write_csv(spark.range(5), folder, "ids")
    write_csv(spark.range(2), folder, "ids")
    with pytest.raises(Exception, match="made-up fault"):
        write_csv(make_failing_df(spark), folder, "ids")
    assert ids(read_csv(folder, "ids", "id bigint")) == [0, 1]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, folder):
    table = StoredTable(folder, ID_SCHEMA)
    assert table.read().isEmpty()
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [10, 11, 12])


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged(spark, folder, write):
    table = StoredTable(folder, ID_SCHEMA)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up fault"):
        write(table, make_failing_df(spark))
    assert ids(table.read()) == [0, 1]


def test_labelled_append_is_idempotent_and_leaves_seed_unchanged(spark, folder):
    seed_path = (folder / "seed").path
    spark.range(2).write.parquet(seed_path)
    table = StoredTable(folder / "table", ID_SCHEMA, seed_path)
    assert table.append(spark.range(5, 6), "monday", receipt=spark.range(99, 100))
    assert not table.append(spark.range(5, 6), "monday")
    assert (ids(table.read()), ids(table.receipts(ID_SCHEMA))) == ([0, 1, 5], [99])
    assert ids(spark.read.parquet(seed_path)) == [0, 1]


def test_scratch_files_are_written_to_configured_shared_folder(spark):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(shared_uri) for path in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_storage_cleans_up_only_its_own_files(spark):
    def create_scratch_file(num_rows: int) -> Folder:
        return Folder(spark, materialize(spark.range(num_rows)).inputFiles()[0])

    existing_file = create_scratch_file(1)
    with temporary_storage():
        outer_files = map_concurrently(spark, create_scratch_file, [2, 3])
        with temporary_storage():
            inner_file = create_scratch_file(4)
        assert not inner_file.exists() and all(file.exists() for file in outer_files)
    assert existing_file.exists() and not any(file.exists() for file in outer_files)


def test_materialized_keeps_result_and_cleans_up_intermediates(spark):
    intermediates = []

    @materialized
    def double_ids():
        intermediates.append(materialize(spark.range(2)))
        return intermediates[0].selectExpr("2 * id AS id")

    with temporary_storage():
        result_df = double_ids()
        assert (
            ids(result_df) == [0, 2]
            and not Folder(spark, intermediates[0].inputFiles()[0]).exists()
        )
    assert not Folder(spark, result_df.inputFiles()[0]).exists()
