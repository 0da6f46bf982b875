"""Tests for warehouse tables: atomic writes, merges, maintenance and scratch storage locations."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.naming import get_registered_location
from tallyhouse.operators.merge import replace_groups, upsert
from tallyhouse.schemas import TableSpec
from tallyhouse.session import CHECKPOINT_DIR_KEY, new_scratch_path
from tallyhouse.warehouse import Warehouse
from tests.support import make_df, to_sorted_tuples

VOTES_SPEC = TableSpec(
    "silver.votes",
    {"year": "int", "name": "string", "votes": "int"},
    partition_by="year",
)
KEY_COLUMNS = ["year", "name"]
INITIAL_ROWS = [(None, None, 0), (2014, "a", 1), (2019, "b", 2), (2019, "c", 3)]


def votes(spark, *rows):
    return make_df(spark, rows, **VOTES_SPEC.columns)


def get_partition_files(table, year: int) -> set[str]:
    return {file for file in table.read().inputFiles() if f"year={year}" in file}


@pytest.fixture
def table(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "odd {folder} [name]*").table(VOTES_SPEC)
    table.replace(votes(spark, *INITIAL_ROWS))
    return table


def test_missing_or_new_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table(VOTES_SPEC)
    assert not table.exists() and table.count() == 0
    warehouse.create(VOTES_SPEC)
    assert table.exists() and table.is_blank()
    assert table.read().dtypes == list(VOTES_SPEC.columns.items())


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="layer.name"):
        warehouse.table(TableSpec("bronze.../x", {}))


@pytest.mark.parametrize("write", ["replace", "append", "replace_files"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = votes(spark, *INITIAL_ROWS).withColumn(
        "votes", F.when(F.col("name") == "c", F.raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        getattr(table, write)(*[table.files()] * (write == "replace_files"), failing_df)
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS


def test_ignores_files_without_success_marker(spark, table):
    writer = votes(spark, (2019, "half", 9)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{table.path}/_write=00000002-added-0", partitionBy="year")
    table.append(votes(spark, (2024, "d", 4)))
    assert to_sorted_tuples(table.read()) == [*INITIAL_ROWS, (2024, "d", 4)]


def test_upsert_rewrites_only_changed_partitions(spark, table):
    unchanged_files = get_partition_files(table, 2014)
    source_df = votes(
        spark, (None, None, 5), (2014, "a", 0), (2019, "b", 7), (2024, "d", 4)
    )
    has_more_votes = F.col("votes") > F.col("stored.votes")
    changes_df = upsert(table, source_df, KEY_COLUMNS, has_more_votes)
    assert to_sorted_tuples(changes_df, "name", "action") == [
        (None, "updated"),
        ("b", "updated"),
        ("d", "inserted"),
    ]
    assert to_sorted_tuples(table.read()) == [
        (None, None, 5),
        (2014, "a", 1),
        (2019, "b", 7),
        (2019, "c", 3),
        (2024, "d", 4),
    ]
    assert get_partition_files(table, 2014) == unchanged_files
    assert upsert(table, source_df, KEY_COLUMNS, has_more_votes).isEmpty()


def test_single_row_update_rewrites_one_file_and_replay_is_noop(spark, table):
    table.replace(
        votes(spark, *((2019, str(n), n) for n in range(200))).repartition(10)
    )
    files_before = table.files()
    upsert(table, votes(spark, (2019, "7", -1)), KEY_COLUMNS, F.lit(True))
    files_after = table.files()
    assert (len(files_before), len(files_before - files_after)) == (10, 1)
    replace_groups(table, votes(spark, (2019, "7", -1), (2019, "8", 8)), KEY_COLUMNS)
    assert table.files() == files_after
    assert to_sorted_tuples(table.read(), "votes") == [
        (n,) for n in range(-1, 200) if n != 7
    ]


def test_published_catalog_table_reflects_every_write(spark, warehouse):
    table = warehouse.table(VOTES_SPEC)
    writes = [
        table.publish,
        lambda: table.replace(votes(spark, *INITIAL_ROWS)),
        lambda: table.append(votes(spark, (2024, "d", 4))),
        lambda: table.append(votes(spark, (2029, "e", 5))),
        lambda: upsert(table, votes(spark, (2019, "b", 7)), KEY_COLUMNS, F.lit(True)),
        table.publish,
    ]
    for write, expected_count in zip(writes, [0, 4, 5, 6, 6, 6], strict=True):
        write()
        current_rows = to_sorted_tuples(table.read())
        assert len(current_rows) == expected_count
        assert (
            to_sorted_tuples(
                spark.newSession().sql("SELECT year, name, votes FROM silver.votes")
            )
            == current_rows
        )
    assert (
        to_sorted_tuples(
            spark.read.parquet(get_registered_location(spark, VOTES_SPEC.name)[0]),
            *VOTES_SPEC.columns,
        )
        == current_rows
    )


def test_publish_does_not_drop_table_not_owned_by_warehouse(spark, warehouse):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS silver")
    spark.range(1).write.saveAsTable("silver.taken")
    with pytest.raises(ValueError, match="no warehouse published"):
        warehouse.table(TableSpec("silver.taken", {"id": "int"})).publish()
    assert spark.table("silver.taken").count() == 1


def test_new_keys_are_appended_without_rewriting(spark, table):
    files_before = get_partition_files(table, 2019)
    upsert(table, votes(spark, (2019, "new", 1)), KEY_COLUMNS, F.lit(True))
    assert files_before < get_partition_files(table, 2019) and table.count() == 5


def test_replace_groups_overwrites_all_rows_for_key(spark, table):
    replace_groups(table, votes(spark, (2019, "b", 8), (2019, "b", 9)), KEY_COLUMNS)
    replace_groups(table, votes(spark, (2019, "b", 6)), KEY_COLUMNS)
    assert to_sorted_tuples(table.read().filter("year = 2019")) == [
        (2019, "b", 6),
        (2019, "c", 3),
    ]


def test_merges_too_large_to_broadcast_produce_same_rows(spark, table, salted):
    source_df = votes(spark, (None, None, 5), (2014, "a", 0), (2024, "d", 4))
    changes_df = upsert(
        table, source_df, KEY_COLUMNS, F.col("votes") > F.col("stored.votes")
    )
    assert to_sorted_tuples(changes_df, "name", "action") == [
        (None, "updated"),
        ("d", "inserted"),
    ]
    unchanged_files = get_partition_files(table, 2014)
    replacement_rows = [
        (None, None, 6),
        (2014, "a", 1),
        (2019, "b", 2),
        (2019, "b", 2),
        (2019, "bb", 9),
    ]
    replace_groups(table, votes(spark, *replacement_rows), KEY_COLUMNS)
    assert to_sorted_tuples(table.read()) == [
        *replacement_rows,
        (2019, "c", 3),
        (2024, "d", 4),
    ]
    assert get_partition_files(table, 2014) == unchanged_files


def test_compaction_preserves_rows_and_retains_superseded_directories(spark, table):
    table.append(votes(spark, (2024, "d", 4)))
    assert table.superseded() == []
    table.compact()
    assert to_sorted_tuples(table.read()) == [*INITIAL_ROWS, (2024, "d", 4)]
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(mock_spark, "trial")


def test_scratch_paths_and_checkpoints_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
