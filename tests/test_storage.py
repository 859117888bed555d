"""Test tables, compaction and release directories, with a focus on interrupted writes."""

from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from hourcast.session import get_checkpoint_dir
from hourcast.storage import own_files
from hourcast.storage.compaction import compact
from hourcast.storage.folders import Folder
from hourcast.storage.releases import get_current_release_path, get_next_release_path
from hourcast.storage.tables import Table
from tests.outcomes import files, listed, stopped_at_switch


def make_numbers_df(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS numbers(value, part)")


def compact_and_count_files(target, **options):
    return [stats[:3] for stats in compact(target, **options)]


def get_table_root(target):
    location, *_ = target.folders().values()
    return Path(urlparse(location).path.partition("/version-")[0])


def test_replace_partitions_preserves_files_of_other_partitions(spark, table):
    target = Table.save(
        make_numbers_df(spark, (1, "a"), (2, "b"), (3, "c")), table, "part"
    )
    unchanged_files = files(target, "a")
    replaced_files = files(target, "b") + files(target, "c")
    target.replace_partitions(
        make_numbers_df(spark, (4, "b"), (5, "d/e")), including=["c"]
    )
    assert listed(target, "value", "part") == [(1, "a"), (4, "b"), (5, "d/e")]
    assert files(target, "a") == unchanged_files
    assert target.retired_files() == replaced_files
    assert all(Path(urlparse(file).path).exists() for file in replaced_files)


def test_overwrite_stays_under_table_root_when_path_needs_escaping(spark, tmp_path):
    schema_dir = tmp_path / "100% full"
    spark.sql(f"CREATE SCHEMA escaped LOCATION '{schema_dir}'")
    for value in (1, 2):
        target = Table.save(
            make_numbers_df(spark, (value, "a")), "escaped.numbers", "part"
        )
    assert listed(target, "value") == [2]
    assert list(tmp_path.iterdir()) == [schema_dir]
    assert len(target.retired_files()) == 1


def test_retired_files_raises_when_live_files_are_outside_table_root(
    spark, table, tmp_path
):
    for value in (1, 2):
        target = Table.save(make_numbers_df(spark, (value, "a")), table)
    (retired_file,) = target.retired_files()
    assert listed(spark.read.parquet(retired_file), "value") == [1]
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{tmp_path}'")
    with pytest.raises(ValueError, match="not found below"):
        target.retired_files()


def test_interrupted_overwrite_is_atomic_per_partition(spark, table):
    target = Table.save(
        make_numbers_df(spark, (1, "a"), (2, "a"), (3, "b"), (4, "b")), table, "part"
    )
    with stopped_at_switch(spark, 2):
        target.replace(target.read().selectExpr("value * 10 AS value", "part"))
    assert listed(target, "value") == [3, 4, 10, 20]


def test_failed_write_leaves_table_unchanged(spark, table):
    target = Table.save(make_numbers_df(spark, (1, "a"), (2, "b")), table)
    with pytest.raises(Exception, match="disk is full"):
        target.replace(target.read().filter("value = 1 OR raise_error('disk is full')"))
    assert listed(target, "value") == [1, 2]


def test_save_apart_routes_rows_to_separate_tables(spark, table):
    table_names = {part: f"{table}_{part}" for part in "abc"}
    Table.save_apart(make_numbers_df(spark, (9, "a"), (9, "c")), "part", table_names)
    tables = Table.save_apart(
        make_numbers_df(spark, (1, "a"), (2, "b"), (3, "b")), "part", table_names
    )
    assert [listed(tables[part], "value") for part in "abc"] == [[1], [2, 3], []]


def test_schema_evolution_is_opt_in_and_preserves_existing_files(spark, table):
    target = Table.save(make_numbers_df(spark, (1, "a")), table, "part")
    files_before = files(target, "a")
    evolved_df = make_numbers_df(spark, (2, "b")).selectExpr("'new' AS note", "*")
    with pytest.raises(ValueError, match="no column note"):
        target.append(evolved_df)
    target.append(evolved_df, evolve=True)
    assert listed(target, "value", "note") == [(1, None), (2, "new")]
    assert files(target, "a") == files_before


def test_timestamp_types_are_preserved_in_ntz_session(spark, settings, table):
    settings({"spark.sql.timestampType": "TIMESTAMP_NTZ"})
    df = spark.sql(
        "SELECT timestamp_seconds(0) AS instant, localtimestamp() AS zoneless"
    )
    assert Table.save(df, table).read().dtypes == df.dtypes


def test_ensure_rejects_partition_mismatch_and_invalid_table_name(spark, table):
    Table.ensure(spark, table, "value INT, part STRING")
    with pytest.raises(ValueError, match="other partitions"):
        Table.ensure(spark, table, "value INT, part STRING", "part")
    with pytest.raises(ValueError, match="not of the form"):
        Table.ensure(spark, "two words", "value INT")


def test_interrupted_compaction_preserves_data_and_completes_on_retry(spark, table):
    df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id % 5 AS value", "id % 2 AS part"
    )
    target = Table.save(df, table, "part")
    expected = listed(df, "value", "part")
    with stopped_at_switch(spark, 2):
        compact(target)
    assert listed(target, "value", "part") == expected
    assert compact_and_count_files(target) == [("0", 1, 1), ("1", 4, 1)]
    target.append(make_numbers_df(spark, (9, 1)))
    assert listed(target, "value", "part") == [*expected, (9, 1)]


def test_compaction_splits_large_partition_of_identical_rows_across_tasks(spark, table):
    df = spark.range(0, 3000, numPartitions=8).selectExpr("7 AS value", "'a' AS part")
    target = Table.save(df, table, "part")
    partition_bytes = Folder(spark, target.folders()["a"]).usage().size
    assert compact_and_count_files(target, target_bytes=partition_bytes // 3 + 1) == [
        ("a", 8, 3)
    ]
    rows_per_file = listed(
        target.read().groupBy("_metadata.file_path").count(), "count"
    )
    assert sum(rows_per_file) == 3000
    assert max(rows_per_file) < 1200


def test_unpartitioned_compaction_recovers_after_interruption(spark, table):
    target = Table.ensure(spark, table, "id BIGINT")
    target.append(spark.range(0, 40, numPartitions=4))
    with stopped_at_switch(spark, 1):
        compact(target)
    spark.catalog.refreshTable(table)
    assert listed(target, "id") == list(range(40))
    assert compact_and_count_files(target) == [("", 4, 1)]
    spark.sql(f"INSERT INTO {table} VALUES (40)")
    assert listed(spark.table(table), "id") == list(range(41))


@pytest.mark.parametrize("layout", [(), "part"])
def test_old_versions_are_deleted_after_grace_period(spark, table, monkeypatch, layout):
    monkeypatch.setattr(own_files, "GRACE_SECONDS", 0)
    for value in range(4):
        target = Table.save(
            make_numbers_df(spark, (value, "a"), (value, "b")), table, layout
        )
    assert listed(target, "value") == [3, 3]
    assert len(list(get_table_root(target).iterdir())) == 1


def test_files_from_other_runs_and_writers_are_listed_but_never_deleted(
    spark, table, monkeypatch
):
    Table.save(make_numbers_df(spark, (1, "a")), table)
    monkeypatch.setattr(own_files, "_BY_TABLE", defaultdict(own_files.RunFileTracker))
    target = Table.save(make_numbers_df(spark, (2, "a")), table)
    spark.sql(f"INSERT INTO {table} VALUES (3, 'a')")
    target.replace(make_numbers_df(spark, (4, "a")))
    target.free_replaced(grace_seconds=0)
    assert listed(spark.read.parquet(*target.retired_files()), "value") == [1, 3]


def test_overwritten_table_can_be_dropped_and_recreated(spark, table):
    for value in (1, 2, 3):
        Table.save(make_numbers_df(spark, (0, "a")), table)
        Table.save(make_numbers_df(spark, (0, "a")), table)
        spark.sql(f"DROP TABLE {table}")
        target = Table.ensure(spark, table, "value INT, part STRING")
        target.append(make_numbers_df(spark, (value, "a")))
        assert listed(target, "value") == [value]


def test_incomplete_release_is_not_served(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    with pytest.raises(FileNotFoundError):
        get_current_release_path(spark, export_dir)
    first_release = get_next_release_path(spark, export_dir)
    spark.range(1).write.json(first_release)
    incomplete_release = get_next_release_path(spark, export_dir)
    Path(incomplete_release).mkdir()
    assert get_current_release_path(spark, export_dir) == first_release
    assert get_next_release_path(spark, export_dir) > incomplete_release


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
