from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, at, collect_rows
from tests.invented import make_df, make_raw_row
from tickloom import schemas
from tickloom.operators.indicators import quote_indicators
from tickloom.sources import versioned
from tickloom.sources.database import Database, SqlTable
from tickloom.sources.published import PublishedFolder, list_superseded_folders
from tickloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from tickloom.sources.tables import open_processed_table, open_raw_table
from tickloom.sources.versioned import VersionedTable, read_table

SCHEMA = "day string, value int"
RAW_ROWS = [
    *(
        make_raw_row("AAA", minute, 10 + minute / 3, landed=minute)
        for minute in range(30)
    ),
    *[make_raw_row("AAA", 3, None)] * 2,
    make_raw_row("\u00dc" * 20, None, 0.1 + 0.2),
    make_raw_row(None, 1, 1.0),
    (None, None, None, None, None, None, None, make_raw_row("", 0, 0.0)[-1]),
]


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    table.append(make_df(spark, [("a", 1), ("b", 2), (None, 3)], SCHEMA), {"seen": 1})
    return table


def test_replace_leaves_other_partitions_unchanged(spark, table, tmp_path):
    other_folders = table.folders(["b"])
    table.replace(
        make_df(spark, [("a", 9)], SCHEMA), partitions=[versioned.NULL_PARTITION_VALUE]
    )
    assert table.folders(["b"]) == other_folders
    assert_same_rows(read_table(spark, str(tmp_path)), [("a", 9), ("b", 2)])
    assert len(table.read(["a", "absent"]).inputFiles()) == 1


def test_concurrent_writer_fails_on_commit_conflict(spark, table, tmp_path):
    concurrent_writer = VersionedTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    table.append(make_df(spark, [("a", 4)], SCHEMA))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(make_df(spark, [("a", 5)], SCHEMA))


def test_writer_compacts_appends_and_expires_only_its_own_unused_folders(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    monkeypatch.setattr(versioned, "RETENTION_SECONDS", 0)
    existing_folders = {folder.name for folder in tmp_path.glob("data-*")}
    writer = VersionedTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    for value in (4, 5, 6):
        writer.append(make_df(spark, [("a", value)], SCHEMA))
    assert len(writer.folders(["a"])) == 2
    assert_same_rows(writer.read(["a"]), [("a", 1), ("a", 4), ("a", 5), ("a", 6)])
    writer.overwrite(make_df(spark, [("c", 7)], SCHEMA))
    assert {Path(folder).name for folder in writer.unused_folders()} == existing_folders


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_raw_parquet_files_include_timestamp_statistics(spark, tmp_path):
    open_raw_table(spark, str(tmp_path)).append_once(
        make_df(spark, RAW_ROWS, schemas.RAW).coalesce(1), "flush"
    )
    (file,) = tmp_path.glob("*/part-*")
    assert pq.read_metadata(file).row_group(0).column(7).statistics.max == max(
        row[7] for row in RAW_ROWS
    )


def test_preserves_user_configured_parquet_timestamp_type(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    open_raw_table(session, str(tmp_path)).append_once(
        make_df(session, RAW_ROWS, schemas.RAW), "flush"
    )
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_append_preserves_existing_rows_in_raw_folder(spark, tmp_path):
    make_df(spark, RAW_ROWS[:2], schemas.RAW).write.parquet(str(tmp_path / "raw"))
    raw_table = open_raw_table(spark, str(tmp_path / "raw"))
    raw_table.create_if_absent()
    for _ in range(2):
        raw_table.append_once(make_df(spark, RAW_ROWS[2:], schemas.RAW), "flush")
    assert_same_rows(raw_table.read(), RAW_ROWS)


def test_jdbc_partitions_are_balanced_despite_outliers_nulls_and_skew(spark, database):
    times = [
        datetime(1970, 1, 1, tzinfo=UTC),
        *[None] * 40,
        *[at("2024-03-11 14:00:00.25")] * 500,
    ]
    times += [
        at("2024-03-11 13:00") + timedelta(seconds=30 * step) for step in range(360)
    ]
    rows = [
        ("A", time, 1.0, 100 * i, None, None, None, at("2024-04-01"))
        for i, time in enumerate(times)
    ]
    processed_table = open_processed_table(
        spark, "sql:processed", replace(database, connections=8)
    )
    processed_table.create_if_absent()
    assert processed_table.read().isEmpty()
    processed_table.append_once(make_df(spark, rows, schemas.PROCESSED), "run")
    assert_same_rows(processed_table.read(), rows)
    partition_sizes = [
        count
        for _, count in processed_table.scan()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) <= 1.25 * len(rows) / 8


def test_published_folder_recovers_from_crash_at_any_rename(
    spark, tmp_path, stop_at_each_rename
):
    folder = PublishedFolder(spark, str(tmp_path))
    folder.replace(lambda staging_path: spark.range(3).write.parquet(staging_path))
    stop_at_each_rename(
        lambda: folder.replace(
            lambda staging_path: spark.range(3, 5).write.parquet(staging_path)
        )
    )
    assert_same_rows(
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)),
        [(3,), (4,)],
    )
    assert any(
        spark.read.parquet(f"{path}/*.parquet").count() == 3
        for path in list_superseded_folders(spark, str(tmp_path))
    )


def test_sql_append_is_idempotent_across_task_and_append_retries(
    spark, database, monkeypatch
):
    original_insert = SqlTable._insert
    monkeypatch.setattr(
        SqlTable, "_insert", lambda *args: [original_insert(*args) for _ in range(2)]
    )
    raw_table = open_raw_table(spark, "sql:raw", database)
    for _ in range(2):
        raw_table.append_once(make_df(spark, RAW_ROWS, schemas.RAW), "flush")
    assert_same_rows(raw_table.read(), RAW_ROWS)


def test_database_config_is_read_from_spark_conf_or_environment(spark, monkeypatch):
    monkeypatch.delenv("TICKLOOM_JDBC_URL", raising=False)
    with pytest.raises(ValueError, match="TICKLOOM_JDBC_URL"):
        open_raw_table(spark, "sql:raw")
    # The JDBC URL and credentials are dummy values.
    monkeypatch.setenv("TICKLOOM_JDBC_URL", "jdbc:example://nowhere/quotes")
    monkeypatch.setenv("TICKLOOM_JDBC_PASSWORD", "not-a-password")
    spark.conf.set("spark.tickloom.jdbc.user", "loader")
    database = Database.from_settings(spark)
    spark.conf.unset("spark.tickloom.jdbc.user")
    assert database.login == {"user": "loader", "password": "not-a-password"}
    assert "not-a-password" not in repr(database)
    with pytest.raises(ValueError, match="plain table name"):
        open_raw_table(spark, "sql:raw; DROP TABLE raw")
