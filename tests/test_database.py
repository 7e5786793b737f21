"""Tests for JDBC reads and writes against an embedded Derby database. All rows and credentials are synthetic."""

import re
from datetime import date

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.invented import make_df, make_raw_row
from tickloom import schemas
from tickloom.cli import main
from tickloom.operators.indicators import quote_indicators
from tickloom.operators.quotes import INDICATOR_INPUT_COLUMNS
from tickloom.plans.incremental import IndicatorStore, refresh_indicators
from tickloom.sources import database as databases
from tickloom.sources.database import Database, SqlTable
from tickloom.sources.tables import open_raw_table

HISTORY_ROWS = [
    make_raw_row("A", minute, 9 + minute / 3, 86_400 * day, day)
    for day in (4, 5, 6)
    for minute in range(20)
]


@pytest.fixture
def raw(spark, database):
    return open_raw_table(spark, "sql:raw", database)


@pytest.fixture
def insert(spark, raw):
    """Return a function that inserts rows like an external writer, bypassing the commit ledger."""
    raw.create_if_absent()
    return lambda rows: raw._insert(make_df(spark, rows, schemas.RAW), raw.name)


@pytest.fixture
def fetches(monkeypatch) -> list[tuple]:
    """Record the requested columns, row count and partition (connection) count of each JDBC scan."""
    recorded_scans, original_scan = [], SqlTable.scan

    def spy_scan(*args):
        df = original_scan(*args)
        (projection,) = re.findall(
            r"numPartitions=\d+\] \[(.*?)\]",
            df._jdf.queryExecution().executedPlan().toString(),
        )
        recorded_scans.append(
            (
                tuple(re.findall(r"(\w+)#", projection.lower())),
                df.count(),
                df.rdd.getNumPartitions(),
            )
        )
        return df

    monkeypatch.setattr(SqlTable, "scan", spy_scan)
    return recorded_scans


def test_refresh_fetches_only_five_columns_of_new_rows(
    spark, raw, insert, fetches, tmp_path
):
    new_rows = [make_raw_row("A", 30, 5.0, 86_400 * 6 + 1e-6, 6)] * 2
    late_rows = [make_raw_row("B", 0, 1.0, 86_400 * 4, 4)]
    for rows in (HISTORY_ROWS, new_rows, [], late_rows):
        insert(rows)
        assert refresh_indicators(raw, str(tmp_path)) == len(rows)
    assert fetches == [(INDICATOR_INPUT_COLUMNS, count, 3) for count in (60, 2, 20 + 1)]
    full_df = make_df(spark, HISTORY_ROWS + new_rows + late_rows, schemas.RAW)
    assert_same_rows(
        IndicatorStore(spark, str(tmp_path)).read(),
        collect_rows(quote_indicators(full_df)),
    )


def test_interrupted_export_can_be_rerun_from_cli(
    spark, database, insert, tmp_path, stop_at_each_rename
):
    insert(HISTORY_ROWS)
    (tmp_path / "databases.ini").write_text(f"[trial]\nurl = {database.url}\n")
    options = (
        f"--settings={tmp_path}/databases.ini",
        "--section=trial",
        "--table=raw",
        f"--output={tmp_path}/copy",
    )
    stop_at_each_rename(lambda: main(["export-raw-database", *options]))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/copy").select(*schemas.RAW_COLUMNS),
        HISTORY_ROWS,
    )


def test_non_empty_env_vars_override_config_section(spark, tmp_path, monkeypatch):
    (config_file := tmp_path / "databases.ini").write_text(
        "; two databases\n[postgresql]\nhost=near\nport=5432\ndatabase=quotes\nuser=loader\npassword=5%;x\n"
        "[warehouse]\nprotocol=example\nhost=far\ndatabase=history\n[nowhere]\n"
    )
    for name, value in (
        ("POSTGRESQL_HOST", "nearer"),
        ("POSTGRESQL_PASSWORD", ""),
        ("TICKLOOM_JDBC_USER", "reader"),
    ):
        monkeypatch.setenv(name, value)
    monkeypatch.setenv("TICKLOOM_JDBC_FILE", str(config_file))
    assert Database.from_settings(spark) == Database(
        "jdbc:postgresql://nearer:5432/quotes", "reader", "5%;x"
    )
    assert Database.from_file(str(config_file), "warehouse") == Database(
        "jdbc:example://far/history", "reader"
    )
    for section, expected_error in (
        ("absent", "no section"),
        ("nowhere", "neither a url nor a host"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            Database.from_file(str(config_file), section)
    with pytest.raises(FileNotFoundError):
        Database.from_file(str(tmp_path / "absent.ini"))


def test_count_by_day_scans_only_requested_days(raw, insert, monkeypatch):
    insert(HISTORY_ROWS)
    executed_sql, original_query = [], SqlTable._query
    monkeypatch.setattr(
        SqlTable,
        "_query",
        lambda table, sql: executed_sql.append(sql) or original_query(table, sql),
    )
    latest_day_count = max(raw.count_by_day(None))
    assert raw.count_by_day(None, date.fromisoformat(latest_day_count.day)) == [
        latest_day_count
    ]
    with raw._transaction() as connection:
        connection.createStatement().execute(
            "CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)"
        )
        counts = connection.createStatement().executeQuery(executed_sql[-1])
        while counts.next():
            pass
        counts.close()
        runtime_stats = connection.createStatement().executeQuery(
            "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
        )
        runtime_stats.next()
        rows_scanned = sum(
            map(int, re.findall(r"rows visited=(\d+)", runtime_stats.getString(1)))
        )
    assert 20 <= rows_scanned <= 22
