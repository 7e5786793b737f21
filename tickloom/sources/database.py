"""Append-only tables in a SQL database, read and written in parallel over JDBC."""

import itertools
import os
import re
import secrets
from collections.abc import Callable, Iterator, Sequence
from configparser import ConfigParser
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.operators.series import Series, running_sum
from tickloom.sources.files import save, generate_unique_name
from tickloom.sources.scratch import materialize, create_scratch_folder

# Records the label of each append, in the same transaction that commits its rows.
LEDGER_TABLE = "tickloom_appends"
# Lists the committed parts of a SqlRunTable. Only these are visible to readers.
PARTS_TABLE = "tickloom_parts"
DEFAULT_SECTION = "postgresql"
# Maximum rows per connection in a single part of a SqlRunTable append.
ROWS_PER_CONNECTION = 500_000
INSERT_BATCH_ROWS = 5000
FETCH_ROWS = 10000

_MAX_PART_ATTEMPTS = 4
# A prime, so that round-lot volumes are spread across all buckets.
_MODULUS = 97
_LEDGER_COLUMNS = "table_name VARCHAR(200) NOT NULL, label VARCHAR(200) NOT NULL, PRIMARY KEY (table_name, label)"
_PARTS_COLUMNS = "part_id BIGINT PRIMARY KEY, table_name VARCHAR(200) NOT NULL, label VARCHAR(200) NOT NULL"
_SQL_TYPES = {
    "double": "DOUBLE PRECISION",
    "bigint": "BIGINT",
    "timestamp": "TIMESTAMP",
}
_SQL_COLUMNS = {
    "symbol": f"VARCHAR({schemas.MAX_SYMBOL_LENGTH})",
    "record_time": f"VARCHAR({schemas.MAX_TIME_LENGTH})",
    "ingest_at": "TIMESTAMP DEFAULT CURRENT_TIMESTAMP",
}

# An inclusive time range in epoch microseconds. None matches null timestamps.
Span = tuple[int, int] | None


class DailyRowStats(NamedTuple):
    """A day's row count, the number of rows ``later`` than a cutoff, and the min and max timestamp of all its rows."""

    day: str
    rows: int
    later: int
    first: int | None
    last: int | None


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and the maximum number of concurrent connections."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Load settings from ``spark.tickloom.jdbc.<name>``, falling back to ``TICKLOOM_JDBC_<NAME>``.

        Accepts the same keys as ``from_file``, or ``file`` and ``section`` to point to an INI file.
        Returns None if no URL, host or file is configured.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(
                f"spark.tickloom.jdbc.{name}", None
            ) or _get_env_setting("TICKLOOM_JDBC", name)

        if path := get_setting("file"):
            return cls.from_file(path, get_setting("section") or DEFAULT_SECTION)
        return cls._from(get_setting)

    @classmethod
    def from_file(cls, path: str, section: str = DEFAULT_SECTION) -> "Database":
        """Load settings from a section of an INI file. Raises if the file, section or address is missing.

        The address is either a JDBC ``url`` or ``host``, ``port``, ``database`` and ``protocol`` (default:
        postgresql). ``user``, ``password`` and ``connections`` are optional. Non-empty environment variables
        override the file, with ``<SECTION>_<NAME>`` taking precedence over ``TICKLOOM_JDBC_<NAME>``.
        """
        parser = ConfigParser(interpolation=None)
        with open(path, encoding="utf-8") as file:
            parser.read_file(file)
        if not parser.has_section(section):
            raise ValueError(f"{path} has no section [{section}]")

        def get_setting(name: str) -> str | None:
            overrides = (
                _get_env_setting(prefix, name) for prefix in (section, "TICKLOOM_JDBC")
            )
            return next(filter(None, overrides), parser[section].get(name))

        if not (database := cls._from(get_setting)):
            raise ValueError(f"[{section}] of {path} has neither a url nor a host")
        return database

    @classmethod
    def _from(cls, get_setting: Callable[[str], str | None]) -> "Database | None":
        if not (get_setting("url") or get_setting("host")):
            return None
        server = ":".join(filter(None, map(get_setting, ("host", "port"))))
        url = (
            get_setting("url")
            or f"jdbc:{get_setting('protocol') or 'postgresql'}://{server}/{get_setting('database') or ''}"
        )
        return cls(
            url,
            get_setting("user"),
            get_setting("password"),
            int(get_setting("connections") or cls.connections),
        )

    @property
    def login(self) -> dict[str, str]:
        return {
            key: value
            for key, value in (("user", self.user), ("password", self.password))
            if value
        }


def _get_env_setting(prefix: str, name: str) -> str | None:
    return os.environ.get(re.sub(r"\W", "_", f"{prefix}_{name}").upper())


class SqlTable:
    """A SQL table with the given Spark schema. Parallel reads are partitioned on the ``partition_column`` timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str,
        partition_column: str,
    ):
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain table name")
        self.spark = spark
        self.database = database
        self.name = name
        self._split_by = partition_column
        self._types = schemas.column_types(schema)
        self._columns = ", ".join(self._types)
        self._definition = ", ".join(
            f"{column} {_SQL_COLUMNS.get(column) or _SQL_TYPES[dtype]}"
            for column, dtype in self._types.items()
        )

    def create_if_absent(self) -> None:
        """Create the table with an index on the partition column. An existing table is left unchanged."""
        self._create_if_absent(self.name, self._definition, indexed=self._split_by)
        self._create_if_absent(LEDGER_TABLE, _LEDGER_COLUMNS)

    def labels(self) -> list[str]:
        """Return the sorted labels of all committed appends."""
        self._create_if_absent(LEDGER_TABLE, _LEDGER_COLUMNS)
        return sorted(
            self._values(
                f"SELECT label FROM {LEDGER_TABLE} WHERE table_name = ?", self.name
            )
        )

    def read(self, columns: Sequence[str] = (), where: str = "1 = 1") -> DataFrame:
        """Materialize a ``scan``, so that later actions neither query the database again nor see concurrent writes."""
        return materialize(self.scan(columns, where))

    def select(self, *columns: str) -> DataFrame:
        """Return a snapshot of the given columns for all rows. Only those columns are fetched from the database."""
        return self.read(columns)

    # SQL tables have no archives, so the history is just the current content.
    history = select

    def scan(self, columns: Sequence[str] = (), where: str = "1 = 1") -> DataFrame:
        """Lazily read the rows matching a SQL predicate, in roughly equal partitions, one per connection.

        Spark also pushes any further filters and projections down to the database.
        """
        bounds = ["1 = 1", *self._share_starts(where), "1 = 0"]
        predicates = [
            f"({where}) AND ({start}) AND NOT ({end})"
            for start, end in itertools.pairwise(bounds)
        ]
        properties = {**self.database.login, "fetchsize": str(FETCH_ROWS)}
        df = self.spark.read.jdbc(
            self.database.url, self.name, predicates=predicates, properties=properties
        )
        return df.select(
            *(
                F.col(name).cast(self._types[name]).alias(name)
                for name in columns or self._types
            )
        )

    def during(self, time_ranges: Sequence[Span], column: str | None = None) -> str:
        """Build a SQL predicate matching any of the time ranges. ``column`` defaults to the partition column."""
        time_col = column or self._split_by
        conditions = (
            (
                "BETWEEN {} AND {}".format(*map(self._literal, bounds))
                if bounds
                else "IS NULL"
            )
            for bounds in time_ranges
        )
        return f"({' OR '.join(f'{time_col} {condition}' for condition in conditions) or '1 = 0'})"

    def count_by_day(
        self, cutoff_micros: int | None, first_day: date | None = None
    ) -> list[DailyRowStats]:
        """Count rows per day in the database, using its date boundaries.

        Without a cutoff, every row with a non-null timestamp counts as ``later``. Days before
        ``first_day`` are excluded, so that the database can skip their rows using the timestamp index.
        """
        time_col = self._split_by
        is_after_cutoff = (
            f"{time_col} IS NOT NULL"
            if cutoff_micros is None
            else f"{time_col} > {self._literal(cutoff_micros)}"
        )
        conditions = (
            [
                f"{time_col} >= CAST('{first_day} 00:00:00' AS TIMESTAMP)",
                f"{time_col} IS NULL",
            ]
            if first_day
            else ["1 = 1"]
        )
        # Use UNION ALL because combining the conditions with OR stops some databases from using the index.
        count_queries = (
            f"SELECT CAST({time_col} AS DATE) AS on_day, COUNT(*) AS n, COUNT(CASE WHEN {is_after_cutoff} THEN 1 END) AS n_later, "
            f"MIN({time_col}) AS first_at, MAX({time_col}) AS last_at "
            f"FROM {self.name} WHERE {condition} GROUP BY CAST({time_col} AS DATE)"
            for condition in conditions
        )
        daily_df = self._query(" UNION ALL ".join(count_queries))
        daily_df = daily_df.select(
            "on_day",
            "n",
            "n_later",
            F.unix_micros("first_at"),
            F.unix_micros("last_at"),
        )
        return [DailyRowStats(str(day), *stats) for day, *stats in daily_df.collect()]

    def _literal(self, micros: int) -> str:
        """Format epoch microseconds as a SQL timestamp literal in the JVM's time zone, matching what JDBC stores."""
        timestamp = self.spark._jvm.java.sql.Timestamp(micros // 1000)
        timestamp.setNanos(micros % MICROS_PER_SECOND * 1000)
        return f"CAST('{timestamp.toString()}' AS TIMESTAMP)"

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url, f"({sql}) t", properties=self.database.login
        )

    def _share_starts(self, where: str) -> list[str]:
        """Build a null-safe lower-bound predicate for each timestamp quantile, with nulls ordered first.

        The database computes the row count per timestamp. Rows that share a timestamp, such as those of
        a very large flush, are split across partitions by volume modulo ``_MODULUS``.
        """
        time_col = self._split_by
        num_partitions = self.database.connections
        counts_df = self._query(
            f"SELECT CAST({time_col} AS VARCHAR(40)) AS moment, COUNT(*) AS n "
            f"FROM {self.name} WHERE {where} GROUP BY {time_col}"
        )
        counts_df = materialize(
            counts_df.select("moment", F.col("n").cast("bigint"), F.lit(0).alias("all"))
        )
        (total,) = counts_df.agg(F.sum("n")).first()
        cumulative_df = (
            Series.of(counts_df, ["all"], ["moment"])
            .with_running(end=running_sum(F.col("n")))
            .rows()
        )
        candidates_df = cumulative_df.withColumn(
            "at",
            F.explode(
                F.lit(
                    [(total or 0) * i // num_partitions for i in range(num_partitions)]
                )
            ),
        )
        relative_offset = (F.col("at") - F.col("end") + F.col("n")) / F.col("n")
        boundaries = (
            candidates_df.where((relative_offset >= 0) & (relative_offset < 1))
            .orderBy("at")
            .select("moment", relative_offset)
            .collect()
        )

        def build_lower_bound(timestamp: str | None, fraction: float) -> str:
            bucket_predicate = f"ABS(MOD(COALESCE(volume, 0), {_MODULUS})) >= {round(fraction * _MODULUS)}"
            if timestamp is None:
                return f"{time_col} IS NOT NULL OR {bucket_predicate}"
            literal = f"CAST('{timestamp}' AS TIMESTAMP)"
            return f"{time_col} IS NOT NULL AND ({time_col} > {literal} OR {time_col} = {literal} AND {bucket_predicate})"

        return [build_lower_bound(*row) for row in boundaries[1:]]

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append rows in one transaction, using ``label`` as the idempotency key.

        Tasks insert into a staging table first. A retried task may insert its rows twice, so each
        row gets an ID that distinguishes retry duplicates from rows that are repeated in the input.
        """
        self.create_if_absent()
        if self._has_landed(label):
            return
        numbered_df = materialize(
            df.select(*self._types, F.monotonically_increasing_id().alias("staged_id"))
        )
        staging_table = generate_unique_name("staged").replace("-", "_")
        self._execute(
            (f"CREATE TABLE {staging_table} ({self._definition}, staged_id BIGINT)",)
        )
        try:
            self._insert(numbered_df, staging_table)
            has_duplicates = (
                int(self._values(f"SELECT COUNT(*) FROM {staging_table}")[0])
                > numbered_df.count()
            )
            source = (
                f"(SELECT DISTINCT * FROM {staging_table}) once"
                if has_duplicates
                else staging_table
            )
            self._execute(
                (f"INSERT INTO {LEDGER_TABLE} VALUES (?, ?)", self.name, label),
                (
                    f"INSERT INTO {self.name} ({self._columns}) SELECT {self._columns} FROM {source}",
                ),
            )
        finally:
            self._execute((f"DROP TABLE {staging_table}",))

    def _has_landed(self, label: str) -> bool:
        return bool(
            self._values(
                f"SELECT label FROM {LEDGER_TABLE} WHERE table_name = ? AND label = ?",
                self.name,
                label,
            )
        )

    def _options(self, table: str) -> dict[str, Any]:
        database = self.database
        return {
            "url": database.url,
            "dbtable": table,
            "numPartitions": database.connections,
            **database.login,
        }

    def _insert(self, df: DataFrame, table: str) -> None:
        # Derby rejects the nulls that Spark binds for string columns, so omit those columns where they are null.
        is_derby = self.database.url.startswith("jdbc:derby:")
        string_columns = [
            name
            for name, dtype in self._types.items()
            if is_derby and dtype == "string"
        ]
        for null_mask in itertools.product((False, True), repeat=len(string_columns)):
            subset_df = df
            for name, is_null in zip(string_columns, null_mask, strict=True):
                subset_df = (
                    subset_df.where(F.col(name).isNull()).drop(name)
                    if is_null
                    else subset_df.dropna(subset=name)
                )
            writer = subset_df.write.format("jdbc").options(
                **self._options(table), batchsize=INSERT_BATCH_ROWS
            )
            writer.mode("append").save()

    def _exists(self, table: str) -> bool:
        with suppress(Py4JJavaError):
            return not self._values(f"SELECT 1 FROM {table} WHERE 1 = 0")
        return False

    def _create_if_absent(
        self, table: str, columns_ddl: str, indexed: str | None = None
    ) -> None:
        if self._exists(table):
            return
        self._execute((f"CREATE TABLE {table} ({columns_ddl})",))
        if indexed:
            # Columnar databases do not support indexes and can skip blocks of rows without them.
            with suppress(Py4JJavaError):
                self._execute(
                    (
                        f"CREATE INDEX {table.rpartition('.')[2]}_{indexed} ON {table} ({indexed})",
                    )
                )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.database.login.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _execute(self, *statements: tuple[str, ...]) -> None:
        """Run ``(sql, *parameters)`` statements in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                _prepare_statement(connection, *statement).execute()

    def _values(self, query: str, *parameters: str) -> list[str | None]:
        """Run a query with a small, single-column result and return its values as strings."""
        with self._transaction() as connection:
            result_set = _prepare_statement(
                connection, query, *parameters
            ).executeQuery()
            values = []
            while result_set.next():
                values.append(result_set.getString(1))
            return values


class SqlRunTable(SqlTable):
    """A table for bulk appends of any size, which avoids moving all rows in one statement or transaction.

    Tasks insert directly into ``<name>_rows`` in bounded parts, each tagged with a part ID.
    ``name`` is a view over the committed parts, so appends are still atomic for readers.
    If ``name`` already exists as a regular table, appends fall back to the ``SqlTable`` behavior.
    """

    @property
    def _rows(self) -> str:
        return f"{self.name}_rows"

    def create_if_absent(self) -> None:
        self._create_if_absent(LEDGER_TABLE, _LEDGER_COLUMNS)
        if not self._exists(self.name):
            self._create_if_absent(PARTS_TABLE, _PARTS_COLUMNS)
            self._create_if_absent(
                self._rows,
                f"{self._definition}, part_id BIGINT NOT NULL",
                indexed="part_id",
            )
            view_query = f"SELECT {self._columns} FROM {self._rows} WHERE part_id IN (SELECT part_id FROM {PARTS_TABLE})"
            self._execute((f"CREATE VIEW {self.name} AS {view_query}",))

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append rows in parallel, using ``label`` as the idempotency key.

        A failed append rolls back the parts it inserted. A killed append leaves orphans; see ``unlisted_parts``.
        """
        self.create_if_absent()
        if not self._exists(self._rows):
            super().append_once(df, label)
        elif not self._has_landed(label):
            df = df.select(*self._types)
            staging_dir = create_scratch_folder(self.spark, "run")
            save(df, staging_dir, mode="append", maxRecordsPerFile=ROWS_PER_CONNECTION)
            reader = self.spark.read.schema(df.schema)
            file_batches = itertools.batched(
                reader.parquet(staging_dir).inputFiles(), self.database.connections
            )
            with ExitStack() as rollback_stack:
                part_ids = [
                    self._insert_part(
                        reader.parquet(*map(unquote, files)), rollback_stack
                    )
                    for files in file_batches
                ]
                # The commit may succeed even if its acknowledgment is lost, so never roll back past this point.
                rollback_stack.pop_all()
            insert_clauses = [
                f"{LEDGER_TABLE} VALUES (?, ?)",
                *(f"{PARTS_TABLE} VALUES ({part_id}, ?, ?)" for part_id in part_ids),
            ]
            self._execute(
                *(
                    (f"INSERT INTO {clause}", self.name, label)
                    for clause in insert_clauses
                )
            )

    def unlisted_parts(self) -> DataFrame:
        """Return ``part_id`` and ``row_count`` for the uncommitted parts of killed or in-progress appends."""
        counts_df = self._query(
            f"SELECT part_id, COUNT(*) AS n FROM {self._rows} GROUP BY part_id"
        )
        uncommitted_df = counts_df.join(
            self._query(f"SELECT part_id FROM {PARTS_TABLE}"), "part_id", "left_anti"
        )
        return uncommitted_df.select("part_id", F.col("n").cast("bigint")).toDF(
            "part_id", "row_count"
        )

    def _insert_part(self, df: DataFrame, rollback_stack: ExitStack) -> int:
        """Insert a part and return its ID. Retries on a row count mismatch, as when a task reruns after committing."""
        expected_count = df.count()
        for _ in range(_MAX_PART_ATTEMPTS):
            part_id = secrets.randbits(63)
            rollback_stack.callback(self._take_back, part_id)
            self._insert(df.withColumn("part_id", F.lit(part_id)), self._rows)
            if (
                int(
                    self._values(
                        f"SELECT COUNT(*) FROM {self._rows} WHERE part_id = {part_id}"
                    )[0]
                )
                == expected_count
            ):
                return part_id
            self._take_back(part_id)
        raise RuntimeError(
            f"{self._rows} never held just the {expected_count} rows that were inserted"
        )

    def _take_back(self, part_id: int) -> None:
        """Delete a part's rows, best effort. If the database is unreachable, the part just stays uncommitted."""
        with suppress(Py4JJavaError):
            self._execute((f"DELETE FROM {self._rows} WHERE part_id = {part_id}",))


def _prepare_statement(connection: Any, sql: str, *parameters: str) -> Any:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(parameters, start=1):
        statement.setString(position, value)
    return statement
