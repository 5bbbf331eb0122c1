"""JDBC tables and queries. Connection details are always supplied by the caller.

Spark commits a JDBC write one partition at a time, so a failed overwrite would leave a partially written
table. Rows are therefore written to a staging table, which is swapped in for the live table in one
transaction. This requires transactional DDL (as in PostgreSQL and Derby) and a single writer per table.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from farelane.sources.errors import MissingBackupError
from farelane.workspace import scratch_table

log = logging.getLogger(__name__)

# `numPartitions` caps the number of concurrent connections per read or write.
_DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
    "numPartitions": "16",
}

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its Spark JDBC options, such as `user` and `password`. Both are excluded from the repr."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def properties(self) -> dict[str, str]:
        # Spark stores strings in Derby as CLOB, which Derby cannot compare, so disable predicate pushdown.
        dialect_options = {"pushDownPredicate": "false"} if self.is_derby else {}
        return (
            _DEFAULT_OPTIONS
            | dialect_options
            | {name: str(value) for name, value in self.options.items()}
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def connections(self) -> int:
        return int(self.properties["numPartitions"])


@dataclass(frozen=True)
class JdbcQuery:
    """A query pushed down to the database and read with one JDBC partition per predicate in `slices`."""

    database: Database
    sql: str
    slices: Sequence[str] = field(default=(), repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        url = self.database.url
        properties = self.database.properties
        df = spark.read.jdbc(
            url,
            f"({self.sql}) extracted",
            predicates=self.slices or None,
            properties=properties,
        )
        return df.coalesce(self.database.connections)


def build_time_range_predicates(
    column: str, start: dt.datetime, end: dt.datetime, num_partitions: int
) -> list[str]:
    """Split `start` to `end` evenly into up to `num_partitions` predicates; every row matches exactly one."""
    return build_boundary_predicates(
        column,
        [start + (end - start) * i / num_partitions for i in range(1, num_partitions)],
    )


def build_boundary_predicates(
    column: str, boundaries: Sequence[dt.datetime]
) -> list[str]:
    """Return predicates that partition a time column at `boundaries`, truncated to seconds; empty if none are given."""
    literals = sorted(
        {f"'{boundary.replace(microsecond=0)}'" for boundary in boundaries}
    )
    if not literals:
        return []
    inner_predicates = [
        f"{column} >= {lo} AND {column} < {hi}" for lo, hi in pairwise(literals)
    ]
    return [
        f"({column} < {literals[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]


class JdbcTable:
    """The database table `name` and its companion `<name>_backup` and `<name>_staging` tables."""

    def __init__(self, spark: SparkSession, database: Database, name: str):
        if not re.fullmatch(r"(\w+\.)?\w+", name):
            raise ValueError(f"{name!r} is not a plain table name")
        self.spark = spark
        self.database = database
        self.name = name
        self._backup = f"{name}_backup"
        self._staging = f"{name}_staging"

    def __str__(self) -> str:
        return f"database table {self.name}"

    def sibling(self, suffix: str) -> JdbcTable:
        """Return the table `<name>_<suffix>` in the same database."""
        return JdbcTable(self.spark, self.database, f"{self.name}_{suffix}")

    def exists(self) -> bool:
        with self._transaction() as ddl:
            return ddl.exists(self.name)

    def has_backup(self) -> bool:
        with self._transaction() as ddl:
            return ddl.exists(self._backup)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url, self.name, properties=self.database.properties
        )

    def read_backup(self) -> DataFrame:
        self._require_backup()
        return JdbcTable(self.spark, self.database, self._backup).read()

    def publish(self, df: DataFrame) -> None:
        """Replace the table's data and schema, keeping the previous version as the backup."""
        self._stage(df)
        with self._transaction() as ddl:
            if ddl.exists(self.name):
                ddl.move(self.name, self._backup)
            ddl.move(self._staging, self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's data and schema, leaving any existing backup unchanged."""
        self._stage(df)
        with self._transaction() as ddl:
            ddl.move(self._staging, self.name)

    def restore(self) -> None:
        """Replace the table with its backup. Raises `MissingBackupError` if there is none."""
        self._require_backup()
        with self._transaction() as ddl:
            ddl.move(self._backup, self.name)

    def recover(self) -> None:
        """Drop the staging table left by an interrupted run and restore the backup if the live table is missing."""
        with self._transaction() as ddl:
            if ddl.exists(self._staging):
                log.warning("Discarding the unfinished write %s", self._staging)
                ddl.drop(self._staging)
                if not ddl.exists(self.name) and ddl.exists(self._backup):
                    ddl.move(self._backup, self.name)

    def _require_backup(self) -> None:
        if not self.has_backup():
            raise MissingBackupError(f"{self} has no backup")

    def _stage(self, df: DataFrame) -> None:
        """Write the staging table. Retry on a row count mismatch: an executor lost just after commit duplicates rows."""
        count_query = JdbcQuery(
            self.database, f"SELECT COUNT(*) AS row_total FROM {self._staging}"
        )
        with scratch_table(df) as materialized_df:
            for _ in range(_STAGING_ATTEMPTS):
                materialized_df.write.jdbc(
                    self.database.url,
                    self._staging,
                    "overwrite",
                    self.database.properties,
                )
                if count_query.read(self.spark).first()[0] == materialized_df.count():
                    return
        raise RuntimeError(
            f"{self._staging} does not hold the rows that were sent; {self} is unchanged"
        )

    @contextmanager
    def _transaction(self) -> Iterator[_DdlExecutor]:
        # Use Spark's JDBC connection factory so that the same options and driver JARs apply.
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        scala_properties = self.spark._jvm.PythonUtils.toScalaMap(
            self.database.properties
        )
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.database.url, self.name, scala_properties
        )
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.database.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield _DdlExecutor(connection, self.database)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _DdlExecutor:
    """Runs DDL statements on a single connection. Table names are unquoted, as `table` or `schema.table`."""

    def __init__(self, connection: JavaObject, database: Database):
        self._connection = connection
        self._rename = (
            "RENAME TABLE {} TO {}"
            if database.is_derby
            else "ALTER TABLE {} RENAME TO {}"
        )

    def exists(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        normalized_name = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name
        )
        normalized_name = (
            normalized_name.lower()
            if metadata.storesLowerCaseIdentifiers()
            else normalized_name
        )
        schema, _, table = normalized_name.rpartition(".")
        result_set = metadata.getTables(
            None, schema or self._connection.getSchema(), table, None
        )
        try:
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
            return False
        finally:
            result_set.close()

    def drop(self, name: str) -> None:
        self._execute(f"DROP TABLE {name}")

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, replacing any existing table of that name."""
        if self.exists(target):
            self.drop(target)
        self._execute(self._rename.format(source, target.rpartition(".")[2]))

    def _execute(self, sql: str) -> None:
        statement = self._connection.createStatement()
        try:
            statement.executeUpdate(sql)
        finally:
            statement.close()
