"""JDBC access to the three Gold tables published for SQL dashboards."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quotelake.runtime import is_local

DEFAULT_CONNECTIONS = 4
URL_SETTING = "spark.quotelake.databaseUrl"
CONNECTIONS_SETTING = "spark.quotelake.databaseConnections"
CREDENTIAL_ENV_VARS = {"user": "QUOTELAKE_DB_USER", "password": "QUOTELAKE_DB_PASSWORD"}

PAIR_KEY = ("pair",)
_PAIR_COLUMN = {"pair": "{pair} NOT NULL"}
_AMOUNT_TYPE = "NUMERIC(20, 8)"


class Table(NamedTuple):
    key: tuple[str, ...]
    columns: dict[str, str]

    def keyed_by_length(self) -> Table:
        """Add ``pair_length`` to a pair key so 'A-B' and 'A-B ' stay distinct under PAD SPACE collation."""
        if self.key != PAIR_KEY:
            return self
        return Table(
            (*PAIR_KEY, "pair_length"),
            self.columns | {"pair_length": "INTEGER NOT NULL"},
        )


TABLES = {
    "current_quotes": Table(
        PAIR_KEY,
        {
            **_PAIR_COLUMN,
            "price": f"{_AMOUNT_TYPE} NOT NULL",
            "bid": _AMOUNT_TYPE,
            "ask": _AMOUNT_TYPE,
            "volume_24h": _AMOUNT_TYPE,
            "exchange_time": "{instant}",
            "updated_at": "{instant} NOT NULL",
        },
    ),
    "quote_history": Table(
        ("id",),
        {
            "id": "BIGINT NOT NULL",
            **_PAIR_COLUMN,
            "price": f"{_AMOUNT_TYPE} NOT NULL",
            "volume_24h": _AMOUNT_TYPE,
            "extracted_at": "{instant} NOT NULL",
            "inserted_at": "{instant} NOT NULL",
        },
    ),
    "price_changes": Table(
        PAIR_KEY,
        {
            **_PAIR_COLUMN,
            "current_price": _AMOUNT_TYPE,
            "previous_price": _AMOUNT_TYPE,
            "pct_change": "NUMERIC(10, 4)",
            "computed_at": "{instant} NOT NULL",
        },
    ),
    "published_versions": Table(
        ("replaces",),
        {
            "replaces": "INTEGER NOT NULL",
            "gold_version": "INTEGER NOT NULL",
            "gold_identity": "BIGINT NOT NULL",
        },
    ),
}

# Derby has no TIMESTAMP WITH TIME ZONE. It also does not measure VARCHAR length in characters,
# so the pair length limit is enforced by the load instead.
_DERBY_TYPES = {"pair": "VARCHAR(255)", "instant": "TIMESTAMP"}
_STANDARD_TYPES = {"pair": "VARCHAR(20)", "instant": "TIMESTAMP WITH TIME ZONE"}

# These databases ignore trailing spaces in string comparisons.
_PAD_SPACE_URL_PREFIXES = (
    "jdbc:db2:",
    "jdbc:derby:",
    "jdbc:mariadb:",
    "jdbc:mysql:",
    "jdbc:sqlserver:",
)


class Database:
    """A JDBC database client. Credentials come from the environment unless set in ``properties``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        credentials = {
            name: os.environ[var]
            for name, var in CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        self.properties = credentials | (properties or {})
        self._types = _DERBY_TYPES if url.startswith("jdbc:derby:") else _STANDARD_TYPES
        uses_pad_space = url.startswith(_PAD_SPACE_URL_PREFIXES)
        self.tables = {
            name: table.keyed_by_length() if uses_pad_space else table
            for name, table in TABLES.items()
        }

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], object]]:
        """Yield a function that executes a SQL statement. Commit on success and roll back on error."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def apply(self, statements: Iterable[str]) -> None:
        """Execute statements in a single transaction."""
        with self.transaction() as execute:
            for statement in statements:
                execute(statement)

    def integer(self, query: str) -> int:
        """Return the integer result of a scalar query, or 0 if it is NULL."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def create_missing_tables(self) -> None:
        for table, (key, columns) in self.tables.items():
            if not self._has_table(table):
                column_defs = ", ".join(
                    f"{name} {sql_type}" for name, sql_type in columns.items()
                )
                schema_ddl = f"{column_defs.format(**self._types)}, PRIMARY KEY ({', '.join(key)})"
                with self.transaction() as execute:
                    execute(f"CREATE TABLE {table} ({schema_ddl})")

    @contextmanager
    def staging_table(self, table: str) -> Iterator[str]:
        """Create an empty staging table with the columns of ``table`` but no unique key, and drop it on exit."""
        name = f"staged_{uuid.uuid4().hex}"
        with self.transaction() as execute:
            execute(f"CREATE TABLE {name} AS SELECT * FROM {table} WITH NO DATA")
            if TABLES[table].key == PAIR_KEY:
                execute(
                    f"CREATE INDEX {name}_pair ON {name} ({', '.join(self.tables[table].key)})"
                )
        try:
            yield name
        finally:
            with self.transaction() as execute:
                execute(f"DROP TABLE {name}")

    def insert(self, df: DataFrame, target_table: str, template_table: str) -> None:
        """Append rows to ``target_table`` from the executors, using the columns of ``template_table``."""
        output_df = df.withColumn("pair_length", length("pair")).select(
            *self.tables[template_table].columns
        )
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        output_df.write.jdbc(self.url, target_table, "append", options)

    def read(self, table: str, after_id: int | None = None) -> DataFrame:
        """Read a table. History is read in parallel by ID range, optionally starting after ``after_id``.

        All ranges are capped at the current maximum ID, so concurrent inserts cannot cause gaps.
        """
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=10_000
        )
        if table == "quote_history":
            min_id = (
                self.integer(f"SELECT MIN(id) FROM {table}")
                if after_id is None
                else after_id + 1
            )
            max_id = self.integer(f"SELECT MAX(id) FROM {table}")
            reader = reader.options(
                dbtable=f"(SELECT * FROM {table} WHERE id BETWEEN {min_id} AND {max_id}) wanted",
                partitionColumn="id",
                lowerBound=min(min_id, max_id),
                upperBound=max_id,
                numPartitions=self.connections,
            )
        df = reader.options(**self.properties).load()
        return df.toDF(*(name.lower() for name in df.columns)).drop("pair_length")

    def _has_table(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    @contextmanager
    def _connection(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured for the session, falling back to an in-process database."""
    url = spark.conf.get(URL_SETTING, None)
    with (
        nullcontext(Database(spark, url)) if url else in_process_database(spark)
    ) as database:
        database.connections = int(
            spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
        )
        yield database


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database embedded in the driver JVM. No port is opened."""
    if not is_local(spark):
        raise ValueError(
            "executors cannot reach an in-process database; give a JDBC address"
        )
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:gold_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        with suppress(
            Py4JJavaError
        ):  # Derby signals a successful drop by raising an exception
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
