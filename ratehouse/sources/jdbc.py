"""Relational database access over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ratehouse.sources.scratch import create_local_scratch_folder

URL_SETTING = "spark.ratehouse.jdbc.url"
USER_SETTING = "spark.ratehouse.jdbc.user"
PASSWORD_SETTING = "spark.ratehouse.jdbc.password"
CONNECTIONS_SETTING = "spark.ratehouse.jdbc.connections"

_JDBC_BATCH_SIZE = "10000"

# Derby's defaults are tuned for small transactions. Sizes are in bytes, except the cache (pages).
_DERBY_BULK_SETTINGS = {
    "derby.storage.pageSize": 32 << 10,
    "derby.storage.pageCacheSize": 4_000,
    "derby.storage.logBufferSize": 1 << 20,
    "derby.storage.logSwitchInterval": 16 << 20,
    "derby.storage.checkpointInterval": 128 << 20,
}


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, credentials and a limit on concurrent connections."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    login: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database specified in the Spark session config, if any."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        conf_keys = {"user": USER_SETTING, "password": PASSWORD_SETTING}
        credentials = {
            name: spark.conf.get(conf_key, None) for name, conf_key in conf_keys.items()
        }
        max_connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value},
            max_connections,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for local mode. It does not open a network port."""
        scratch_dir = create_local_scratch_folder(spark)
        properties = getattr(spark._jvm, "java.lang.System").getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{scratch_dir}/derby.log")
        for name, size in _DERBY_BULK_SETTINGS.items():
            properties.putIfAbsent(name, str(size))
        # Derby mostly serializes inserts into a single table, so more connections would only block.
        return cls(
            spark, f"jdbc:derby:{scratch_dir}/database;create=true", connections=4
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        properties.putAll(self.login)
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        connection = driver_manager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows, in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def count(self, table: str, condition: str) -> int:
        """Count the rows of ``table`` that match ``condition``. The count runs in the database."""
        with self._connection() as connection:
            query = f"SELECT COUNT(*) FROM {table} WHERE {condition}"
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def has_schema(self, schema: str) -> bool:
        with self._connection() as connection:
            return connection.getMetaData().getSchemas(None, schema).next()

    def has_table(self, schema: str, table: str) -> bool:
        with self._connection() as connection:
            return connection.getMetaData().getTables(None, schema, table, None).next()

    def append(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` into ``table`` from the executors, with one transaction per partition."""
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url, table, mode="append", properties={**self.login, **options}
        )

    def read(self, table: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Read a table or subquery with one query per predicate. ``predicates`` must be disjoint."""
        options = {"fetchsize": _JDBC_BATCH_SIZE, "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(
            self.url,
            table,
            predicates=list(predicates) or None,
            properties={**self.login, **options},
        )
        return df.coalesce(self.connections)
