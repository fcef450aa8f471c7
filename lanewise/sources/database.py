"""Parallel JDBC reads and writes for relational database tables."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lanewise.operators.joins import lookup_join
from lanewise.session import get_settings_by_prefix
from lanewise.storage import files
from lanewise.storage.scratch import is_local, materialize

SETTINGS_PREFIX = "spark.lanewise.jdbc."

# Derby writers all append to the same page, so serializing them with table locks is much faster.
_DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
}
_MAX_APPEND_ATTEMPTS = 3

_log = logging.getLogger(__name__)


class _TableStats(NamedTuple):
    rows: int
    lowest: int | None
    highest: int | None


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC ``options`` such as ``url``, ``user`` and ``password``.

    At most ``connections`` tasks read or write a table concurrently.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8
    _prepared: set[str] = field(default_factory=set, repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> "Database":
        """The database at a JDBC ``url``, with the session's ``spark.lanewise.jdbc.*`` options."""
        options = {**get_settings_by_prefix(spark, SETTINGS_PREFIX), "url": url}
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Return a Derby database embedded in the Spark process, for trying out jobs locally."""
        if not is_local(spark):
            raise RuntimeError(f"on a cluster, name a database in {SETTINGS_PREFIX}url")
        files.make_folder(spark, folder)
        path = urlparse(folder).path
        properties = {
            **_DERBY_PROPERTIES,
            "derby.stream.error.file": f"{path}/derby.log",
        }
        for name, value in properties.items():
            spark._jvm.System.setProperty(name, value)
        return cls(spark, {"url": f"jdbc:derby:{path}/database;create=true"})

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read its result in a single task."""
        return self._reader().load(query=sql)

    def read(
        self, table: str, id_column: str, **range_filters: tuple[int, int]
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric ``id_column``.

        ``range_filters`` maps column names to inclusive bounds that the rows must fall within.
        """
        _, min_id, max_id = self._extent(table, id_column, range_filters)
        df = self._reader().load(
            dbtable=table,
            partitionColumn=id_column,
            lowerBound=min_id or 0,
            upperBound=max(max_id or 0, (min_id or 0) + self.connections),
            numPartitions=self.connections,
        )
        for column, bounds in range_filters.items():
            df = df.filter(df[column].between(*bounds))
        return df

    def columns(self, table: str) -> list[str]:
        """Return the table's column names."""
        return self._reader().load(dbtable=table).columns

    def highest(self, table: str, column: str) -> int:
        """Query the database for the maximum value of an ID column, or 0 if there is none."""
        sql = f"SELECT MAX({self._dialect().quoteIdentifier(column)}) AS highest FROM {table}"
        return self.query(sql).collect()[0][0] or 0

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        write_options = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        df.write.save(format="jdbc", mode="append", dbtable=table, **write_options)

    def create(
        self, template_df: DataFrame, table: str, key: str, *index_columns: str
    ) -> None:
        """Ensure the table exists, with a unique index on ``key`` and ``index_columns`` indexed."""
        if table in self._prepared:
            return
        self.append(template_df.limit(0), table)
        with closing(self._connect(table)) as connection:
            for column in (key, *index_columns):
                if column.lower() not in _get_indexed_columns(
                    connection, table, unique=column == key
                ):
                    index_type = "UNIQUE INDEX" if column == key else "INDEX"
                    index_name = f"{table.rpartition('.')[2]}_{column}"
                    quoted = self._dialect().quoteIdentifier(column)
                    with closing(connection.createStatement()) as statement:
                        statement.executeUpdate(
                            f"CREATE {index_type} {index_name} ON {table} ({quoted})"
                        )
        self._prepared.add(table)

    def append_missing(
        self, df: DataFrame, table: str, id_column: str, **equality_filters: int
    ) -> None:
        """Append rows whose ID is not yet in the table, so an interrupted write is safe to retry.

        The scan for existing IDs is limited to rows matching ``equality_filters``, which every row
        of ``df`` must satisfy, or to the ID range of ``df`` if no filters are given. Each task is
        one transaction. If a task is lost just after committing, its retry violates the unique key
        and the append restarts with the rows that are still missing.
        """
        self.create(df, table, id_column, *equality_filters)
        min_id, max_id = df.selectExpr(f"min({id_column})", f"max({id_column})").first()
        if min_id is None:
            return
        range_filters = {
            name: (value, value) for name, value in equality_filters.items()
        }
        range_filters = range_filters or {id_column: (min_id, max_id)}
        for attempts_left in reversed(range(_MAX_APPEND_ATTEMPTS)):
            missing_df = df
            if self._extent(table, id_column, range_filters).rows:
                existing_ids = self.read(table, id_column, **range_filters).select(
                    id_column
                )
                missing_df = materialize(
                    lookup_join(
                        df, existing_ids, [id_column], "left_anti", skewed=False
                    )
                )
            try:
                self.append(missing_df, table)
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise
                _log.warning(
                    "an append to %s failed; trying again with what is missing", table
                )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{"fetchsize": 10_000, **self.options}
        )

    def _dialect(self) -> JavaObject:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"])

    def _connect(self, table: str) -> JavaObject:
        """Open a JDBC connection using the same connection factory as Spark's readers."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap({**self.options, "dbtable": table})
        options_cls = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        return (
            self._dialect()
            .createConnectionFactory(options_cls(scala_options))
            .apply(-1)
        )

    def _extent(
        self, table: str, id_column: str, range_filters: Mapping[str, tuple[int, int]]
    ) -> _TableStats:
        """Query the database for the count and the minimum and maximum ID of the matching rows."""
        quote = self._dialect().quoteIdentifier
        predicates = [
            f"{quote(column)} BETWEEN {int(low)} AND {int(high)}"
            for column, (low, high) in range_filters.items()
        ]
        quoted_id = quote(id_column)
        sql = (
            f"SELECT COUNT(*) AS row_count, MIN({quoted_id}) AS lowest, MAX({quoted_id}) AS highest"
            f" FROM {table} WHERE {' AND '.join(predicates) or '1 = 1'}"
        )
        return _TableStats(*self.query(sql).collect()[0])


def _get_indexed_columns(connection: JavaObject, table: str, unique: bool) -> set[str]:
    """Return the lowercase name of the leading column of each index on the table.

    If ``unique`` is true, only single-column unique indexes are considered.
    """
    indexes: dict[str, list[str]] = {}
    # Databases may store an unquoted identifier as written, in uppercase or in lowercase.
    for identifier in {table, table.upper(), table.lower()}:
        schema, _, name = identifier.rpartition(".")
        result_set = connection.getMetaData().getIndexInfo(
            None, schema or None, name, unique, True
        )
        with closing(result_set):
            while result_set.next():
                index_columns = indexes.setdefault(
                    f"{identifier}.{result_set.getString('INDEX_NAME')}", []
                )
                index_columns.append(
                    (result_set.getString("COLUMN_NAME") or "").lower()
                )
    return {
        columns[0] for columns in indexes.values() if len(columns) == 1 or not unique
    }


def resolve_database(
    spark: SparkSession, database: Database | None, folder: str
) -> Database:
    """The ``given`` database, else the one at ``spark.lanewise.jdbc.url``.

    With neither, a local session gets an embedded one in ``folder``.
    """
    if database:
        return database
    url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
    return Database.at(spark, url) if url else Database.embedded(spark, folder)
