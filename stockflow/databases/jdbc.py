"""Connector for any database whose JDBC driver is on Spark's classpath."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from stockflow.databases.base import ROWS_PER_TASK, Database, StatementExecutor
from stockflow.errors import DatabaseError, MissingInputError, ValidationError
from stockflow.schema import TIMESTAMP_TYPE, Columns, quoted

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Dialect:
    """Vendor-specific deviations from standard SQL."""

    types: Mapping[str, str] = field(default_factory=dict)
    skip_parent_checks: str | None = None
    backslash_escapes: bool = False
    orders_in_windows: bool = True
    fills_new_tables: bool = True


_MYSQL = _Dialect(
    {"string": "LONGTEXT", "binary": "LONGBLOB", TIMESTAMP_TYPE: "DATETIME(6)"},
    skip_parent_checks="SET FOREIGN_KEY_CHECKS = 0",
    backslash_escapes=True,
)
_DIALECTS = {
    "derby": _Dialect(
        {"string": "CLOB"}, orders_in_windows=False, fills_new_tables=False
    ),
    "postgresql": _Dialect(
        {"binary": "BYTEA"},
        skip_parent_checks="SET LOCAL session_replication_role = replica",
    ),
    "mysql": _MYSQL,
    "mariadb": _MYSQL,
}

# JDBC types that support range partitioning, mapped to their SQL literal formats.
_LITERAL_FORMATS = {
    **dict.fromkeys(
        ("BIGINT", "INTEGER", "SMALLINT", "DECIMAL", "NUMERIC"), "%(bare)s"
    ),
    "TIMESTAMP": "{ts %(text)s}",
    **dict.fromkeys(("VARCHAR", "NVARCHAR", "CHAR", "NCHAR"), "%(text)s"),
    "DATE": "{d %(text)s}",
}


class JdbcDatabase(Database):
    """A database accessed over JDBC. ``options`` are Spark JDBC options, such as ``user`` and ``password``.

    Table reads are range-partitioned on the primary key, falling back to the numeric, timestamp,
    date or text column with the highest cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        rows_per_task: int = ROWS_PER_TASK,
        max_connections: int = 32,
    ):
        super().__init__(spark, rows_per_task, max_connections)
        self._options = {
            "url": url,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }
        self._product = _DIALECTS.get(url.split(":")[1], _Dialect())

    def identifier(self, name: str) -> str:
        return self._quote + name.replace(self._quote, self._quote * 2) + self._quote

    def folded(self, name: str) -> str:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                return name.upper()
            return name.lower() if metadata.storesLowerCaseIdentifiers() else name

    def column_type(self, spark_type: str) -> str:
        return self._product.types.get(spark_type) or super().column_type(spark_type)

    def ask(self, statement: str) -> list[tuple]:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(statement)
            return _texts(
                result_set, *range(1, result_set.getMetaData().getColumnCount() + 1)
            )

    @contextmanager
    def transaction(
        self, check_foreign_keys: bool = True
    ) -> Iterator[StatementExecutor]:
        """Open a transaction.

        Derby cannot disable foreign key checks, and MySQL commits implicitly when a table is created or dropped.
        """
        with self._connect() as connection:
            connection.setAutoCommit(False)
            execute_sql = connection.createStatement().executeLargeUpdate
            try:
                if not check_foreign_keys and self._product.skip_parent_checks:
                    execute_sql(self._product.skip_parent_checks)
                yield execute_sql
                connection.commit()
            finally:
                connection.rollback()

    def _all_tables(self) -> list[str]:
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            tables = _texts(result_set, "TABLE_NAME", "TABLE_TYPE")
        return [
            name for name, table_type in tables if table_type in ("TABLE", "BASE TABLE")
        ]

    def _column_names(self, relation: str) -> list[str]:
        return list(self._jdbc_types(relation))

    def _scan(self, table: str, columns: Sequence[str] | None) -> DataFrame:
        df = self._load(self.identifier(table), self._split_column(table))
        return df.select(*map(quoted, columns or df.columns))

    def _query(
        self, relation: str, split_by: str | None, columns: Columns | None
    ) -> DataFrame:
        if (
            split_by
            and (jdbc_type := self._jdbc_types(relation)[split_by])
            not in _LITERAL_FORMATS
        ):
            raise ValidationError(
                f"{split_by} is a {jdbc_type}, which cannot be cut into ranges"
            )
        return self._load(relation, split_by)

    @contextmanager
    def _evaluated(
        self, relation: str, index_column: str | None
    ) -> Iterator[tuple[Database, str]]:
        table, index = (
            self.identifier(self._own_name(purpose)) for purpose in ("result", "index")
        )
        create_sql = f"CREATE TABLE {table} AS SELECT * FROM {relation}"
        self.execute(
            create_sql
            if self._product.fills_new_tables
            else f"{create_sql} WITH NO DATA"
        )
        try:
            if not self._product.fills_new_tables:
                self.execute(f"INSERT INTO {table} SELECT * FROM {relation}")
            if index_column:
                try:
                    self.execute(
                        f"CREATE INDEX {index} ON {table} ({self.identifier(index_column)})"
                    )
                except DatabaseError as error:
                    log.warning(
                        "%s cannot be indexed, so each task scans the whole result: %s",
                        index_column,
                        error,
                    )
            yield self, table
        finally:
            self.execute(f"DROP TABLE {table}")

    def _write(self, df: DataFrame, table: str) -> None:
        options = {
            "dbtable": self.identifier(table),
            "numPartitions": self.max_connections,
            "batchsize": 10_000,
        }
        df.write.format("jdbc").options(**options | self._options).save(mode="append")

    def _values_at(self, relation: str, column: str, ranks: Sequence[int]) -> list[str]:
        values_sql = f"SELECT {column} AS v FROM {relation} WHERE {column} IS NOT NULL"
        if self._product.orders_in_windows:
            ranked_sql = f"SELECT v, ROW_NUMBER() OVER (ORDER BY v) AS n FROM ({values_sql}) filled"
        else:
            ranked_sql = f"SELECT v, ROW_NUMBER() OVER () AS n FROM ({values_sql} ORDER BY v) filled"
        rows = self.ask(
            f"SELECT v, n FROM ({ranked_sql}) ranked WHERE n IN ({', '.join(map(str, ranks))}) ORDER BY n"
        )
        (jdbc_type,) = self._jdbc_types(f"({values_sql}) filled").values()
        return [
            _LITERAL_FORMATS[jdbc_type]
            % {"bare": value, "text": self._text_literal(value)}
            for value, _ in rows
        ]

    def _text_literal(self, text: str) -> str:
        return super()._text_literal(
            text.replace("\\", "\\\\") if self._product.backslash_escapes else text
        )

    def _load(self, relation: str, split_by: str | None) -> DataFrame:
        predicates = self._ranges(relation, split_by) if split_by else None
        return self.spark.read.jdbc(
            self._options["url"],
            relation,
            predicates=predicates,
            properties=self._options,
        )

    def _split_column(self, table: str) -> str | None:
        splittable = [
            col
            for col, dtype in self._jdbc_types(self.identifier(table)).items()
            if dtype in _LITERAL_FORMATS
        ]
        with self._connect() as connection:
            result_set = connection.getMetaData().getPrimaryKeys(
                connection.getCatalog(), connection.getSchema(), table
            )
            key_columns = [
                name
                for (name,) in _texts(result_set, "COLUMN_NAME")
                if name in splittable
            ]
        if len(candidates := key_columns or splittable) < 2:
            return next(iter(candidates), None)

        def count_distinct(name: str) -> int:
            return int(
                self.ask(
                    f"SELECT COUNT(DISTINCT {self.identifier(name)}) FROM {self.identifier(table)}"
                )[0][0]
            )

        return max(candidates, key=count_distinct)

    def _jdbc_types(self, relation: str) -> dict[str, str]:
        with self._connect() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {relation} WHERE 1 = 0")
                .getMetaData()
            )
            to_jdbc_type = self.spark._jvm.java.sql.JDBCType.valueOf
            ordinals = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnLabel(i): to_jdbc_type(
                    metadata.getColumnType(i)
                ).getName()
                for i in ordinals
            }

    @cached_property
    def _quote(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @contextmanager
    def _connect(self):
        """Open a connection on the Spark driver in the same way as Spark's JDBC data source."""
        sql = self.spark._jvm.org.apache.spark.sql
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": "unused"}
        )
        try:
            options = sql.execution.datasources.jdbc.JDBCOptions(scala_options)
            connection = (
                sql.jdbc.JdbcDialects.get(self._options["url"])
                .createConnectionFactory(options)
                .apply(-1)
            )
        except Py4JJavaError as error:
            raise MissingInputError(
                f"cannot open the database: {error.java_exception}"
            ) from error
        try:
            with closing(connection):
                yield connection
        except Py4JJavaError as error:
            raise DatabaseError(error.java_exception.getMessage()) from error


def _texts(result_set, *columns: str | int) -> list[tuple]:
    """Read the given columns of a small JDBC result set as strings."""
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(column) for column in columns))
    return rows
