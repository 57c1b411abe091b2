"""Shared database logic: range-partitioned reads, and writes through a staging table.

Tasks commit independently, and Spark retries a task if its executor is lost, even after it has
committed. Tasks therefore never write directly to a target table. They write to a staging table,
where duplicate rows can be detected, and the database copies the rows to the target in one transaction.
"""

import logging
import math
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from stockflow import storage
from stockflow.errors import MissingInputError
from stockflow.operators.columns import nan_to_null
from stockflow.schema import TIMESTAMP_TYPE, Columns, quoted
from stockflow.sources.tables import Source

log = logging.getLogger(__name__)

# Smaller partitions do not justify the overhead of a separate task and connection.
ROWS_PER_TASK = 10_000

# Prefix of the library's internal tables, which are not listed as user tables.
_INTERNAL_PREFIX = "stockflow_"
_LOADS_TABLE = f"{_INTERNAL_PREFIX}loads"
ROW_NO = f"{_INTERNAL_PREFIX}row_no"
_ATTEMPT = f"{_INTERNAL_PREFIX}attempt"

# Spark types whose standard SQL name is not just the upper-cased Spark name.
_SQL_TYPES = {
    "string": "TEXT",
    "binary": "BLOB",
    "tinyint": "SMALLINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    TIMESTAMP_TYPE: "TIMESTAMP",
}

# Executes a statement inside a transaction and returns the number of affected rows.
StatementExecutor = Callable[[str], int]


@dataclass(frozen=True)
class StagedRows:
    """Rows in a staging table, which may include duplicates from retried tasks.

    ``once`` is a SQL predicate on the staging table, aliased as ``s``, that selects one attempt per row.
    """

    database: "Database"
    name: str
    columns: Sequence[str]
    once: str

    def insert_into(
        self,
        table: str,
        columns: Sequence[str],
        anti_join_key: str | None = None,
        where: str | None = None,
    ) -> str:
        """Build an ``INSERT`` that adds each staged row once. ``columns`` are the target's column names.

        Rows are skipped if their ``anti_join_key`` value already exists in the target table, or if they
        fail ``where``, an additional predicate in the same form as ``once``.
        """
        quote = self.database.identifier
        conditions = [f"({where})", self.once] if where else [self.once]
        if anti_join_key:
            target_key = columns[self.columns.index(anti_join_key)]
            exists_query = f"SELECT 1 FROM {quote(table)} t WHERE t.{quote(target_key)} = s.{quote(anti_join_key)}"
            conditions.append(f"NOT EXISTS ({exists_query})")
        return (
            f"INSERT INTO {quote(table)} ({', '.join(map(quote, columns))})"
            f" SELECT {', '.join(f's.{quote(column)}' for column in self.columns)} FROM {quote(self.name)} s"
            f" WHERE {' AND '.join(conditions)}"
        )


class Database(Source):
    """Base class for a live database, accessed with at most ``max_connections`` connections per table."""

    def __init__(self, spark: SparkSession, rows_per_task: int, max_connections: int):
        super().__init__(spark)
        self.max_connections = max_connections
        self._rows_per_task = rows_per_task

    def table_names(self) -> list[str]:
        return [
            name
            for name in self._all_tables()
            if not name.lower().startswith(_INTERNAL_PREFIX)
        ]

    def __contains__(self, name: str) -> bool:
        return name.lower() in map(str.lower, self._all_tables())

    def spelled(self, name: str) -> str:
        """Resolve a table name case-insensitively to the name stored in the database."""
        return resolve_identifier(name, self._all_tables(), "the database has no table")

    def spelled_columns(self, table: str, columns: Sequence[str]) -> list[str]:
        table_columns = self._column_names(self.identifier(self.spelled(table)))
        return [
            resolve_identifier(column, table_columns, f"{table} has no column")
            for column in columns
        ]

    def row_count(self, table: str) -> int:
        return int(
            self.ask(f"SELECT COUNT(*) FROM {self.identifier(self.spelled(table))}")[0][
                0
            ]
        )

    def identifier(self, name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    def folded(self, name: str) -> str:
        """Convert a name to the case the database uses for unquoted identifiers."""
        return name

    def column_type(self, spark_type: str) -> str:
        """Return a SQL type that can hold every value of a Spark type."""
        return _SQL_TYPES.get(spark_type, spark_type.upper())

    def definition(
        self,
        table: str,
        types: Mapping[str, str],
        key: Sequence[str] = (),
        *constraints: str,
    ) -> str:
        """Build a ``CREATE TABLE`` statement from the columns' SQL ``types`` and an optional primary ``key``."""
        quote = self.identifier
        clauses = [
            f"{quote(col)} {sql_type}{' NOT NULL' if col in key else ''}"
            for col, sql_type in types.items()
        ]
        if key:
            clauses.append(f"PRIMARY KEY ({', '.join(map(quote, key))})")
        return f"CREATE TABLE {quote(table)} ({', '.join([*clauses, *constraints])})"

    def fetch(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Read a table, or a subset of its columns and rows, and checkpoint it so a job sees one snapshot.

        ``where`` is a Spark predicate on the selected columns. It is pushed down to the database where possible.
        """
        df = self._scan(
            self.spelled(name), columns and self.spelled_columns(name, columns)
        )
        return storage.checkpoint(df if where is None else df.filter(where))

    def query(
        self,
        statement: str,
        split_by: str | None = None,
        columns: Columns | None = None,
        materialize: bool = False,
    ) -> DataFrame:
        """Run a ``SELECT`` in the database and return the checkpointed result.

        ``split_by`` names an integer, date or text result column to range-partition the read on; nulls and
        duplicates are preserved. Every task runs the statement, so it must be deterministic.
        With ``materialize``, the database instead evaluates it once into a temporary table that the tasks
        read. Use this for expensive statements, or for tables that may change during the read.
        ``columns`` declares the result schema, which is otherwise inferred from the database.
        """
        relation = f"(\n{statement.strip().removesuffix(';')}\n) fetched"
        # Looking up the columns also makes the database reject an invalid statement.
        column_names = self._column_names(relation)
        split_by = split_by and resolve_identifier(
            split_by, column_names, "the result has no column"
        )
        with (
            self._evaluated(relation, split_by)
            if materialize
            else nullcontext((self, relation))
        ) as (db, result):
            df = db._query(result, split_by, columns)
            if columns:
                casts = (
                    f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
                    for name, dtype in columns.items()
                )
                df = df.selectExpr(*casts)
            return storage.checkpoint(df)

    @abstractmethod
    def ask(self, statement: str) -> list[tuple]:
        """Run a small query, such as a count or a metadata lookup, and return its rows."""

    @abstractmethod
    def transaction(
        self, check_foreign_keys: bool = True
    ) -> AbstractContextManager[StatementExecutor]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""

    def execute(self, statement: str) -> int:
        with self.transaction() as execute_sql:
            return execute_sql(statement)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[StagedRows]:
        """Write ``df`` from the executors to a staging table, which is dropped when the block exits.

        Sort ``df`` by the target table's key first, so that its index grows sequentially. Once the index
        outgrows the cache, unsorted keys cost a page read and a page write for every row.
        """
        table = self._own_name("staging")
        numbered_df = storage.checkpoint(
            nan_to_null(df).withColumn(ROW_NO, monotonically_increasing_id())
        )
        staging_df, key = self._with_attempts(numbered_df)
        types = {column: self.column_type(dtype) for column, dtype in staging_df.dtypes}
        self.execute(self.definition(table, types, key))
        try:
            self._write(staging_df, table)
            yield StagedRows(
                self, table, df.columns, self._one_attempt(numbered_df, table)
            )
        finally:
            self._drop_staging(table)

    def insert(self, df: DataFrame, name: str, load_name: str | None = None) -> int:
        """Append ``df`` to an existing table atomically and exactly once. Return the number of rows inserted.

        ``load_name`` is an idempotency key recorded in the same transaction, so a rerun inserts nothing.
        """
        table = self.spelled(name)
        columns = self.spelled_columns(name, df.columns)
        load_key = load_name and self._text_literal(f"{table}/{load_name}")
        loads_table = self.identifier(_LOADS_TABLE)
        if load_key and _LOADS_TABLE not in self:
            self.execute(
                self.definition(
                    _LOADS_TABLE, {"load_name": "VARCHAR(500)"}, ["load_name"]
                )
            )
        if load_key and self.ask(
            f"SELECT 1 FROM {loads_table} WHERE {self.identifier('load_name')} = {load_key}"
        ):
            log.info("%s: the load %s is there already", table, load_name)
            return 0
        with self.staged(df) as staged, self.transaction() as execute_sql:
            if load_key:
                execute_sql(f"INSERT INTO {loads_table} VALUES ({load_key})")
            return execute_sql(staged.insert_into(table, columns))

    @abstractmethod
    def _all_tables(self) -> list[str]:
        """List all tables except the database's system tables."""

    @abstractmethod
    def _column_names(self, relation: str) -> list[str]:
        """Return the column names of a relation, meaning any expression valid in a ``FROM`` clause."""

    @abstractmethod
    def _scan(self, table: str, columns: Sequence[str] | None) -> DataFrame:
        """Return a lazy, partitioned read of a table."""

    @abstractmethod
    def _query(
        self, relation: str, split_by: str | None, columns: Columns | None
    ) -> DataFrame:
        """Return a lazy read of a subquery."""

    @abstractmethod
    def _evaluated(
        self, relation: str, index_column: str | None
    ) -> AbstractContextManager[tuple["Database", str]]:
        """Materialize a subquery for the duration of a block, yielding the database and table that hold it."""

    @abstractmethod
    def _write(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table directly from the executors."""

    @abstractmethod
    def _values_at(self, relation: str, column: str, ranks: Sequence[int]) -> list[str]:
        """Return a column's values at the given ranks in the database's sort order, as SQL literals."""

    def _with_attempts(self, numbered_df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Return the DataFrame to stage, tagged to distinguish task attempts, and the staging table's primary key."""
        # The row number is stable across task retries, but the attempt id must differ.
        # Spark's built-in uuid() would produce the same value on a retry.
        attempt_id = expr("xxhash64(reflect('java.util.UUID', 'randomUUID'))")
        return numbered_df.withColumn(_ATTEMPT, attempt_id), (ROW_NO, _ATTEMPT)

    def _one_attempt(self, numbered_df: DataFrame, table: str) -> str:
        """Build the :attr:`StagedRows.once` predicate. It must stay correct if a straggler task commits later."""
        staging, row_no, attempt = map(self.identifier, (table, ROW_NO, _ATTEMPT))
        return f"NOT EXISTS (SELECT 1 FROM {staging} o WHERE o.{row_no} = s.{row_no} AND o.{attempt} < s.{attempt})"

    def _drop_staging(self, table: str) -> None:
        self.execute(f"DROP TABLE {self.identifier(table)}")

    def _ranges(self, relation: str, column: str) -> list[str]:
        """Build range predicates that split all rows into equal partitions, regardless of value distribution."""
        column = self.identifier(column)
        non_null_count = int(self.ask(f"SELECT COUNT({column}) FROM {relation}")[0][0])
        step = self._part_size(non_null_count)
        if non_null_count <= step:
            return ["1 = 1"]
        return build_range_predicates(
            column,
            self._values_at(
                relation, column, range(step + 1, non_null_count + 1, step)
            ),
        )

    def _own_name(self, purpose: str) -> str:
        return f"{_INTERNAL_PREFIX}{purpose}_{storage.generate_unique_name()}"

    def _part_size(self, row_count: int) -> int:
        return max(self._rows_per_task, math.ceil(row_count / self.max_connections))

    def _text_literal(self, text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def _extract(self, name: str) -> DataFrame:
        df = self.fetch(name)
        log.info("%s: %d rows read", name, df.count())
        return df


def build_range_predicates(column: str, literals: Iterable[str]) -> list[str]:
    """Build predicates that partition all rows on ``column``, using the ascending ``literals`` as bounds."""
    bounds = list(dict.fromkeys(literals))
    if not bounds:
        return ["1 = 1"]
    inner_predicates = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [
        f"({column} < {bounds[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def resolve_identifier(name: str, candidates: Iterable[str], error_prefix: str) -> str:
    """Return the candidate that matches ``name``, preferring an exact match to a case-insensitive one."""
    matches = [
        candidate for candidate in candidates if candidate.lower() == name.lower()
    ]
    if not matches:
        raise MissingInputError(f"{error_prefix} {name}")
    return name if name in matches else matches[0]
