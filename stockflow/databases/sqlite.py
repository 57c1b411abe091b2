"""Connector for a SQLite file accessible to every executor. Reads run in parallel, and writes are serialized."""

import json
import re
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockflow import storage
from stockflow.databases.base import (
    ROW_NO,
    ROWS_PER_TASK,
    Database,
    StatementExecutor,
    build_range_predicates,
    resolve_identifier,
)
from stockflow.databases.sqlite_sink import append_batches
from stockflow.databases.sqlite_source import (
    ARROW_TYPES,
    BUSY_TIMEOUT_SECONDS,
    SqliteSource,
)
from stockflow.errors import DatabaseError, MissingInputError
from stockflow.schema import TIMESTAMP_TYPE, Columns, to_ddl, quoted
from stockflow.session import register_data_source

# Maps substrings of a declared type to Spark types; the first match wins. Other columns are read as strings.
_DECLARED_TYPES = {
    "INT": "bigint",
    "CHAR": "string",
    "CLOB": "string",
    "TEXT": "string",
    "REAL": "double",
    "FLOA": "double",
    "DOUB": "double",
    "NUMERIC": "double",
    "DECIMAL": "double",
    "DATETIME": TIMESTAMP_TYPE,
    "TIMESTAMP": TIMESTAMP_TYPE,
    "DATE": "date",
    "BOOL": "boolean",
    "BLOB": "binary",
}

# A computed column's type is inferred from the first of these storage classes that occurs in its values.
_VALUE_TYPES = {
    "text": "string",
    "blob": "binary",
    "real": "double",
    "integer": "bigint",
}

# Page cache size per transaction. With SQLite's default of 2 MB, most foreign key lookups miss the cache.
_CACHE_KIB = 2**17


class SqliteDatabase(Database):
    """A SQLite database file. By default, a table read uses at most one task per cluster core."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rows_per_task: int = ROWS_PER_TASK,
        max_connections: int | None = None,
        create: bool = False,
    ):
        super().__init__(
            spark,
            rows_per_task,
            max_connections or spark.sparkContext.defaultParallelism,
        )
        if create and not Path(path).exists():
            Path(path).touch()
        if not Path(path).is_file():
            raise MissingInputError(f"{path} does not exist")
        self._path = Path(path).resolve()
        self._read_only = f"{self._path.as_uri()}?mode=ro"

    def ask(self, statement: str, *parameters) -> list[tuple]:
        with self._connect(self._read_only) as connection:
            return connection.execute(statement, parameters).fetchall()

    @contextmanager
    def transaction(
        self, check_foreign_keys: bool = True
    ) -> Iterator[StatementExecutor]:
        with self._connect(self._path.as_uri()) as connection:
            connection.execute(f"PRAGMA foreign_keys = {check_foreign_keys}")
            connection.execute(f"PRAGMA cache_size = -{_CACHE_KIB}")
            connection.execute("BEGIN IMMEDIATE")
            yield lambda statement: connection.execute(statement).rowcount
            connection.execute("COMMIT")

    def _all_tables(self) -> list[str]:
        rows = self.ask(
            "SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name"
        )
        return [name for (name,) in rows if not name.startswith("sqlite_")]

    def _column_names(self, relation: str) -> list[str]:
        return list(self._declared_types(relation))

    def _scan(self, table: str, columns: Sequence[str] | None) -> DataFrame:
        declared = self._declared_types(self.identifier(table))
        types = {column: declared[column] or "string" for column in columns or declared}
        return self._load(
            self.identifier(table),
            types,
            self._parts(table),
            [c for c in types if declared[c]],
        )

    def _query(
        self, relation: str, split_by: str | None, columns: Columns | None
    ) -> DataFrame:
        types = self._declared_types(relation)
        predicates = self._ranges(relation, split_by) if split_by else ["true"]
        if columns:
            types = {
                resolve_identifier(name, types, "the result has no column"): dtype
                for name, dtype in columns.items()
            }
        elif untyped := [name for name, dtype in types.items() if not dtype]:
            typeof_sql = ", ".join(
                f"ifnull(group_concat(DISTINCT typeof({self.identifier(c)})), '')"
                for c in untyped
            )
            for name, value_types in zip(
                untyped, self.ask(f"SELECT {typeof_sql} FROM {relation}")[0]
            ):
                types[name] = next(
                    (
                        dtype
                        for key, dtype in _VALUE_TYPES.items()
                        if key in value_types
                    ),
                    "string",
                )
        return self._load(relation, types, predicates)

    @contextmanager
    def _evaluated(
        self, relation: str, index_column: str | None
    ) -> Iterator[tuple[Database, str]]:
        """Materialize the result in a separate file on shared storage, so the source file can be read-only."""
        path = storage.create_mounted_folder(self.spark, "result") / "result.sqlite"
        result_db = SqliteDatabase(
            self.spark,
            str(path),
            self._rows_per_task,
            self.max_connections,
            create=True,
        )
        table = self._own_name("result")
        result_db.execute(result_db.definition(table, self._declarations(relation)))
        with self._connect(self._read_only) as connection:
            connection.execute("ATTACH ? AS holder", [path.as_uri()])
            connection.execute(f"INSERT INTO holder.{table} SELECT * FROM {relation}")
        if index_column:
            result_db.execute(
                f"CREATE INDEX ranges ON {table} ({self.identifier(index_column)})"
            )
        yield result_db, table

    def _with_attempts(self, numbered_df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Add no attempt id or key. Rowids distinguish attempts, so the single writer has no index to maintain."""
        return numbered_df, ()

    def _one_attempt(self, numbered_df: DataFrame, table: str) -> str:
        """Build a predicate that deduplicates staged rows by rowid.

        Rowids increase from 1, so if the maximum equals the row count, there are no duplicates up to it.
        """
        staging = self.identifier(table)
        row_count = numbered_df.count()
        row_id = min(
            {"_rowid_", "oid", "rowid"}.difference(map(str.lower, numbered_df.columns))
        )
        if self.ask(f"SELECT ifnull(max({row_id}), 0) FROM {staging}") == [
            (row_count,)
        ]:
            return f"s.{row_id} <= {row_count}"
        return f"s.{row_id} IN (SELECT min({row_id}) FROM {staging} GROUP BY {self.identifier(ROW_NO)})"

    def _drop_staging(self, table: str) -> None:
        with self._connect(self._path.as_uri()) as connection:
            # Some SQLite builds would otherwise journal and then overwrite every page of the table.
            connection.execute("PRAGMA secure_delete = FAST")
            connection.execute(f"DROP TABLE {self.identifier(table)}")

    def _write(self, df: DataFrame, table: str) -> None:
        write_partition = partial(
            append_batches, str(self._path), self.identifier(table)
        )
        casted_df = df.selectExpr(
            *(
                (
                    f"string({quoted(name)}) AS {quoted(name)}"
                    if re.match("decimal|date|time", dtype)
                    else quoted(name)
                )
                for name, dtype in df.dtypes
            )
        )
        casted_df.mapInArrow(write_partition, casted_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def _values_at(self, relation: str, column: str, ranks: Sequence[int]) -> list[str]:
        ranked_sql = f"SELECT {column} AS value, row_number() OVER (ORDER BY {column}) AS n FROM {relation}"
        rank_filter = f"n IN ({', '.join(map(str, ranks))})"
        rows = self.ask(
            f"SELECT quote(value) FROM ({ranked_sql} WHERE {column} IS NOT NULL) WHERE {rank_filter} ORDER BY n"
        )
        return [literal for (literal,) in rows]

    def _load(
        self,
        relation: str,
        types: Columns,
        predicates: Sequence[str],
        native: Sequence[str] = (),
    ) -> DataFrame:
        """Read a relation. Types that the data source does not support are read as strings and cast strictly."""
        read_types = {
            name: dtype if dtype in ARROW_TYPES else "string"
            for name, dtype in types.items()
        }
        reader = self.spark.read.format(
            register_data_source(self.spark, SqliteSource)
        ).schema(to_ddl(read_types))
        df = reader.load(
            uri=self._read_only,
            relation=relation,
            parts=json.dumps(predicates),
            native=json.dumps(native),
        )
        return df.selectExpr(
            *(
                f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
                for name, dtype in types.items()
            )
        )

    def _parts(self, name: str) -> list[str]:
        """Build range predicates on rowid, or on the primary key of a ``WITHOUT ROWID`` table. Neither needs a sort."""
        table = self.identifier(name)
        if self.ask("SELECT wr FROM pragma_table_list(?)", name) == [(1,)]:
            return self._ranges(
                table,
                self.ask("SELECT name FROM pragma_table_info(?) WHERE pk = 1", name)[0][
                    0
                ],
            )
        # Seeking from one bound to the next with OFFSET is many times faster than numbering the rows.
        step = self._part_size(self.row_count(name))
        bounds, from_clause, offset = [], table, step
        while rows := self.ask(
            f"SELECT quote(_rowid_) FROM {from_clause} ORDER BY _rowid_ LIMIT 1 OFFSET {offset}"
        ):
            bounds.append(rows[0][0])
            from_clause = f"{table} WHERE _rowid_ > {bounds[-1]}"
            offset = step - 1
        return build_range_predicates("_rowid_", bounds)

    def _declared_types(self, relation: str) -> dict[str, str | None]:
        """Return each column's Spark type, or ``None`` if its declared type is missing or unrecognised."""
        return {
            name: _to_spark_type(sql_type)
            for name, sql_type in self._declarations(relation).items()
        }

    def _declarations(self, relation: str) -> dict[str, str]:
        """Return each column's declared SQL type, or an empty string. Uses a view so that subqueries work too."""
        with self._connect(self._read_only) as connection:
            connection.execute(
                f"CREATE TEMP VIEW described AS SELECT * FROM {relation}"
            )
            return dict(
                connection.execute(
                    "SELECT name, type FROM pragma_table_info('described') ORDER BY cid"
                )
            )

    @contextmanager
    def _connect(self, uri: str) -> Iterator[sqlite3.Connection]:
        """Open a connection. Uncommitted changes are rolled back when it closes."""
        try:
            with closing(
                sqlite3.connect(
                    uri, timeout=BUSY_TIMEOUT_SECONDS, isolation_level=None, uri=True
                )
            ) as connection:
                yield connection
        except sqlite3.Error as error:
            raise DatabaseError(f"{self._path.name}: {error}") from error


def _to_spark_type(declared: str) -> str | None:
    declared = declared.upper().replace(" ", "")
    if decimal_match := re.fullmatch(
        r"(?:DECIMAL|NUMERIC)(\(\d+(?:,\d+)?\))", declared
    ):
        return f"decimal{decimal_match[1]}"
    return next(
        (dtype for keyword, dtype in _DECLARED_TYPES.items() if keyword in declared),
        None,
    )
