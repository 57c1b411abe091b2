"""A Spark data source for SQLite files, with filter pushdown.

Options are the file's ``uri``, the ``relation`` to read, and two JSON lists: ``parts``, the partition
predicates (one per task), and ``native``, the columns whose declared type matches the type they are
read as. Only native columns can be compared without a cast, and can therefore use an index.
"""

import json
import sqlite3
import sys
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

# The types this source reads directly. SQLite lets any column hold any value, so integers and dates
# are fetched as text and cast strictly.
ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
}

# How long a connection waits for another writer to release its lock.
BUSY_TIMEOUT_SECONDS = 3600

_COMPARISONS = {
    ds.EqualTo: "=",
    ds.EqualNullSafe: "IS",
    ds.GreaterThan: ">",
    ds.GreaterThanOrEqual: ">=",
    ds.LessThan: "<",
    ds.LessThanOrEqual: "<=",
}
_ISO_DATE = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

# SQLite limits the number of bound parameters per statement, so longer IN lists are not pushed down.
_MAX_IN_LIST_SIZE = 900
_BATCH_ROWS = 10_000


class SqliteSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "stockflow_sqlite"

    def reader(self, schema: StructType) -> "SqliteReader":
        return SqliteReader(
            dict(self.options),
            {field.name: field.dataType.simpleString() for field in schema},
        )


class SqliteReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str], column_types: dict[str, str]):
        self._options, self._types = options, column_types
        self._conditions: list[str] = []
        self._parameters: list = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push supported filters down to SQLite and yield those that Spark must still evaluate."""
        for spark_filter in filters:
            negated = isinstance(spark_filter, ds.Not)
            predicate = spark_filter.child if negated else spark_filter
            if not (translated := self._translate(predicate)):
                yield spark_filter
                continue
            condition, values = translated
            condition = f"NOT ({condition})" if negated else condition
            if values and self._types[predicate.attribute[0]] == "date":
                # Only ISO-formatted dates compare correctly as text. Pass the rest through for Spark to filter.
                condition += f" OR {_quote_identifier(predicate.attribute[0])} NOT GLOB '{_ISO_DATE}'"
                values = [value and value.isoformat() for value in values]
                yield spark_filter
            self._conditions.append(condition)
            self._parameters += values

    def partitions(self) -> list[ds.InputPartition]:
        return [
            ds.InputPartition(predicate)
            for predicate in json.loads(self._options["parts"])
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        select_exprs = (
            (
                _quote_identifier(name)
                if kind in ("double", "binary")
                else f"CAST({_quote_identifier(name)} AS TEXT)"
            )
            for name, kind in self._types.items()
        )
        where = " AND ".join(
            f"({condition})" for condition in [partition.value, *self._conditions]
        )
        statement = f"SELECT {', '.join(select_exprs)} FROM {self._options['relation']} WHERE {where}"
        with closing(
            sqlite3.connect(
                self._options["uri"], timeout=BUSY_TIMEOUT_SECONDS, uri=True
            )
        ) as connection:
            cursor = connection.execute(statement, self._parameters)
            num_columns = len(self._types)
            # A flat list of values causes less garbage collection overhead than one tuple per row.
            while flat_values := list(chain.from_iterable(islice(cursor, _BATCH_ROWS))):
                columns = (flat_values[i::num_columns] for i in range(num_columns))
                yield pa.record_batch(
                    list(map(_to_arrow, columns, self._types.values())),
                    list(self._types),
                )

    def _translate(self, predicate: ds.Filter) -> tuple[str, list] | None:
        """Translate a filter to an SQLite condition and parameters, or None if there is no exact equivalent."""
        if isinstance(predicate, ds.Not):
            return None
        name = predicate.attribute[0]
        if isinstance(predicate, ds.IsNull | ds.IsNotNull):
            return (
                f"{_quote_identifier(name)} IS {'NULL' if isinstance(predicate, ds.IsNull) else 'NOT NULL'}",
                [],
            )
        if not (
            sqlite_type := {"bigint": "INTEGER", "string": "TEXT", "date": "TEXT"}.get(
                self._types[name]
            )
        ):
            return None
        is_native = name in json.loads(self._options["native"])
        column = (
            _quote_identifier(name)
            if is_native
            else f"CAST({_quote_identifier(name)} AS {sqlite_type})"
        )
        # The column may have a case-insensitive collation, whereas Spark compares case-sensitively.
        column += " COLLATE BINARY"
        if operator := _COMPARISONS.get(type(predicate)):
            return f"{column} {operator} ?", [predicate.value]
        if (
            isinstance(predicate, ds.In)
            and len(self._parameters) + len(predicate.value) <= _MAX_IN_LIST_SIZE
        ):
            return f"{column} IN ({', '.join('?' * len(predicate.value))})", list(
                predicate.value
            )
        if isinstance(predicate, ds.StringStartsWith | ds.StringContains):
            return (
                f"instr({column}, ?) {'= 1' if isinstance(predicate, ds.StringStartsWith) else '> 0'}",
                [predicate.value],
            )
        return None


def _to_arrow(values: list, kind: str) -> pa.Array:
    if kind in ("double", "binary"):
        return pa.array(values, ARROW_TYPES[kind])
    strings = pa.array(values, pa.string())
    if kind == "date":
        strings = pc.replace_substring_regex(
            pc.replace_substring_regex(strings, r"[ T].*", ""), r"-(\d)\b", r"-0\1"
        )
    return strings.cast(ARROW_TYPES[kind])


def _quote_identifier(name: str) -> str:
    """Quote with backticks, since SQLite treats a double-quoted unknown column as a string literal."""
    return "`" + name.replace("`", "``") + "`"


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
