"""Append a partition's rows to a table in a SQLite file, which allows only one writer at a time.

Binding Python values to SQLite is the bottleneck. Tasks therefore do it in parallel, each in its own
in-memory database, and lock the file only to copy the buffered rows into it.
"""

import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from stockflow.databases.sqlite_source import BUSY_TIMEOUT_SECONDS

# Buffer size at which a task always flushes and commits.
_BUFFER_BYTES = 2**25

# Maximum number of bind parameters per statement that every SQLite build supports.
_MAX_PARAMETERS = 999


def append_batches(
    path: str, table: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append Arrow batches to ``table``, the quoted name of a table with exactly the same columns. Yield no rows.

    The first batch is committed immediately, so a task that cannot write fails fast. Commits then double in size.
    """
    with closing(
        sqlite3.connect(path, timeout=BUSY_TIMEOUT_SECONDS, isolation_level=None)
    ) as connection:
        connection.execute("ATTACH ':memory:' AS own")
        connection.execute(
            f"CREATE TABLE own.buffer AS SELECT * FROM main.{table} LIMIT 0"
        )
        buffered_bytes = written_bytes = 0
        for batch in batches:
            _insert_into_buffer(connection, batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= min(written_bytes, _BUFFER_BYTES):
                _flush_buffer(connection, table)
                buffered_bytes, written_bytes = 0, written_bytes + buffered_bytes
        if buffered_bytes:
            _flush_buffer(connection, table)
    yield from ()


def _insert_into_buffer(connection: sqlite3.Connection, batch: pa.RecordBatch) -> None:
    """Buffer a batch with multi-row inserts, since executing a statement costs more than binding a row's values."""
    values = (
        np.column_stack([_to_object_array(column) for column in batch.columns])
        .ravel()
        .tolist()
    )
    num_cols = batch.num_columns
    placeholders = f"({', '.join('?' * num_cols)})"
    chunk_size = max(_MAX_PARAMETERS // num_cols, 1) * num_cols
    connection.execute("BEGIN")
    for start in range(0, len(values), chunk_size):
        chunk = values[start : start + chunk_size]
        connection.execute(
            f"INSERT INTO own.buffer VALUES {', '.join([placeholders] * (len(chunk) // num_cols))}",
            chunk,
        )
    connection.execute("COMMIT")


def _flush_buffer(connection: sqlite3.Connection, table: str) -> None:
    connection.execute("BEGIN IMMEDIATE")
    connection.execute(f"INSERT INTO main.{table} SELECT * FROM own.buffer")
    connection.execute("COMMIT")
    connection.execute("DELETE FROM own.buffer")


def _to_object_array(column: pa.Array) -> np.ndarray:
    """Convert a column to Python objects. Nulls are handled separately so NumPy does not upcast integers to floats."""
    values = np.full(len(column), None)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
