"""Helpers shared by the tests."""

import csv
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import TABLE_COLUMNS
from stockflow.schema import MONEY_TYPE, TIMESTAMP_TYPE, Columns, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY_TYPE: pa.decimal128(10, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(columns: Columns, rows: Iterable[tuple]) -> pa.Table:
    """Build a typed Arrow table from tuples. Dates, timestamps and decimals may be given as strings."""
    rows = list(rows)
    return pa.table(
        {
            name: pa.array(
                [None if row[i] is None else str(row[i]) for row in rows], pa.string()
            ).cast(_ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(columns.items())
        }
    )


def frame(spark: SparkSession, columns: Columns, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a Parquet dataset and return its directory. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [
        value
        for _, value in to_sorted_tuples(
            df.select(df.columns[0], df[name].alias("value"))
        )
    ]


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual_table.column_names]
    if actual_table.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
        return
    left = to_sorted_tuples(actual_table)
    right = to_sorted_tuples(expected)
    if len(left) != len(right) or not all(map(_rows_match, left, right)):
        extra_rows = Counter(left) - Counter(right)
        missing_rows = Counter(right) - Counter(left)
        raise AssertionError(
            f"surplus rows {list(extra_rows)[:3]}, lacking rows {list(missing_rows)[:3]}"
        )


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(left, right)
    )


def run_concurrently(tasks: Mapping[str, Callable]) -> dict[str, Future]:
    """Run tasks in a thread pool, which is much faster on small data. Each future captures its own exception."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def get_selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's distinct values across the module's tests selected for this run."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    param_sets = [
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    ]
    return list(
        dict.fromkeys(
            params[param_name] for params in param_sets if param_name in params
        )
    )


def read_csv_rows(path: str) -> list[list[str]]:
    """Read the header and records of an exported CSV file or directory with Python's csv module."""
    local_path = Path(urlsplit(path).path)
    header, records = [], []
    for part_file in (
        sorted(local_path.glob("*.csv")) if local_path.is_dir() else [local_path]
    ):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *part_records = csv.reader(file)
        records += part_records
    return [header, *records]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
