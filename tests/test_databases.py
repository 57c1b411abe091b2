"""Round-trip tests for SQLite and for JDBC, using the embedded Derby database bundled with Spark."""

import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from stockflow.databases.sqlite import SqliteDatabase
from stockflow.databases.sqlite_source import SqliteReader
from stockflow.errors import MissingInputError
from stockflow.schema import REGIONS, RESELLERS, TIMESTAMP_TYPE
from stockflow.sources.databases import open_source, open_target
from tests.support import run_concurrently, settings, to_sorted_tuples


def create_sqlite_file(tmp_path, script: str) -> str:
    path = tmp_path / "a source?.db"
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_sqlite_tables_are_discovered_and_read_in_partitions(spark, tmp_path):
    ids = [-(2**63), -1, 0, 1, 2, 2**63 - 1]
    values = ", ".join(
        f"({n}, ' é ', 99999999.99, '2025-01-02', 0.1, x'00ff')" for n in ids
    )
    path = create_sqlite_file(
        tmp_path,
        f"""CREATE TABLE Things (id INTEGER PRIMARY KEY AUTOINCREMENT, name TEXT, cost DECIMAL(10, 2),
                                 day DATE, weight REAL, image BLOB);
            INSERT INTO Things VALUES {values};
            CREATE TABLE codes (code TEXT PRIMARY KEY) WITHOUT ROWID;
            INSERT INTO codes VALUES ('c'), ('a'), ('b');
            CREATE TABLE unused (id INT);""",
    )
    database = SqliteDatabase(spark, path, rows_per_task=2)
    tables = database.read_tables()
    assert sorted(tables) == ["codes", "things", "unused"]
    expected_values = (
        " é ",
        Decimal("99999999.99"),
        date(2025, 1, 2),
        0.1,
        b"\x00\xff",
    )
    assert to_sorted_tuples(tables["things"]) == [(n, *expected_values) for n in ids]
    assert tables["things"].rdd.getNumPartitions() == 3
    assert to_sorted_tuples(tables["codes"]) == [("a",), ("b",), ("c",)]
    assert tables["unused"].isEmpty()
    assert list(database.read_tables(["CODES"])) == ["codes"]
    with pytest.raises(MissingInputError):
        database.read_tables(["absent"])


def test_sqlite_type_mismatch_raises(spark, tmp_path):
    path = create_sqlite_file(
        tmp_path, "CREATE TABLE t (n INT); INSERT INTO t VALUES (5.7)"
    )
    with pytest.raises(PythonException, match="5.7"):
        open_source(spark, path).read("t")


def test_missing_database_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(MissingInputError):
        open_source(spark, str(tmp_path / "gone.sqlite"))
    with pytest.raises(MissingInputError):
        open_source(spark, f"jdbc:derby:{tmp_path}/gone").read_tables()
    assert not list(tmp_path.iterdir())


def get_partition_sizes(df):
    return [
        size
        for _, size in to_sorted_tuples(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]


# Covers nulls, duplicates, and strings that need escaping or differ only by case or padding.
MIXED_COLUMNS = {
    "n": "bigint",
    "code": "string",
    "day": "date",
    "moment": TIMESTAMP_TYPE,
}
MIXED_ROWS = [
    (
        n // 2 - 9,
        ["l'a", "L'A", "é\\", "z ", "z", ""][n % 6] + str(n // 6),
        day,
        f"{day} 10:00:{n:02}.5",
    )
    for n in range(48)
    for day in [f"2025-01-{n // 2 + 1:02}"]
] + [(None,) * 4] * 2


def test_computed_column_types_are_inferred_from_values(spark, tmp_path):
    database = open_source(
        spark,
        create_sqlite_file(
            tmp_path, "CREATE TABLE t (n INT); INSERT INTO t VALUES (1), (2)"
        ),
    )
    result_df = database.query(
        "SELECT n * 2 AS a, iif(n = 1, 1, 0.5) AS b, iif(n = 1, 1, 'x') AS c, NULL AS d FROM t"
    )
    assert to_sorted_tuples(result_df) == [(2, 1.0, "1", None), (4, 0.5, "x", None)]


FILTER_TABLE_SQL = """
    CREATE TABLE t (id INTEGER PRIMARY KEY, name TEXT COLLATE NOCASE, day DATE, loose);
    INSERT INTO t VALUES (1, 'a', '2025-01-02', 5), (2, 'A', '2025-1-3', '5'), (3, 'B%', '2025-01-02 10:00', 10),
                         (4, NULL, NULL, NULL), (5, 'é', '2025-02-01', 'x')"""


def test_sqlite_filter_pushdown_matches_spark_semantics(spark, tmp_path, capsys):
    database = open_source(spark, create_sqlite_file(tmp_path, FILTER_TABLE_SQL))
    database._scan("t", None).filter("id >= 2 AND name = 'A'").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(id,2)" in plan
        and "EqualTo(name,A)" in plan
        and "Condition" not in plan
    )

    unfiltered_df = database.read("t")
    conditions = [
        "name = 'a'",
        "name < 'a'",
        "name IS NULL",
        "NOT name <=> 'a'",
        "id NOT IN (1, 3)",
        "loose < '6'",
    ]
    conditions += [
        "name LIKE 'a%'",
        "contains(name, '%')",
        "day = '2025-01-02'",
        "day < '2025-01-10'",
        "id % 2 = 0",
    ]
    futures = run_concurrently(
        {
            condition: partial(database.fetch, "T", where=condition)
            for condition in conditions
        }
    )
    for condition, future in futures.items():
        assert (
            to_sorted_tuples(future.result())
            == to_sorted_tuples(unfiltered_df.filter(condition))
            != []
        ), condition


def test_pushed_filters_are_applied_in_sqlite(tmp_path):
    uri = Path(create_sqlite_file(tmp_path, FILTER_TABLE_SQL)).as_uri()
    reader = SqliteReader(
        {"uri": uri, "relation": "t", "native": '["id"]'},
        {"id": "bigint", "day": "date"},
    )
    id_filter = datasource.GreaterThan(("id",), 1)
    day_filter = datasource.LessThan(("day",), date(2025, 1, 10))
    assert list(reader.pushFilters([id_filter, day_filter])) == [day_filter]
    assert [
        batch["id"].to_pylist()
        for batch in reader.read(datasource.InputPartition("true"))
    ] == [[2, 3]]


def test_sqlite_insert_groups_many_batches_per_commit(spark, tmp_path):
    path = create_sqlite_file(
        tmp_path, "CREATE TABLE t (n BIGINT, code TEXT, share REAL, image BLOB)"
    )
    database = open_target(spark, path)
    exprs = (
        f"if(id % 3 = 0, NULL, {2**63 - 1} - id)",
        "nullif(repeat('é', id % 3), 'é')",
        "id / 4",
        "unhex(hex(id))",
    )
    df = (
        spark.range(2000, numPartitions=1)
        .selectExpr(*exprs)
        .toDF("n", "code", "share", "image")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        assert database.insert(df, "t") == 2000
    # Bytes 24-27 of the SQLite header hold the file change counter, which counts commits.
    assert int.from_bytes(Path(path).read_bytes()[24:28]) < 20
    assert to_sorted_tuples(database.read("t")) == to_sorted_tuples(df)


def test_straggler_commit_after_staging_does_not_duplicate_rows(
    spark, database, monkeypatch
):
    original_write, attempts = database._write, []

    def record_and_write(df, table):
        attempts.append(partial(original_write, df, table))
        original_write(df, table)

    monkeypatch.setattr(database, "_write", record_and_write)
    database.execute(database.definition("t", {"id": "BIGINT"}))
    with database.staged(spark.range(3, numPartitions=1)) as staged:
        attempts[0]()
        assert database.execute(staged.insert_into("t", ["id"])) == 3


def test_sqlite_table_is_partitioned_evenly_without_row_numbering(
    spark, tmp_path, monkeypatch
):
    values = ", ".join(f"({n**3}, {n})" for n in range(-3, 8))
    path = create_sqlite_file(
        tmp_path, f"CREATE TABLE t (n INT); INSERT INTO t (rowid, n) VALUES {values}"
    )
    database = SqliteDatabase(spark, path, rows_per_task=3, max_connections=8)
    monkeypatch.setattr(database, "_values_at", None)
    df = database.read("t")
    assert get_partition_sizes(df) == [3, 3, 3, 2] and to_sorted_tuples(df) == [
        (n,) for n in range(-3, 8)
    ]
