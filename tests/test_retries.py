"""Test database loads when Spark retries tasks that failed after committing rows."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from stockflow.databases.jdbc import JdbcDatabase
from stockflow.databases.sqlite import SqliteDatabase
from stockflow.session import build_session

NUM_ROWS = 12_000


def load_with_dying_tasks(database) -> tuple[int, int, int]:
    """Load rows with each write task failing once; return the staged, reported and final row counts."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    def flaky_write(df, table):
        original_write(df.mapInArrow(fail_on_first_attempt, df.schema), table)
        staged_counts.append(database.row_count(table))

    original_write, database._write, staged_counts = database._write, flaky_write, []
    database.execute(database.definition("keyed", {"id": "BIGINT"}, ["id"]))
    inserted_count = database.insert(
        database.spark.range(NUM_ROWS, numPartitions=2), "keyed"
    )
    return *staged_counts, inserted_count, database.row_count("keyed")


def load_both_kinds(folder: str) -> list[tuple[int, int, int]]:
    spark = build_session(
        {
            "spark.master": "local[2, 2]",
            "spark.checkpoint.dir": f"{folder}/checkpoints",
            "spark.sql.warehouse.dir": f"{folder}/catalog",
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -Dderby.stream.error.file={folder}/derby.log",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    # With isolationLevel=NONE, Spark commits each JDBC batch separately.
    derby = JdbcDatabase(
        spark,
        "jdbc:derby:memory:retries;create=true",
        {"isolationLevel": "NONE", "batchsize": "500"},
    )
    with spark:
        return list(
            map(
                load_with_dying_tasks,
                [derby, SqliteDatabase(spark, f"{folder}/target.sqlite", create=True)],
            )
        )


def test_rows_committed_by_failed_task_are_loaded_exactly_once(tmp_path):
    # The shared session has task retries disabled, so use a separate process with its own session.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results = pool.submit(load_both_kinds, str(tmp_path)).result()
    for staged_count, inserted_count, final_count in results:
        assert staged_count > NUM_ROWS and inserted_count == final_count == NUM_ROWS
