"""Read file streams and apply each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockflow import storage
from stockflow.schema import Columns, to_ddl
from stockflow.warehouse.catalog import Layout
from stockflow.warehouse.live import LiveTable
from stockflow.warehouse.store import Transaction, Warehouse


def read_stream(
    spark: SparkSession,
    location: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first, or a single Parquet file."""
    storage.require_path(spark, location)
    if not storage.is_folder(spark, location):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, _, name = storage.qualify_path(spark, location).rpartition("/")
        location = f"{folder}/{{{name}}}"
    read_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**read_options)
        .parquet(location)
    )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    watch: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch in its own transaction.

    Spark replays a batch if the query stopped before the batch was recorded as complete. The batch
    id is committed with its changes, which makes replays idempotent. The streaming checkpoint is
    stored inside the warehouse so that it cannot be separated from the committed batch ids.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tables:
            if batch_id <= tables.last_batches.get(name, -1):
                # Aggregation state only advances if the batch's output is fully consumed.
                batch.write.format("noop").mode("append").save()
            else:
                with _enable_aqe(batch.sparkSession):
                    process_batch(tables, batch)
                if tables.has_changes():
                    tables.last_batches[name] = batch_id

    trigger = {"processingTime": watch} if watch else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _enable_aqe(stream_session: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution, which Spark disables in a stateful stream's cloned session.

    The per-batch work is stateless and needs AQE to handle skewed keys and to size its output files.
    """
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = stream_session.conf.get(conf_key)
    stream_session.conf.set(conf_key, True)
    try:
        yield
    finally:
        stream_session.conf.set(conf_key, previous_value)


def upsert_stream(
    changes: DataFrame, warehouse: Warehouse, table: LiveTable, watch: str | None = None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a live table, and return its current rows."""
    table.declare(warehouse, dict(changes.dtypes))
    run_stream(changes, warehouse, table.name, table.upsert, watch)
    return table.current(warehouse.tables())


def declare(
    warehouse: Warehouse, table: str, columns: Columns, by_month: str | None = None
) -> None:
    """Create a stream's output table so that it can be read before any data arrives."""
    with warehouse.transaction() as tables:
        tables.declare(table, columns, Layout(by_month))
