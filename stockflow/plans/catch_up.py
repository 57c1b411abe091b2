"""Catch-up load of master data using a high-water mark, avoiding a full read of the source database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.databases.base import Database
from stockflow.functions.emails import email_compact
from stockflow.plans import steps
from stockflow.schema import MASTER_TABLES, SOURCE_TABLES, TableSpec
from stockflow.session import run_parallel_by_name
from stockflow.sources.databases import open_database
from stockflow.transforms.master_data import SOURCE_TABLE_NAMES, conform_master_data
from stockflow.warehouse.loads import LoadCounts, append_new_keys
from stockflow.warehouse.store import Tables, Warehouse


def run(spark: SparkSession, source: str, target: str) -> dict[str, LoadCounts]:
    """Append source rows whose key is greater than the maximum key in the warehouse.

    The filter is pushed down to the database, so cost scales with the number of new rows. This assumes
    monotonically increasing keys; rows inserted with a lower key require the incremental load.
    """
    database = open_database(spark, source)
    with Warehouse(spark, target).transaction() as tables:
        tables.ensure(*MASTER_TABLES)
        fetch_tasks = {
            SOURCE_TABLE_NAMES[spec.name]: partial(
                _fetch_new_rows, database, tables, spec
            )
            for spec in MASTER_TABLES
        }
        master_dfs = conform_master_data(
            run_parallel_by_name(spark, fetch_tasks), email_compact
        )
        return steps.load_each(tables, append_new_keys, MASTER_TABLES, master_dfs)


def _fetch_new_rows(database: Database, tables: Tables, spec: TableSpec) -> DataFrame:
    source_table = SOURCE_TABLE_NAMES[spec.name]
    columns = list(SOURCE_TABLES[source_table])
    watermark_filter = (
        None if tables.read(spec).isEmpty() else col(columns[0]) >= tables.next_id(spec)
    )
    return database.fetch(source_table, columns, watermark_filter).toDF(*columns)
