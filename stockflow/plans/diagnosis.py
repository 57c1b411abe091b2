"""Data profiling of the source, feed and warehouse, to check their contents before a load."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockflow import storage
from stockflow.errors import MissingInputError
from stockflow.quality.profile import profile_tables
from stockflow.schema import CORE_TABLES, SOURCE_TABLES
from stockflow.sources.csv_files import is_parquet_table, open_csv_files
from stockflow.sources.databases import open_source
from stockflow.sources.order_files import to_inferred_table
from stockflow.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    source: str | None = None,
    feed: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Profile every table at the given locations, logging any expected input that is missing."""
    readers = {}
    if source:
        try:
            source_reader = open_source(spark, source)
        except MissingInputError as error:
            log.warning("cannot profile the source: %s", error)
        else:
            table_names = [*SOURCE_TABLES, *map(str.lower, source_reader.table_names())]
            readers |= {
                f"source.{name}": partial(source_reader.read, name)
                for name in table_names
            }
    if feed:
        readers["feed"] = partial(_read_raw_feed, spark, feed)
    if warehouse:
        snapshot = Warehouse(spark, warehouse).tables()
        table_names = [*(spec.name for spec in CORE_TABLES), *snapshot.names()]
        readers |= {
            f"warehouse.{name}": partial(snapshot.read, name) for name in table_names
        }
    return profile_tables(spark, readers)


def _read_raw_feed(spark: SparkSession, location: str) -> DataFrame:
    storage.require_path(spark, location)
    if is_parquet_table(location):
        return spark.read.parquet(location)
    return to_inferred_table(open_csv_files(spark, location))
