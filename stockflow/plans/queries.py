"""Named queries for the load plans. Each runs a full job on a dataset and returns its report.

The warehouse and exports are written to new directories in scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import ALL_STORED_TABLES, Dataset
from stockflow.plans import (
    event_log,
    feed_split,
    full_refresh,
    incremental,
    mirror,
    replay,
    validated,
)
from stockflow.storage import create_mounted_folder, new_scratch_path


def mirror_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw source tables and feed to a new SQLite database and return each table's counts."""
    dataset = Dataset(spark, data_dir)
    database = f"{create_mounted_folder(spark, 'database')}/mirror.sqlite"
    return mirror.mirror_to_database(
        spark, dataset.folder, dataset.path("order_feed"), database, load_name="first"
    ).report


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed against stored master data, retry with source master data, and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy(
        {name: ALL_STORED_TABLES[name] for name in ("wh_revendeurs", "wh_produits")}
    )
    replay.load_or_quarantine(spark, dataset.path("order_feed"), warehouse.root)
    replay.retry_quarantined(spark, dataset.folder, warehouse.root)
    return replay.get_feed_outcomes(warehouse.tables())
