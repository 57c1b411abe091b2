"""Named queries that run the order file readers on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import Dataset
from stockflow.sources import order_files
from stockflow.sources.csv_files import CsvFiles, open_csv_files


def _open_order_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return open_csv_files(spark, Dataset(spark, data_dir).path("order_files"))


def read_csv_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all order files as strings, aligned by header name."""
    return order_files.to_text_table(_open_order_files(spark, data_dir))


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order files with the declared schema and return each record with its cast failures."""
    files = _open_order_files(spark, data_dir)
    warehouse = Dataset(spark, data_dir).empty_warehouse()
    return order_files.stage_records(files, warehouse).drop("file_path", "received_at")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header of every order file for the required columns."""
    return order_files.check_headers(_open_order_files(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, inferred types and record count of each order file."""
    return order_files.infer_types(_open_order_files(spark, data_dir))


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of every order file, cast to its column's inferred type."""
    return order_files.to_inferred_cells(_open_order_files(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how lenient parsing coerces each distinct raw value in the order files' numeric columns."""
    return order_files.profile_numeric_formats(_open_order_files(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates with the formats that senders use, quarantining invalid and unparseable ones."""
    return order_files.check_dates(
        _open_order_files(spark, data_dir), Dataset(spark, data_dir).empty_warehouse()
    )
