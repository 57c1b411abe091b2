"""The sinks as named queries over a dataset: each writes to scratch storage and reads the output back."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import ALL_STORED_TABLES, SOURCE_TABLES, STORED_TABLES, Dataset
from stockflow.operators.columns import union_by_name
from stockflow.reports.exports import LINE_LISTING
from stockflow.sinks.csv_export import read_exported_records
from stockflow.sources.databases import open_source, open_target
from stockflow.storage import checkpoint, create_mounted_folder, new_scratch_path
from stockflow.transforms.master_data import conform_master_data

log = logging.getLogger(__name__)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all order lines sorted by date, and return the raw CSV records."""
    dataset = Dataset(spark, data_dir)
    return read_exported_records(
        spark, LINE_LISTING.export(dataset.stored(), dataset.exporter()).path
    )
