"""The standard reports as named queries over a dataset. Exports go to scratch storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import Dataset
from stockflow.functions.measures import Thresholds
from stockflow.reports import exports
from stockflow.schema import PRODUCTIONS, PRODUCTS, REGIONS, RESELLERS
from stockflow.session import run_parallel_by_name
from stockflow.transforms.ledger import build_stock_events


def stock_status(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Export the stock, status and order activity of each product, from the stored ledger."""
    dataset = Dataset(spark, data_dir)
    return exports.STOCK_STATUS.export(
        dataset.stored(), dataset.exporter(), thresholds=thresholds
    ).rows


def stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restocked, sold and available units of each stored product."""
    return exports.STOCK_STATE.rows(Dataset(spark, data_dir).stored())


def stock_theoretical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export restocked minus ordered units per product."""
    dataset = Dataset(spark, data_dir)
    return exports.STOCK_THEORETICAL.export(dataset.stored(), dataset.exporter()).rows


def production_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the total restocked quantity of each product, without a timestamp in the export name."""
    dataset = Dataset(spark, data_dir)
    return exports.PRODUCTION_TOTALS.export(
        dataset.stored(), dataset.exporter(stamp="none")
    ).rows


def production_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export restocking records both with product names and as a plain list, and return the former."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.stored()
    exporter = dataset.exporter()
    reports = (exports.PRODUCTION_DETAILS, exports.PRODUCTION_LIST)
    export_actions = {
        report.name: partial(report.export, tables, exporter) for report in reports
    }
    return run_parallel_by_name(spark, export_actions)[
        exports.PRODUCTION_DETAILS.name
    ].rows


def dated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored order lines with their order date."""
    dataset = Dataset(spark, data_dir)
    return exports.DATED_ORDER_LINES.export(dataset.stored(), dataset.exporter()).rows
