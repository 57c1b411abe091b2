"""Named queries for the streaming jobs. Each streams a dataset's tables into a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import TABLE_COLUMNS, Dataset
from stockflow.streaming import ingest, landing, orders, stock
from stockflow.streaming.runner import read_stream


def _read_dataset_stream(dataset: Dataset, name: str) -> DataFrame:
    return read_stream(dataset.spark, dataset.path(name), TABLE_COLUMNS[name])


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming files into the warehouse and its ledger, and return the loaded orders."""
    dataset = Dataset(spark, data_dir)
    feed = _read_dataset_stream(dataset, "order_feed")
    return ingest.ingest_orders(
        feed,
        dataset["src_revendeur"],
        dataset["src_produit"],
        dataset.empty_warehouse(),
    )


def stream_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file log with the outcome of each raw upload."""
    dataset = Dataset(spark, data_dir)
    return landing.watch_landing_folder(
        _read_dataset_stream(dataset, "order_files"), dataset.empty_warehouse()
    )


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated order lines."""
    dataset = Dataset(spark, data_dir)
    return orders.dedupe_lines(
        _read_dataset_stream(dataset, "order_feed"), dataset.empty_warehouse()
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of revenue per region and order day."""
    dataset = Dataset(spark, data_dir)
    return orders.daily_revenue(
        _read_dataset_stream(dataset, "order_feed"),
        dataset["src_revendeur"],
        dataset.empty_warehouse(),
    )


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of demand per product over sliding four-week windows."""
    dataset = Dataset(spark, data_dir)
    return orders.sliding_demand(
        _read_dataset_stream(dataset, "order_feed"), dataset.empty_warehouse()
    )


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of order headers and total amounts."""
    dataset = Dataset(spark, data_dir)
    return orders.order_totals(
        _read_dataset_stream(dataset, "keyed_feed"), dataset.empty_warehouse()
    )


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of stock levels."""
    dataset = Dataset(spark, data_dir)
    feed = _read_dataset_stream(dataset, "order_feed")
    productions = _read_dataset_stream(dataset, "src_production")
    return stock.stock_levels(
        feed, productions, dataset["src_produit"], dataset.empty_warehouse()
    )


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each posted movement that changes a product's stock status."""
    dataset = Dataset(spark, data_dir)
    return stock.stock_alerts(
        _read_dataset_stream(dataset, "wh_mouvements"), dataset.empty_warehouse()
    )


def stream_demand_after_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand in the week after each restock."""
    dataset = Dataset(spark, data_dir)
    productions = _read_dataset_stream(dataset, "src_production")
    feed = _read_dataset_stream(dataset, "order_feed")
    return stock.demand_after_restock(productions, feed, dataset.empty_warehouse())
