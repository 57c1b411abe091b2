"""Named queries that run the transforms on a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.dataset import Dataset
from stockflow.operators import columns
from stockflow.schema import LINES, ORDERS, PRODUCTIONS, RESELLERS, STOCKS
from stockflow.transforms import allocation, ledger, orders
from stockflow.transforms.master_data import COLUMN_MAPPINGS, ColumnMappings

FEED_MAPPINGS: ColumnMappings = {
    "keyed_feed": {
        "feed_pos": "feed_pos",
        "commande_id": "commande_id",
        "date_commande": "date_commande",
        "revendeur_id": "revendeur_id",
        "produit_id": "produit_id",
        "quantite": "quantite",
        "prix_unitaire": "prix_unitaire_vente",
    },
    "order_feed": {
        "feed_pos": "feed_pos",
        **COLUMN_MAPPINGS[ORDERS.name],
        **COLUMN_MAPPINGS[LINES.name],
    },
}


def map_columns(
    spark: SparkSession, data_dir: str, mappings: ColumnMappings = FEED_MAPPINGS
) -> DataFrame:
    """Map both order feeds to the warehouse's column names and union them."""
    dataset = Dataset(spark, data_dir)
    schema_df = columns.create_empty_df(
        spark, {"feed": "string", "feed_pos": "bigint", **ORDERS.columns}
    )
    feeds = [
        columns.map_columns(dataset[name], mappings.get(name)).withColumn(
            "feed", lit(name)
        )
        for name in FEED_MAPPINGS
    ]
    return columns.union_by_name([schema_df, *feeds])


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct order headers, with order ids assigned in key order."""
    return orders.build_sorted_headers(
        orders.feed_lines(Dataset(spark, data_dir)["order_feed"])
    )


def order_lines(
    spark: SparkSession, data_dir: str, first_line_id: int = 1, first_order_id: int = 1
) -> DataFrame:
    """Return the feed as order lines, with consecutive line ids and order ids by first appearance."""
    lines = orders.feed_lines(Dataset(spark, data_dir)["order_feed"])
    return orders.order_lines(
        lines, orders.ORDER_DAY_KEY, first_line_id, first_order_id
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order number in the feed, with its first header and total amount."""
    return orders.compute_order_totals(
        orders.feed_lines(Dataset(spark, data_dir)["order_feed"])
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed ledger of all order lines and restocks."""
    dataset = Dataset(spark, data_dir)
    return ledger.build_feed_movements(
        orders.feed_lines(dataset["order_feed"]), dataset.master(PRODUCTIONS)
    )


def stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsigned event log of receptions and orders."""
    dataset = Dataset(spark, data_dir)
    return ledger.build_stock_events(
        dataset["keyed_feed"], dataset.master(PRODUCTIONS)
    ).drop("source_file")


def allocate_stock(
    spark: SparkSession, data_dir: str, seed: int = allocation.DEFAULT_SEED
) -> DataFrame:
    """Populate the per-reseller stock table and reconcile its totals with the restocked quantities."""
    dataset = Dataset(spark, data_dir)
    productions = dataset.master(PRODUCTIONS)
    warehouse = dataset.empty_warehouse()
    with warehouse.transaction() as tables:
        tables.replace(
            STOCKS.name,
            allocation.allocate_stock(productions, dataset.master(RESELLERS), seed),
        )
    return allocation.summarise_allocation(productions, warehouse.read(STOCKS))
