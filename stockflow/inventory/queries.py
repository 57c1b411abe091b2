"""Named inventory queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import Dataset
from stockflow.inventory import balances, lots, shortages


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's stock level and status after each movement."""
    return balances.running_balance(Dataset(spark, data_dir)["wh_mouvements"])


def stock_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly stock statement for every product."""
    dataset = Dataset(spark, data_dir)
    return balances.month_end_statement(
        dataset["wh_produits"], dataset["wh_mouvements"]
    )


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's time-weighted average stock, days in stock and inventory turnover."""
    return balances.turnover(Dataset(spark, data_dir)["wh_mouvements"])


def stock_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level as of the order time for each stored order line."""
    dataset = Dataset(spark, data_dir)
    return balances.stock_at_order(
        dataset["wh_lignes"], dataset["wh_commandes"], dataset["wh_mouvements"]
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each product was out of stock."""
    return shortages.stockout_periods(Dataset(spark, data_dir)["wh_mouvements"])


def unfilled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand that could not have been fulfilled from stock on hand."""
    return shortages.unfilled_demand(Dataset(spark, data_dir)["wh_mouvements"])


def reorder_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's days of cover and the reorder quantity needed to cover thirty days."""
    dataset = Dataset(spark, data_dir)
    return shortages.reorder_proposal(dataset["wh_produits"], dataset["wh_mouvements"])


def fair_share_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each product's restocked units to the resellers that ordered it, using max-min fairness."""
    dataset = Dataset(spark, data_dir)
    return shortages.allocate_fair_share(
        dataset["order_feed"], dataset["src_production"]
    )


def fifo_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outflow to the inflows that supplied it, in FIFO order."""
    return lots.match_lots(Dataset(spark, data_dir)["wh_mouvements"])


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the stock on hand by age, and compute its value."""
    dataset = Dataset(spark, data_dir)
    return lots.stock_ageing(dataset["wh_produits"], dataset["wh_mouvements"])
