"""Maintain daily demand per product, merging new and late-arriving orders incrementally."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from stockflow.functions.measures import total
from stockflow.operators.columns import create_empty_df, filled
from stockflow.operators.joins import join_aggregate
from stockflow.schema import LINES, ORDERS
from stockflow.storage import checkpoint
from stockflow.transforms.orders import ORDER_TIME_KEY, feed_lines
from stockflow.warehouse.catalog import Layout
from stockflow.warehouse.store import Transaction, Warehouse, collect_distinct_months

log = logging.getLogger(__name__)

DAILY_DEMAND_TABLE = "DailyDemand"
MERGED_BATCHES_TABLE = "DailyDemandBatches"


def _aggregate_daily_demand(lines: DataFrame) -> DataFrame:
    return (
        filled(lines, "produit_id", "date_commande")
        .groupBy("produit_id", to_date("date_commande").alias("order_day"))
        .agg(count("*").alias("line_count"), total("quantite").alias("units"))
    )


def build_daily_demand(warehouse: Warehouse) -> None:
    """Rebuild the daily demand table from the stored order lines, partitioned by month."""
    with warehouse.transaction() as tables:
        lines = tables.read(LINES).join(tables.read(ORDERS), "commande_id")
        tables.replace(
            DAILY_DEMAND_TABLE,
            _aggregate_daily_demand(lines),
            Layout(by_month="order_day"),
        )
        tables.replace(
            MERGED_BATCHES_TABLE,
            create_empty_df(tables.spark, {"batch_name": "string"}),
        )


def merge_daily_demand(warehouse: Warehouse, feed: DataFrame, batch_name: str) -> None:
    """Merge a feed batch, skipping stored orders and rewriting only the affected month partitions.

    The batch name is committed in the same transaction as the partitions, so a replay is a no-op.
    """
    with warehouse.transaction() as tables:
        if (
            not tables.read(MERGED_BATCHES_TABLE)
            .filter(col("batch_name") == batch_name)
            .isEmpty()
        ):
            log.info("batch %s is merged already", batch_name)
            return
        stored_orders = (
            tables.read(ORDERS, collect_distinct_months(feed, "commande_date"))
            .select(*ORDER_TIME_KEY)
            .distinct()
        )
        new_demand = _aggregate_daily_demand(
            join_aggregate(feed_lines(feed), stored_orders, ORDER_TIME_KEY, "left_anti")
        )
        merge_daily_totals(tables, DAILY_DEMAND_TABLE, new_demand, "produit_id")
        tables.append(
            MERGED_BATCHES_TABLE,
            tables.spark.sql("SELECT ? AS batch_name", [batch_name]),
        )


def merge_daily_totals(
    tables: Transaction, table: str, increments: DataFrame, key: str
) -> None:
    """Add ``increments`` to a table's totals per ``key`` and ``order_day``, rewriting only affected months."""
    increments = checkpoint(increments)
    months = collect_distinct_months(increments, "order_day")
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.drop(key, "order_day").dtypes
    ]
    merged = (
        tables.read(table, months)
        .unionByName(increments)
        .groupBy(key, "order_day")
        .agg(*sum_exprs)
    )
    tables.replace_months(table, merged, months)


def read_daily_demand(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DAILY_DEMAND_TABLE)
