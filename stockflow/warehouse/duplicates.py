"""Deduplicate orders that repeated loads have stored under multiple ids."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from stockflow.operators.columns import filled, union_by_name
from stockflow.operators.joins import join_null_safe
from stockflow.schema import LINES, MOVEMENTS, ORDERS
from stockflow.session import run_parallel
from stockflow.storage import checkpoint
from stockflow.transforms.orders import ORDER_TIME_KEY, ORDER_TIME_RESELLER_KEY
from stockflow.warehouse.store import Transaction, Warehouse

log = logging.getLogger(__name__)

MERGED_ORDERS_TABLE = "MergedOrders"
DROPPED_LINES_TABLE = "DroppedLines"

_LINE_ITEM_COLUMNS = ("produit_id", "quantite", "prix_unitaire_vente")


def merge_duplicate_orders(warehouse: Warehouse) -> DataFrame:
    """Merge orders with the same number, timestamp and reseller into the one with the lowest id.

    An order may legitimately list an item twice, so each item's lines are kept from the one order that
    has the most of them, and the rest are dropped as duplicates. Retained lines and ledger movements
    are remapped to the surviving id. Orders with a null number or timestamp are never merged. Removed
    ids and dropped lines are written to audit tables.

    Returns the remaining lines and the orders without lines, each with its pre-merge ``group_size``.
    """
    with warehouse.transaction() as tables:
        eligible_orders = filled(tables.read(ORDERS), *ORDER_TIME_KEY)
        groups = eligible_orders.groupBy(*ORDER_TIME_RESELLER_KEY).agg(
            F.min(ORDERS.key).alias("surviving_id"), count("*").alias("group_size")
        )
        duplicate_orders = join_null_safe(
            eligible_orders, groups.filter("group_size > 1"), ORDER_TIME_RESELLER_KEY
        )
        duplicate_orders = checkpoint(
            duplicate_orders.select(ORDERS.key, "surviving_id", "group_size")
        )
        if not duplicate_orders.isEmpty():
            _merge_order_groups(tables, duplicate_orders)
        orders = tables.read(ORDERS)
        lines = tables.read(LINES)

    group_sizes = orders.join(duplicate_orders, ORDERS.key, "left").selectExpr(
        ORDERS.key, "nvl(group_size, 1) AS group_size"
    )
    orders_without_lines = group_sizes.join(
        lines.select(ORDERS.key).distinct(), ORDERS.key, "left_anti"
    )
    return union_by_name(
        [lines.join(group_sizes, ORDERS.key, "left"), orders_without_lines]
    ).select(*group_sizes.columns, LINES.key, *_LINE_ITEM_COLUMNS)


def _merge_order_groups(tables: Transaction, duplicate_orders: DataFrame) -> None:
    orders = tables.read(ORDERS)
    lines = tables.read(LINES)
    id_mapping = duplicate_orders.filter("commande_id != surviving_id").drop(
        "group_size"
    )
    item_counts = (
        lines.join(duplicate_orders, ORDERS.key)
        .groupBy("surviving_id", ORDERS.key, *_LINE_ITEM_COLUMNS)
        .agg(count("*").alias("n"))
    )
    preferred_orders = item_counts.groupBy("surviving_id", *_LINE_ITEM_COLUMNS).agg(
        expr("min_by(commande_id, (-n, commande_id)) AS keeper")
    )
    merge_plan = checkpoint(
        join_null_safe(
            item_counts, preferred_orders, ["surviving_id", *_LINE_ITEM_COLUMNS]
        )
    )
    annotated_lines = join_null_safe(
        lines, merge_plan, [ORDERS.key, *_LINE_ITEM_COLUMNS], "left"
    )
    is_duplicate = expr("nvl(keeper != commande_id, false)")

    def remap_order_ids(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.withColumn(ORDERS.key, coalesce("surviving_id", ORDERS.key)).select(
            *columns
        )

    def update_ledger() -> None:
        if MOVEMENTS.name in tables:
            ledger = tables.read(MOVEMENTS)
            tables.replace(
                MOVEMENTS.name,
                remap_order_ids(
                    ledger.join(id_mapping, ORDERS.key, "left"), ledger.columns
                ),
            )

    removed_order_count, (moved_line_count,), dropped_line_count, *_ = run_parallel(
        tables.spark,
        lambda: tables.append(MERGED_ORDERS_TABLE, id_mapping),
        merge_plan.filter("keeper = commande_id AND keeper != surviving_id")
        .selectExpr("nvl(sum(n), 0)")
        .first,
        lambda: tables.append(
            DROPPED_LINES_TABLE,
            annotated_lines.filter(is_duplicate).select(*lines.columns),
        ),
        lambda: tables.replace(
            LINES.name,
            remap_order_ids(annotated_lines.filter(~is_duplicate), lines.columns),
        ),
        lambda: tables.replace(
            ORDERS.name, orders.join(id_mapping, ORDERS.key, "left_anti")
        ),
        update_ledger,
    )
    log.info(
        "removed %d orders, moved %d lines and dropped %d",
        removed_order_count,
        moved_line_count,
        dropped_line_count,
    )
