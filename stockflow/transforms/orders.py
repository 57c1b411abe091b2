"""Normalize the flat order feed into orders and order lines with surrogate keys.

The feed has no order id and senders reuse order numbers, so the natural key of an order is
configurable. Functions take it as ``key``, one of the ``ORDER_*_KEY`` constants.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from stockflow.functions.measures import strict_sum, line_amount
from stockflow.operators.columns import filled, union_by_name
from stockflow.operators.dedupe import deduplicate_keep_first
from stockflow.operators.joins import join_null_safe
from stockflow.operators.ordering import number_rows
from stockflow.schema import LINES, ORDERS
from stockflow.session import run_parallel
from stockflow.storage import checkpoint
from stockflow.transforms.master_data import COLUMN_MAPPINGS

ORDER_NUMBER_KEY = ("numero_commande",)
ORDER_DAY_KEY = ("numero_commande", "order_day")
ORDER_TIME_KEY = ("numero_commande", "date_commande")
ORDER_TIME_RESELLER_KEY = ("numero_commande", "date_commande", "revendeur_id")

ARRIVAL_ORDER_COLUMNS = ("feed_pos",)
NEW_ORDER_STATUS = "En cours"


def with_order_day(df: DataFrame) -> DataFrame:
    return df.withColumn("order_day", to_date("date_commande"))


def feed_lines(feed: DataFrame) -> DataFrame:
    """Rename the feed's columns to their warehouse names and add ``order_day``."""
    return with_order_day(
        feed.withColumnsRenamed(
            {**COLUMN_MAPPINGS[ORDERS.name], **COLUMN_MAPPINGS[LINES.name]}
        )
    )


def get_first_headers(
    lines: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per order, with the header and ``feed_pos`` of its first line."""
    header_columns = dict.fromkeys([*key, *ORDER_TIME_RESELLER_KEY, "feed_pos"])
    return deduplicate_keep_first(lines, key, "feed_pos", **aggregates).select(
        *header_columns, *aggregates
    )


def assign_order_ids(lines: DataFrame, key: Sequence[str], start: int = 1) -> DataFrame:
    """Assign order ids by first appearance. Keys containing a null get no id."""
    first_seen = (
        filled(lines, *key).groupBy(*key).agg(F.min("feed_pos").alias("feed_pos"))
    )
    return number_rows(first_seen, ARRIVAL_ORDER_COLUMNS, "commande_id", start).drop(
        "feed_pos"
    )


def with_order_id(
    lines: DataFrame, orders: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    return join_null_safe(lines, orders.select(*key, "commande_id"), key, how)


def build_sorted_headers(
    lines: DataFrame, key: Sequence[str] = ORDER_TIME_KEY, start: int = 1
) -> DataFrame:
    """Return the distinct order headers, with ids assigned in key order regardless of arrival order.

    Keys containing a null get no id. An order that appears under two resellers produces two rows.
    """
    headers = checkpoint(
        lines.select(*dict.fromkeys([*key, *ORDER_TIME_RESELLER_KEY])).distinct()
    )
    order_keys = filled(headers, *key).select(*key).distinct()
    return ORDERS.conform(
        with_order_id(headers, number_rows(order_keys, key, "commande_id", start), key)
    )


def order_lines(
    lines: DataFrame,
    key: Sequence[str] = ORDER_DAY_KEY,
    first_line_id: int = 1,
    first_order_id: int = 1,
) -> DataFrame:
    """Return the order lines, with line ids in arrival order and order ids by first appearance."""
    order_ids, numbered_lines = run_parallel(
        lines.sparkSession,
        lambda: assign_order_ids(lines, key, first_order_id),
        lambda: assign_line_ids(lines, key, first_line_id),
    )
    return LINES.conform(with_order_id(numbered_lines, order_ids, key))


def assign_line_ids(
    lines: DataFrame, extra_columns: Sequence[str], start: int = 1
) -> DataFrame:
    """Select the line columns and ``extra_columns``, and assign ``ligne_id`` in arrival order."""
    projected = lines.select(
        "feed_pos", *extra_columns, *COLUMN_MAPPINGS[LINES.name].values()
    )
    return number_rows(projected, ARRIVAL_ORDER_COLUMNS, "ligne_id", start)


def compute_order_totals(
    lines: DataFrame, key: Sequence[str] = ORDER_NUMBER_KEY, start: int = 1
) -> DataFrame:
    """Return orders with ids by first appearance, their total amount and the initial order status.

    The total is null if any line is missing its quantity or price.
    """
    total_amount = strict_sum(line_amount("quantite", "prix_unitaire_vente"))
    headers = get_first_headers(filled(lines, *key), key, montant_total=total_amount)
    return number_rows(headers, ARRIVAL_ORDER_COLUMNS, "commande_id", start).select(
        *ORDERS.columns, "montant_total", lit(NEW_ORDER_STATUS).alias("etat_commande")
    )


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join orders to their lines, keeping one row for each order without lines.

    Uses an inner join plus an anti join because Spark can split a skewed key in an inner join,
    but not on the nullable side of an outer join.
    """
    orders_without_lines = orders.join(
        lines.select("commande_id").distinct(), "commande_id", "left_anti"
    )
    return union_by_name([orders.join(lines, "commande_id"), orders_without_lines])


def normalize_feed(feed: DataFrame) -> dict[str, DataFrame]:
    """Split the feed into four tables with natural keys, for use when there is no master data.

    A product that was sold at two prices appears twice.
    """
    return {
        "resellers": feed.select("revendeur_id", "region_id").distinct(),
        "products": feed.select("product_id", "unit_price").distinct(),
        "orders": feed.select(
            "numero_commande", "commande_date", "revendeur_id"
        ).distinct(),
        "order_items": feed.select(
            "numero_commande", "product_id", "quantity", "unit_price"
        ),
    }
