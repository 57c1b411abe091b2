"""Daily incremental load: append new master data and orders, back up, and export the stock state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from stockflow.functions.emails import email_compact
from stockflow.operators.joins import broadcast_if_small, join_aggregate
from stockflow.plans import steps
from stockflow.quality.screening import (
    REASON_COLUMN,
    REJECTED_LINES,
    accepted,
    quarantine,
    filter_rejected,
    with_rejection_reason,
)
from stockflow.reports.exports import STOCK_STATE
from stockflow.schema import CORE_TABLES, MASTER_TABLES
from stockflow.session import run_parallel
from stockflow.storage import checkpoint
from stockflow.transforms.master_data import conform_master_data
from stockflow.transforms.orders import ORDER_TIME_KEY, feed_lines
from stockflow.warehouse.loads import append_new_keys
from stockflow.warehouse.store import Warehouse


def run(
    spark: SparkSession,
    locations: steps.Locations,
    strictness: steps.Strictness = steps.Strictness(),
) -> steps.JobResult:
    """Append rows that are not yet in the warehouse. Existing rows are never updated.

    An order's natural key is its number and exact timestamp; new orders are assigned ids in key order.
    """
    master_dfs = conform_master_data(
        steps.read_source(spark, locations.source), email_compact
    )
    warehouse = Warehouse(spark, locations.warehouse)
    with strictness.transaction(warehouse) as txn:
        lines_df = feed_lines(strictness.feed(txn, locations.feed))
        txn.ensure(*CORE_TABLES)
        load_counts = steps.load_each(txn, append_new_keys, MASTER_TABLES, master_dfs)
        validated_df = _reject_multi_reseller_orders(
            checkpoint(
                with_rejection_reason(lines_df, ORDER_TIME_KEY, steps.line_parents(txn))
            )
        )
        new_orders, _ = run_parallel(
            spark,
            lambda: steps.new_orders(
                txn, accepted(validated_df), ORDER_TIME_KEY, order_by=ORDER_TIME_KEY
            ),
            lambda: quarantine(txn, REJECTED_LINES, filter_rejected(validated_df)),
        )
        load_counts |= steps.append_orders(txn, new_orders)
    return steps.back_up_and_report(
        warehouse, locations.exports, load_counts, STOCK_STATE
    )


def _reject_multi_reseller_orders(validated_df: DataFrame) -> DataFrame:
    """Reject orders whose accepted lines reference multiple resellers, counting null as a distinct value."""
    conflict_expr = "min(revendeur_id) < max(revendeur_id) OR count(revendeur_id) NOT IN (0, count(*))"
    conflicts_df = (
        accepted(validated_df)
        .groupBy(*ORDER_TIME_KEY)
        .agg(expr(conflict_expr).alias("shared"))
        .filter("shared")
    )
    conflicts_df = checkpoint(conflicts_df)
    return (
        join_aggregate(
            validated_df,
            broadcast_if_small(conflicts_df, conflicts_df.count()),
            ORDER_TIME_KEY,
            "left",
        )
        .withColumn(
            REASON_COLUMN,
            coalesce(REASON_COLUMN, when(col("shared"), "several resellers")),
        )
        .drop("shared")
    )
