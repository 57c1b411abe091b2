"""Deterministic sampling of orders, stratified by reseller, for manual audits."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from stockflow.operators.ordering import WindowFrame, running_count, with_running_totals
from stockflow.sinks.csv_export import CsvExporter
from stockflow.storage import checkpoint
from stockflow.transforms.orders import join_order_lines


def sample_orders_by_reseller(
    orders: DataFrame, rate: float = 0.02, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly ``ceil(rate * n)`` of each reseller's n orders.

    The orders with the lowest seeded hash are selected, so the sample does not depend on partitioning.
    """
    ranked = with_running_totals(
        orders.withColumn("lot", xxhash64(lit(seed), "commande_id")),
        ["revendeur_id"],
        ["lot", "commande_id"],
        place=running_count(),
        behind=running_count(WindowFrame.AFTER),
    )
    return (
        ranked.withColumn("group_size", expr("place + behind"))
        .filter(col("place") - 1 < col("group_size") * lit(Decimal(str(rate))))
        .select(*orders.columns, "group_size")
    )


def export_audit_sample(
    orders: DataFrame,
    lines: DataFrame,
    exporter: CsvExporter,
    rate: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Export the sampled orders with all their lines, and return one row per sampled order."""
    sampled_lines = join_order_lines(
        checkpoint(sample_orders_by_reseller(orders, rate, seed)), lines
    )
    export = exporter.write(
        sampled_lines, "audit_sample", ["revendeur_id", "commande_id", "ligne_id"]
    )
    return export.rows.groupBy("commande_id", "revendeur_id", "group_size").agg(
        count("ligne_id").alias("line_count")
    )
