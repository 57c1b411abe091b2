"""Live metrics computed from the stream of order lines.

All jobs are aggregations, so partial aggregation reduces a hot key to one row per task before the
shuffle, and a batch writes only the rows or month partitions that it changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    min_by,
    to_date,
)

from stockflow.functions.measures import strict_sum, is_late, line_amount, total
from stockflow.operators.columns import filled
from stockflow.sales.revenue import with_reseller_region
from stockflow.schema import ORDER_COLUMNS
from stockflow.streaming.runner import declare, upsert_stream, run_stream
from stockflow.warehouse.demand import merge_daily_totals
from stockflow.warehouse.live import ORDER_TOTALS, SLIDING_DEMAND
from stockflow.warehouse.store import Transaction, Warehouse

DISTINCT_LINES = "DistinctLines"
DAILY_REVENUE = "DailyRevenue"


def dedupe_lines(
    feed: DataFrame, warehouse: Warehouse, watch: str | None = None
) -> DataFrame:
    """Deduplicate and store order lines, regardless of how often or how late they are resent.

    ``dropDuplicates`` would shuffle every copy of a line to one task. Instead, the state holds each
    line's first and latest batch timestamps, and the line is new while the two are equal.
    """
    batch_time = col("batch_time")
    new_lines = (
        feed.withColumn("batch_time", current_timestamp())
        .groupBy(*ORDER_COLUMNS)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    declare(warehouse, DISTINCT_LINES, ORDER_COLUMNS)
    run_stream(
        new_lines,
        warehouse,
        DISTINCT_LINES,
        lambda tables, batch: tables.append(DISTINCT_LINES, batch),
        watch,
    )
    return warehouse.read(DISTINCT_LINES)


def daily_revenue(
    feed: DataFrame,
    resellers: DataFrame,
    warehouse: Warehouse,
    watch: str | None = None,
) -> DataFrame:
    """Maintain revenue per region and order day; late-arriving files update past days.

    Each batch is pre-aggregated by reseller before the region join, so large resellers do not cause skew.
    """

    def aggregate_daily_revenue(lines: DataFrame) -> DataFrame:
        measures = {
            "line_count": count("*"),
            "revenue": total(line_amount()),
            "late_lines": count_if(is_late()),
        }
        reseller_totals = (
            filled(lines, "commande_date")
            .groupBy("revendeur_id", to_date("commande_date").alias("order_day"))
            .agg(*(agg_expr.alias(name) for name, agg_expr in measures.items()))
        )
        by_region = with_reseller_region(reseller_totals, resellers).groupBy(
            "region_id", "order_day"
        )
        return by_region.agg(*(F.sum(name).alias(name) for name in measures))

    def merge_batch(tables: Transaction, batch: DataFrame) -> None:
        merge_daily_totals(
            tables, DAILY_REVENUE, aggregate_daily_revenue(batch), "region_id"
        )

    declare(
        warehouse,
        DAILY_REVENUE,
        dict(aggregate_daily_revenue(feed).dtypes),
        by_month="order_day",
    )
    run_stream(feed, warehouse, DAILY_REVENUE, merge_batch, watch)
    return warehouse.read(DAILY_REVENUE)


def sliding_demand(
    feed: DataFrame, warehouse: Warehouse, weeks: int = 4, watch: str | None = None
) -> DataFrame:
    """Maintain demand per product over sliding windows of ``weeks`` weeks, starting every Monday."""
    # Windows are aligned to 1970-01-01, a Thursday, so a 4-day offset starts them on Monday.
    window = F.window("commande_date", f"{weeks} weeks", "1 week", startTime="4 days")
    demand = (
        filled(feed, "product_id", "commande_date")
        .filter("quantity > 0")
        .select("product_id", "quantity", window)
        .groupBy("product_id", to_date("window.start").alias("window_start"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )
    return upsert_stream(demand, warehouse, SLIDING_DEMAND, watch)


def order_totals(
    keyed_feed: DataFrame, warehouse: Warehouse, watch: str | None = None
) -> DataFrame:
    """Maintain one header and total amount per order as its lines arrive across multiple files."""
    orders = (
        filled(keyed_feed, "commande_id")
        .groupBy("commande_id")
        .agg(
            min_by("revendeur_id", "feed_pos").alias("revendeur_id"),
            min_by("date_commande", "feed_pos").alias("date_commande"),
            count("*").alias("line_count"),
            strict_sum(line_amount("quantite", "prix_unitaire")).alias("montant_total"),
        )
    )
    return upsert_stream(orders, warehouse, ORDER_TOTALS, watch)
