"""Revenue by region, month and product, and reseller cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    to_date,
)

from stockflow.functions.measures import line_amount, month_start
from stockflow.operators.columns import filled
from stockflow.operators.ordering import running_count, running_sum, with_running_totals
from stockflow.schema import AMOUNT_TYPE
from stockflow.storage import checkpoint


def with_reseller_region(feed_df: DataFrame, resellers_df: DataFrame) -> DataFrame:
    """Keep the lines of known resellers, replacing the feed's ``region_id`` with the one in master data."""
    return feed_df.drop("region_id").join(
        resellers_df.select("revendeur_id", "region_id"), "revendeur_id"
    )


def _sales_aggregates() -> list[Column]:
    return [F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue")]


def revenue_rollup(feed_df: DataFrame, resellers_df: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by region and month, with subtotals and a grand total.

    Lines are pre-aggregated per order, so the cube expands one row per order instead of one per line.
    """
    grain_expr = """CASE grouping_id() WHEN 0 THEN 'region_month' WHEN 1 THEN 'region'
                                  WHEN 2 THEN 'month' ELSE 'total' END AS grain"""
    return (
        with_reseller_region(
            filled(feed_df, "commande_date", "quantity", "unit_price"), resellers_df
        )
        .groupBy(
            "region_id", "numero_commande", to_date("commande_date").alias("order_day")
        )
        .agg(*_sales_aggregates())
        .withColumn("month_start", month_start("order_day"))
        .cube("region_id", "month_start")
        .agg(
            expr(grain_expr),
            count_distinct("numero_commande", "order_day").alias("order_count"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .select("grain", "region_id", "month_start", "order_count", "units", "revenue")
    )


def top_products_by_region(
    feed_df: DataFrame,
    resellers_df: DataFrame,
    regions_df: DataFrame,
    products_df: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each region, breaking ties by lowest product id.

    Spark applies the row number limit in each task before the shuffle (window group limit), so
    no single task has to sort a region's entire catalogue.
    """
    rank_window = Window.partitionBy("region_id").orderBy(desc("revenue"), "product_id")
    return (
        with_reseller_region(filled(feed_df, "quantity", "unit_price"), resellers_df)
        .groupBy("region_id", "product_id")
        .agg(*_sales_aggregates())
        .join(products_df.select("product_id", "product_name"), "product_id")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(regions_df, "region_id")
        .select(
            "region_id",
            "rank_no",
            "region_name",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def abc_classes(
    feed_df: DataFrame, products_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share of those ranked above it."""
    product_revenue_df = checkpoint(
        feed_df.groupBy("product_id")
        .agg(F.sum(line_amount()).alias("revenue"))
        .filter("revenue > 0")
        .join(products_df, "product_id", "left_semi")
    )
    ranked_df = with_running_totals(
        product_revenue_df.withColumn("best_first", -col("revenue")),
        [],
        ["best_first", "product_id"],
        rank_no=running_count(),
        cumulative=running_sum("revenue"),
    )
    return ranked_df.withColumn(
        "overall", product_revenue_df.agg(F.sum("revenue")).scalar()
    ).selectExpr(
        "product_id",
        "revenue",
        "rank_no",
        f"CAST(cumulative AS {AMOUNT_TYPE}) AS cumulative_revenue",
        f"""CASE WHEN (cumulative - revenue) * 100 < overall * {a_percent} THEN 'A'
                 WHEN (cumulative - revenue) * 100 < overall * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def reseller_cohorts(
    orders_df: DataFrame, feed_df: DataFrame, resellers_df: DataFrame
) -> DataFrame:
    """Group resellers into cohorts by first order month and compute each cohort's monthly retention."""
    monthly_activity_df = (
        orders_df.select("revendeur_id", month_start("date_commande").alias("month"))
        .union(feed_df.select("revendeur_id", month_start("commande_date")))
        .filter("month IS NOT NULL")
        .distinct()
        .join(resellers_df, "revendeur_id", "left_semi")
    )
    # Both windows have one row per month in each partition. All members are active in month 0, so max = cohort size.
    return (
        monthly_activity_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("revendeur_id"))
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_resellers"))
        .withColumn(
            "cohort_size",
            F.max("active_resellers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", expr("active_resellers / cohort_size"))
    )
