"""Approximate counts and quantiles from bounded-size sketches, built per task and then merged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    to_date,
    xxhash64,
)

from stockflow.functions.measures import line_amount, month_start
from stockflow.operators.columns import filled
from stockflow.sales.revenue import with_reseller_region

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_REGISTER_BITS = 14


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself so the estimate depends only on its registers, not on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_orders_per_product(feed: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct order count per product."""
    order_hash = xxhash64("numero_commande", to_date("commande_date"))
    return (
        filled(feed, "product_id", "numero_commande", "commande_date")
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            _estimate_distinct_count(hll_sketch_agg(order_hash, _REGISTER_BITS)).alias(
                "approx_orders"
            ),
        )
    )


def estimate_order_value_quantiles(
    feed: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the order count and order value percentiles per month, accurate to within ``rank_error``."""
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        filled(feed, "numero_commande", "commande_date", "quantity", "unit_price")
        .groupBy("numero_commande", to_date("commande_date").alias("order_day"))
        .agg(F.sum(line_amount()).alias("value"))
        .groupBy(month_start("order_day").alias("month_start"))
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "month_start",
            "order_count",
            *(
                f"quantiles[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_products(
    feed: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every product on at least ``min_share`` of the lines, and none below ``min_share - error``.

    A frequent-items sketch with n counters is off by at most 3.5 / n of the lines. It is sized for
    half the allowed error, and the threshold is set halfway between the two bounds.
    """
    top_k = math.ceil(1 / (min_share - error))
    num_counters = max(math.ceil(7 / error), top_k)
    return (
        filled(feed, "product_id")
        .selectExpr(
            f"approx_top_k(product_id, {top_k}, {num_counters}) AS top",
            "count(*) AS total_lines",
        )
        .selectExpr("inline(top) AS (product_id, approx_lines)", "total_lines")
        .filter(col("approx_lines") >= (min_share - error / 2) * col("total_lines"))
    )


def build_product_sketches(feed: DataFrame, resellers: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of ordered products per region and month."""
    return (
        with_reseller_region(filled(feed, "product_id", "commande_date"), resellers)
        .groupBy("region_id", month_start("commande_date").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("product_id", _REGISTER_BITS).alias("products"),
        )
    )


def estimate_distinct_products(product_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct product count per region and month, per region and overall.

    Only needs the output of :func:`build_product_sketches`, which may come from any number of separate loads.
    """
    grain = "CASE grouping_id() WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' ELSE 'total' END"
    return (
        product_sketches.rollup("region_id", "month_start")
        .agg(
            expr(grain).alias("grain"),
            F.sum("line_count").alias("line_count"),
            _estimate_distinct_count(hll_union_agg("products")).alias(
                "approx_products"
            ),
        )
        .select("grain", "region_id", "month_start", "line_count", "approx_products")
    )
