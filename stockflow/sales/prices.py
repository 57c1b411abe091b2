"""Reseller price analysis: variance from catalogue prices, price history and outlier detection."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, when

from stockflow.functions.measures import line_amount, month_start
from stockflow.operators.columns import filled
from stockflow.operators.ordering import (
    OrderedGroups,
    WindowFrame,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_totals,
)
from stockflow.session import run_parallel_by_name
from stockflow.storage import checkpoint


def compute_price_variance(
    feed_df: DataFrame, resellers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compare each reseller's monthly spend with the catalogue value of the same goods."""
    return (
        filled(feed_df, "commande_date", "unit_price")
        .filter("quantity > 0")
        .join(products_df, "product_id")
        .groupBy("revendeur_id", month_start("commande_date").alias("month_start"))
        .agg(
            F.sum(line_amount()).alias("revenue"),
            F.sum(line_amount(price="cout_unitaire")).alias("catalogue_value"),
            expr("count_if(unit_price < cout_unitaire) AS lines_below"),
        )
        .join(resellers_df, "revendeur_id", "left_semi")
        .selectExpr(
            "revendeur_id",
            "month_start",
            "revenue",
            "catalogue_value",
            "try_divide(double(revenue - catalogue_value), double(catalogue_value)) AS gap_rate",
            "lines_below",
        )
    )


def price_periods(feed_df: DataFrame) -> DataFrame:
    """Collapse consecutive lines with the same price into validity periods, per reseller and product."""
    group_keys = ["revendeur_id", "product_id"]
    required_columns = [*group_keys, "commande_date", "unit_price"]
    is_period_start = expr("NOT (previous.unit_price <=> unit_price)")
    return (
        OrderedGroups(
            filled(feed_df, *required_columns).select(*required_columns, "feed_pos"),
            group_keys,
            ["commande_date", "feed_pos"],
        )
        .accumulate(
            line_no=running_count(),
            previous=running_max(
                struct("commande_date", "feed_pos", "unit_price"), WindowFrame.BEFORE
            ),
        )
        .accumulate(
            period_no=running_sum(is_period_start.cast("int")),
            successor=running_min(
                when(is_period_start, struct("line_no", "commande_date")),
                WindowFrame.AFTER,
            ),
            later_lines=running_count(WindowFrame.AFTER),
        )
        .rows()
        .filter(is_period_start)
        .selectExpr(
            *group_keys,
            "period_no",
            "unit_price",
            "commande_date AS valid_from",
            "successor.commande_date AS valid_to",
            "nvl(successor.line_no - line_no, later_lines + 1) AS line_count",
        )
    )


def find_outlier_lines(
    feed_df: DataFrame,
    min_lines: int = 10,
    quantity_factor: int = 20,
    price_factor: int = 5,
) -> DataFrame:
    """Return the lines whose quantity is far above, or whose price is far from, the product's median."""
    valid_lines_df = filled(feed_df, "product_id").filter(
        "quantity > 0 AND unit_price > 0"
    )
    medians_by_column = run_parallel_by_name(
        feed_df.sparkSession,
        {
            column: partial(_compute_lower_medians, valid_lines_df, column, min_lines)
            for column in ("quantity", "unit_price")
        },
    )
    medians_df = checkpoint(
        medians_by_column["quantity"]
        .toDF("product_id", "median_quantity")
        .join(
            medians_by_column["unit_price"].toDF("product_id", "median_price"),
            "product_id",
        )
    )
    return (
        valid_lines_df.join(medians_df, "product_id")
        .selectExpr(
            "feed_pos",
            "product_id",
            "quantity",
            "unit_price",
            "median_quantity",
            "median_price",
            f"quantity > {quantity_factor} * CAST(median_quantity AS decimal(20)) AS odd_quantity",
            f"""unit_price > {price_factor} * median_price
                OR median_price > {price_factor} * unit_price AS odd_price""",
        )
        .filter("odd_quantity OR odd_price")
    )


def _compute_lower_medians(lines: DataFrame, column: str, min_lines: int) -> DataFrame:
    """Compute each product's exact lower median from value counts, to avoid sorting all of its rows."""
    value_counts_df = checkpoint(
        lines.groupBy("product_id", column).agg(count("*").alias("lines"))
    )
    cumulative_df = with_running_totals(
        value_counts_df,
        ["product_id"],
        [column],
        up_to=running_sum("lines"),
        above=running_sum("lines", WindowFrame.AFTER),
    )
    upper_half_df = cumulative_df.filter(
        f"up_to >= above AND up_to + above >= {min_lines}"
    )
    return upper_half_df.groupBy("product_id").agg(F.min(column))
