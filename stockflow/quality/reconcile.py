"""Reconciliation checks between tables that should be consistent with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stockflow.functions.measures import total
from stockflow.operators.columns import filled, union_by_name
from stockflow.schema import INFLOW, OUTFLOW
from stockflow.storage import checkpoint


def reconcile_ledger(lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the (order, product) pairs whose ledger outflow differs from the ordered quantity."""
    group_keys = ["commande_id", "produit_id"]
    combined_df = union_by_name(
        [
            lines.selectExpr(*group_keys, "-abs(quantite) AS units", "true AS is_line"),
            movements.filter(col("type_mouvement") == OUTFLOW).selectExpr(
                *group_keys, "quantite AS units", "false AS is_line"
            ),
        ]
    )
    is_line = col("is_line")
    return (
        filled(combined_df, *group_keys)
        .groupBy(*group_keys)
        .agg(
            total("units", where=is_line).alias("expected"),
            total("units", where=~is_line).alias("booked"),
            expr(
                """CASE WHEN bool_and(is_line) THEN 'not_booked'
                        WHEN bool_or(is_line) THEN 'mismatch' ELSE 'no_line' END AS finding"""
            ),
        )
        .filter("expected != booked")
        .selectExpr(
            *group_keys,
            "expected",
            "booked",
            "booked - expected AS difference",
            "finding",
        )
    )


def reconcile_feed(
    feed_df: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Classify each feed order as new, stored without lines, unchanged, or changed.

    Lines are compared only for orders present on both sides. Feed lines get weight +1 and stored
    lines -1, and an order is unchanged if the weights sum to zero for every distinct line.
    """
    order_key = ["numero_commande", "commande_date"]
    stored_orders = orders.groupBy(
        "numero_commande", col("date_commande").alias("commande_date")
    ).agg(F.min("commande_id").alias("commande_id"))
    feed_orders = checkpoint(
        filled(feed_df, *order_key)
        .groupBy(*order_key)
        .agg(count("*").alias("feed_lines"))
        .join(stored_orders, order_key, "left")
    )
    matched_orders = filled(feed_orders, "commande_id").select(
        *order_key, "commande_id"
    )
    feed_lines = feed_df.join(matched_orders, order_key).selectExpr(
        "commande_id", "product_id", "quantity", "unit_price", "1 AS weight"
    )
    stored_lines = lines.join(matched_orders, "commande_id", "left_semi").selectExpr(
        "commande_id", "produit_id", "quantite", "prix_unitaire_vente", "-1 AS weight"
    )
    comparison_df = (
        feed_lines.union(stored_lines)
        .groupBy("commande_id", "product_id", "quantity", "unit_price")
        .agg(
            F.sum("weight").alias("balance"),
            expr("count_if(weight < 0) AS stored_lines"),
        )
        .groupBy("commande_id")
        .agg(
            F.sum("stored_lines").alias("stored_lines"),
            expr("bool_and(balance = 0) AS same"),
        )
    )
    finding_expr = "CASE WHEN stored_lines = 0 THEN 'no_lines' WHEN same THEN 'same' ELSE 'changed' END AS finding"
    order_columns = [*order_key, "commande_id", "feed_lines"]
    matched_findings = feed_orders.join(comparison_df, "commande_id").selectExpr(
        *order_columns, "stored_lines", finding_expr
    )
    # Union new orders separately: they all have a null ID, which would be a hot key and skew an outer join.
    return matched_findings.union(
        feed_orders.filter("commande_id IS NULL").selectExpr(
            *order_columns, "0", "'new'"
        )
    )


def reconcile_stock(
    productions: DataFrame, lines: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return the products whose ledger stock differs from units produced minus units ordered.

    The difference is the sum of three components: over- or under-posted productions, over- or
    under-posted order lines, and negative quantities, whose sign the ledger ignores.
    """
    components_df = union_by_name(
        [
            productions.selectExpr(
                "product_id AS produit_id",
                "quantite_produite AS theoretical",
                "-abs(quantite_produite) AS inflow_gap",
            ),
            lines.selectExpr(
                "produit_id", "-quantite AS theoretical", "abs(quantite) AS outflow_gap"
            ),
            movements.filter(col("type_mouvement").isin(INFLOW, OUTFLOW)).selectExpr(
                "produit_id",
                "quantite AS booked",
                f"if(type_mouvement = '{INFLOW}', quantite, 0) AS inflow_gap",
                f"if(type_mouvement = '{OUTFLOW}', quantite, 0) AS outflow_gap",
            ),
        ]
    )
    return (
        filled(components_df, "produit_id")
        .groupBy("produit_id")
        .agg(
            *(
                total(name).alias(name)
                for name in ("theoretical", "booked", "inflow_gap", "outflow_gap")
            )
        )
        .filter("booked != theoretical")
        .withColumn("sign_gap", expr("booked - theoretical - inflow_gap - outflow_gap"))
    )
