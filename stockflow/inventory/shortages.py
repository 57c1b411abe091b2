"""Stockout periods, unfilled demand, reorder proposals and fair-share allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from stockflow.functions.measures import total
from stockflow.inventory.balances import compute_daily_balances
from stockflow.inventory.lots import with_age
from stockflow.operators.columns import filled
from stockflow.operators.joins import join_aggregate
from stockflow.operators.ordering import (
    OrderedGroups,
    WindowFrame,
    running_count,
    running_min,
    running_sum,
    with_running_totals,
)
from stockflow.storage import checkpoint


def stockout_periods(movements: DataFrame) -> DataFrame:
    """Find each product's periods with a closing balance at or below zero, and the day stock recovered."""
    # Gaps and islands: counting prior in-stock days groups each stockout with the in-stock day that ends it.
    run_id = count_if(col("closing") > 0).over(
        WindowFrame.BEFORE.window(["produit_id"], ["day"])
    )
    return (
        compute_daily_balances(movements)
        .withColumn("run", run_id)
        .groupBy("produit_id", "run")
        .agg(
            F.min("day").alias("start_day"),
            expr("max(day) FILTER (WHERE closing > 0) AS end_day"),
            F.min("closing").alias("lowest_stock"),
        )
        .filter("lowest_stock <= 0")
        .selectExpr(
            "produit_id",
            "start_day",
            "end_day",
            "datediff(end_day, start_day) AS days_out",
            "lowest_stock",
        )
    )


def unfilled_demand(movements: DataFrame) -> DataFrame:
    """Compute the demand that each product would have lost if stock could not fall below zero.

    No sequential replay is needed: cumulative lost units equal the largest deficit of the running
    balance so far, and a demand is short exactly when it sets a new minimum below zero. Receipts are
    applied before demands with the same timestamp.
    """
    events = movements.selectExpr(
        "produit_id",
        "date_mouvement",
        "quantite <= 0 AS is_demand",
        "mouvement_id",
        "quantite",
    )
    return (
        OrderedGroups(
            events, ["produit_id"], ["date_mouvement", "is_demand", "mouvement_id"]
        )
        .accumulate(balance=running_sum("quantite"))
        .accumulate(earlier_low=running_min("balance", WindowFrame.BEFORE))
        .rows()
        .groupBy("produit_id")
        .agg(
            expr("-sum(least(quantite, 0)) AS demanded"),
            expr("-least(min(balance), 0) AS lost_units"),
            expr("count_if(balance < least(earlier_low, 0)) AS short_movements"),
            expr("sum(quantite) - least(min(balance), 0) AS closing_stock"),
        )
    )


def reorder_proposal(
    products: DataFrame,
    movements: DataFrame,
    history_days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """Compute days of cover at each product's recent outflow rate, and the units to order for ``cover_days``."""
    outflow_col = f"outflow_{history_days}d"
    recent_demand = -total(
        "quantite", where=expr(f"quantite < 0 AND age < {history_days}")
    )
    product_totals = (
        with_age(movements)
        .groupBy("produit_id")
        .agg(F.sum("quantite").alias("stock_actuel"), recent_demand.alias(outflow_col))
    )
    target_stock = f"(CAST({outflow_col} AS decimal(20)) * {cover_days} + {history_days - 1}) DIV {history_days}"
    return (
        products.select("produit_id")
        .join(product_totals, "produit_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"try_divide(greatest(stock_actuel, 0) * {history_days}D, {outflow_col}) AS days_of_cover",
            f"greatest({target_stock} - stock_actuel, 0) AS reorder_units",
        )
    )


def allocate_fair_share(feed: DataFrame, productions: DataFrame) -> DataFrame:
    """Allocate each product's restocked units to the resellers that ordered it, using max-min fairness.

    Each reseller's demand is filled up to a common cap, and the remainder goes to the lowest reseller ids.
    """
    demands = checkpoint(
        filled(feed, "product_id", "revendeur_id")
        .filter("quantity > 0")
        .groupBy("product_id", "revendeur_id")
        .agg(F.sum("quantity").alias("demanded"))
    )
    demands_with_level = demands.join(
        checkpoint(_compute_allocation_levels(demands, productions)), "product_id"
    )
    fulfilled = demands_with_level.filter("demanded <= level").withColumn(
        "allocated", col("demanded")
    )
    capped = with_running_totals(
        demands_with_level.filter("demanded > level"),
        ["product_id"],
        ["revendeur_id"],
        turn=running_count(),
    ).withColumn("allocated", expr("level + int(turn <= odd_units)"))
    columns = ("product_id", "revendeur_id", "demanded", "allocated")
    return fulfilled.select(*columns).union(capped.select(*columns))


def _compute_allocation_levels(demands: DataFrame, productions: DataFrame) -> DataFrame:
    """Compute each product's highest integer cap that supply allows (``level``) and the remainder (``odd_units``).

    Each demand yields a candidate level: fill all smaller demands in full and split the remaining
    supply evenly. The highest candidate is the level.
    """
    supply = productions.groupBy("product_id").agg(F.sum("quantity").alias("supply"))
    ranked = with_running_totals(
        join_aggregate(demands, supply, ["product_id"], "left"),
        ["product_id"],
        ["demanded", "revendeur_id"],
        smaller=running_sum("demanded", WindowFrame.BEFORE),
        larger_claims=running_count(WindowFrame.AFTER),
    )
    return (
        ranked.selectExpr(
            "product_id",
            "greatest(supply, 0) - smaller AS rest",
            "larger_claims + 1 AS n",
        )
        .filter("rest >= 0")
        .groupBy("product_id")
        .agg(expr("max(struct(rest DIV n AS level, rest % n AS odd_units)) AS best"))
        .select("product_id", "best.*")
    )
