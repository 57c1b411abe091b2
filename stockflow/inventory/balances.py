"""Point-in-time stock balances per product.

Daily and monthly aggregates use regular windows, since the calendar bounds their size. Windows over
individual movements use :mod:`stockflow.operators.ordering`, which splits up skewed product histories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    to_date,
    try_divide,
)

from stockflow.functions.measures import Thresholds, line_amount, month_start, total
from stockflow.operators.columns import filled, union_by_name
from stockflow.operators.ordering import (
    WindowFrame,
    running_max,
    running_sum,
    with_running_totals,
)
from stockflow.storage import checkpoint


def running_balance(
    movements: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the product's stock level and status after each movement, accumulated by date and id."""
    return with_running_totals(
        movements.select("mouvement_id", "produit_id", "date_mouvement", "quantite"),
        ["produit_id"],
        ["date_mouvement", "mouvement_id"],
        stock_after=running_sum("quantite"),
    ).withColumn("statut_stock", thresholds.status(col("stock_after")))


def compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Compute ``inflow``, ``outflow`` and ``closing`` for each product and ``day`` with movements."""
    return (
        movements.groupBy("produit_id", to_date("date_mouvement").alias("day"))
        .agg(*_flow_aggregates())
        .withColumn("closing", _closing_balance("day"))
    )


def month_end_statement(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute opening stock, flows, closing stock and value for every product and ledger month."""
    monthly_flows = checkpoint(
        movements.groupBy(
            "produit_id", month_start("date_mouvement").alias("month_start")
        ).agg(*_flow_aggregates())
    )
    months = monthly_flows.agg(collect_set("month_start")).scalar()
    return (
        products.select("produit_id", "prix_unitaire", months.alias("months"))
        .select("produit_id", "prix_unitaire", explode("months").alias("month_start"))
        .join(monthly_flows, ["produit_id", "month_start"], "left")
        .fillna(0, ["inflow", "outflow"])
        .withColumn("closing", _closing_balance("month_start"))
        .select(
            "produit_id",
            "month_start",
            expr("closing - inflow - outflow AS opening"),
            "inflow",
            "outflow",
            "closing",
            line_amount("closing", "prix_unitaire").alias("closing_value"),
        )
    )


def turnover(movements: DataFrame) -> DataFrame:
    """Compute each product's inventory turnover, from its first movement to the end of the ledger.

    Each closing balance is weighted by the days until the next movement. Negative balances count as 0.
    """
    day_after_end = movements.agg(
        date_add(to_date(F.max("date_mouvement")), 1)
    ).scalar()
    next_day = lead("day").over(Window.partitionBy("produit_id").orderBy("day"))
    return (
        compute_daily_balances(movements)
        .withColumn("days", datediff(coalesce(next_day, day_after_end), "day"))
        .groupBy("produit_id")
        .agg(
            F.sum("days").alias("days_listed"),
            expr("sum(if(closing > 0, days, 0)) AS days_in_stock"),
            expr("-sum(outflow) AS units_out"),
            expr(
                "sum(double(greatest(closing, 0)) * days) / sum(days) AS average_stock"
            ),
        )
        .withColumn("turnover", try_divide("units_out", "average_stock"))
    )


def stock_at_order(
    lines: DataFrame, orders: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return the stock level and last restock time as of the order time, for each dated order line.

    The as-of join unions the lines into each product's timeline, before movements with the same
    timestamp, and reads the running totals. A range join would pair each line with the whole history.
    """
    order_events = filled(
        lines.join(orders, "commande_id"), "produit_id", "date_commande"
    ).selectExpr(
        "produit_id",
        "date_commande AS time",
        "false AS is_movement",
        "ligne_id AS id",
        "quantite",
    )
    movement_events = movements.selectExpr(
        "produit_id",
        "date_mouvement AS time",
        "true AS is_movement",
        "mouvement_id AS id",
        "quantite AS change",
    )
    timeline = with_running_totals(
        union_by_name([checkpoint(order_events), movement_events]),
        ["produit_id"],
        ["time", "is_movement", "id"],
        stock_before=running_sum("change"),
        last_restock=running_max(expr("if(change > 0, time, NULL)")),
    )
    return timeline.filter("NOT is_movement").selectExpr(
        "id AS ligne_id",
        "produit_id",
        "time AS date_commande",
        "stock_before",
        "last_restock",
        "quantite <= stock_before AS covered",
    )


def _flow_aggregates() -> list[Column]:
    units = col("quantite")
    return [
        total(units, where=units > 0).alias("inflow"),
        total(units, where=units < 0).alias("outflow"),
    ]


def _closing_balance(period_col: str) -> Column:
    return F.sum(expr("inflow + outflow")).over(
        WindowFrame.THROUGH.window(["produit_id"], [period_col])
    )
