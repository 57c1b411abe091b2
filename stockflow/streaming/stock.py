"""Streaming stock jobs: stock levels, status alerts, and demand after each restock."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stockflow.functions.measures import Thresholds, total
from stockflow.operators.columns import filled, union_by_name
from stockflow.operators.joins import join_aggregate
from stockflow.operators.ordering import running_sum, with_running_totals
from stockflow.schema import TIMESTAMP_TYPE, TableSpec
from stockflow.session import run_parallel
from stockflow.storage import checkpoint
from stockflow.streaming.runner import declare, run_stream
from stockflow.warehouse.live import ALERT_BALANCES, RESTOCK_DEMAND, STOCK_LEVELS
from stockflow.warehouse.store import Transaction, Warehouse, collect_distinct_months

STOCK_ALERTS = TableSpec(
    "StockAlerts",
    {
        "mouvement_id": "bigint",
        "produit_id": "bigint",
        "date_mouvement": TIMESTAMP_TYPE,
        "old_status": "string",
        "new_status": "string",
        "stock_after": "bigint",
    },
)

_RESTOCK_COLUMNS = {
    "production_id": "bigint",
    "product_id": "bigint",
    "date_production": "date",
    "line_count": "bigint",
    "units_ordered": "bigint",
}
_BALANCE_COLUMNS = {"produit_id": "bigint", "balance": "bigint", "last_id": "bigint"}
_DAILY_ORDERS = "RestockDemandDays"


def stock_levels(
    feed: DataFrame,
    productions: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = Thresholds(),
    watch: str | None = None,
) -> DataFrame:
    """Maintain the stock level of each known product from the order and restock streams."""
    changes = union_by_name(
        [
            filled(productions, "quantity").selectExpr(
                "product_id", "abs(quantity) AS inflow"
            ),
            filled(feed, "quantity").selectExpr(
                "product_id", "-abs(quantity) AS outflow", "commande_date"
            ),
        ]
    )
    stock = total("inflow") + total("outflow")
    levels = changes.groupBy(col("product_id").alias("produit_id")).agg(
        total("inflow").alias("total_entrees"),
        total("outflow").alias("total_sorties"),
        stock.alias("stock_actuel"),
        thresholds.status(stock).alias("statut_stock"),
        F.max("commande_date").alias("last_order"),
    )
    catalogue = products.selectExpr("product_id AS produit_id")

    # Join the catalogue after aggregating to one row per product, so best sellers do not cause skew.
    def upsert_batch(tables: Transaction, batch: DataFrame) -> None:
        STOCK_LEVELS.upsert(
            tables, checkpoint(batch).join(catalogue, "produit_id", "left_semi")
        )

    STOCK_LEVELS.declare(warehouse, dict(levels.dtypes))
    run_stream(levels, warehouse, STOCK_LEVELS.name, upsert_batch, watch)
    return STOCK_LEVELS.current(warehouse.tables())


def stock_alerts(
    movements: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = Thresholds(),
    watch: str | None = None,
) -> DataFrame:
    """Append an alert for every movement that changes its product's stock status.

    Files must arrive in posting order, or the job fails. Balances are stored in a table between
    batches, because per-key streaming state would send all of a hot product's rows to one task.
    """
    declare(warehouse, STOCK_ALERTS.name, STOCK_ALERTS.columns)
    ALERT_BALANCES.declare(warehouse, _BALANCE_COLUMNS)
    run_stream(
        movements,
        warehouse,
        STOCK_ALERTS.name,
        partial(_emit_stock_alerts, thresholds),
        watch,
    )
    return warehouse.read(STOCK_ALERTS)


def _emit_stock_alerts(
    thresholds: Thresholds, tables: Transaction, batch: DataFrame
) -> None:
    balances = ALERT_BALANCES.current(tables)
    movements = batch.select("mouvement_id", "produit_id", "date_mouvement", "quantite")
    stock_after = expr("nvl(balance, 0) + moved")

    def append_alerts() -> None:
        running_totals = with_running_totals(
            movements, ["produit_id"], ["mouvement_id"], moved=running_sum("quantite")
        )
        status_columns = {
            "old_status": thresholds.status(stock_after - col("quantite")),
            "new_status": thresholds.status(stock_after),
            "stock_after": stock_after,
        }
        movement_statuses = running_totals.join(
            balances, "produit_id", "left"
        ).withColumns(status_columns)
        tables.append(
            STOCK_ALERTS.name,
            STOCK_ALERTS.conform(movement_statuses.filter("old_status != new_status")),
        )

    def upsert_balances() -> None:
        last_id_expr = """if(first_new <= last_id, raise_error('movement ' || first_new || ' came out of order'),
                        last_new) AS last_id"""
        closing_balances = (
            movements.groupBy("produit_id")
            .agg(
                F.sum("quantite").alias("moved"),
                F.min("mouvement_id").alias("first_new"),
                F.max("mouvement_id").alias("last_new"),
            )
            .join(balances, "produit_id", "left")
            .select("produit_id", stock_after.alias("balance"), expr(last_id_expr))
        )
        ALERT_BALANCES.upsert(tables, closing_balances)

    run_parallel(tables.spark, append_alerts, upsert_balances)


def demand_after_restock(
    productions: DataFrame,
    feed: DataFrame,
    warehouse: Warehouse,
    days: int = 7,
    watch: str | None = None,
) -> DataFrame:
    """Maintain each restock's product demand over a window of ``days`` days, starting on the restock date.

    Without a watermark, a stream-stream join would keep every line in state indefinitely. Instead,
    lines are stored as totals per product and day, and each restock is joined to the days in its window.
    Both tables are partitioned by month, and a batch reads only the partitions around its own dates.
    """
    events = union_by_name(
        [
            productions.select("production_id", "product_id", "date_production"),
            filled(feed, "product_id", "commande_date")
            .filter("quantity > 0")
            .selectExpr("product_id", "to_date(commande_date) AS day", "quantity"),
        ]
    )
    RESTOCK_DEMAND.declare(warehouse, _RESTOCK_COLUMNS)
    run_stream(
        events, warehouse, RESTOCK_DEMAND.name, partial(_match_demand, days), watch
    )
    return RESTOCK_DEMAND.current(warehouse.tables())


def _match_demand(days: int, tables: Transaction, batch: DataFrame) -> None:
    restock_key = ["production_id", "product_id", "date_production"]
    agg_exprs = [
        total("line_count").alias("line_count"),
        total("units_ordered").alias("units_ordered"),
    ]
    batch_totals = checkpoint(
        batch.groupBy(*restock_key, "day").agg(
            count("*").alias("line_count"), F.sum("quantity").alias("units_ordered")
        )
    )
    new_demand = filled(batch_totals, "day").select(
        "product_id", "day", "line_count", "units_ordered"
    )
    tables.ensure(TableSpec(_DAILY_ORDERS, dict(new_demand.dtypes), by_month="day"))
    tables.append(_DAILY_ORDERS, new_demand)

    def explode_window_days(restocks: DataFrame) -> DataFrame:
        last_day = f"date_add(date_production, {days - 1})"
        return restocks.selectExpr(
            *restock_key, f"explode_outer(sequence(date_production, {last_day})) AS day"
        )

    lookback_days = (
        new_demand.select("day")
        .distinct()
        .selectExpr(f"explode(sequence(day - {days - 1}, day)) AS day")
    )
    candidate_restocks = RESTOCK_DEMAND.current(
        tables, collect_distinct_months(lookback_days, "day")
    )
    affected_restocks = join_aggregate(
        explode_window_days(candidate_restocks),
        new_demand,
        ["product_id", "day"],
        "left_semi",
    )
    restock_days = explode_window_days(
        checkpoint(
            filled(batch_totals, "production_id")
            .select(*restock_key)
            .union(affected_restocks.select(*restock_key))
            .distinct()
        )
    )
    daily_demand = (
        tables.read(_DAILY_ORDERS, collect_distinct_months(restock_days, "day"))
        .groupBy("product_id", "day")
        .agg(*agg_exprs)
    )
    restock_demand = (
        join_aggregate(restock_days, daily_demand, ["product_id", "day"], "left")
        .groupBy(*restock_key)
        .agg(*agg_exprs)
    )
    RESTOCK_DEMAND.upsert(tables, restock_demand)
