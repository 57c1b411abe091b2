"""Build the two stock change datasets: the signed ledger and the unsigned event log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from stockflow.operators.columns import union_by_name
from stockflow.operators.joins import join_aggregate
from stockflow.operators.ordering import number_rows
from stockflow.schema import INFLOW, MOVEMENTS, OUTFLOW, TIMESTAMP_TYPE
from stockflow.session import run_parallel
from stockflow.transforms.orders import (
    ORDER_DAY_KEY,
    ORDER_TIME_KEY,
    assign_line_ids,
    assign_order_ids,
    with_order_id,
)

ORDER_PREFIX = "CMD-"
PRODUCTION_PREFIX = "PROD-"
CORRECTION_REFERENCE = "CORRECTION"

# Columns required to store an order line and post it to the ledger under the strict schema.
POSTING_COLUMNS = (
    "numero_commande",
    "date_commande",
    "quantite",
    "revendeur_id",
    "produit_id",
)

RECEPTION_EVENT = "reception"
ORDER_EVENT = "commande"


def production_reference() -> Column:
    return concat(lit(PRODUCTION_PREFIX), col("production_id").cast("string"))


def build_outflows(lines: DataFrame, movement_id: Column) -> DataFrame:
    """Build one outflow per order line, regardless of the sign of the line's quantity."""
    return lines.withColumn("mouvement_id", movement_id).selectExpr(
        "mouvement_id",
        "produit_id",
        f"'{OUTFLOW}' AS type_mouvement",
        "-abs(quantite) AS quantite",
        "date_commande AS date_mouvement",
        f"'{ORDER_PREFIX}' || numero_commande AS reference",
        "commande_id",
    )


def build_inflows(productions: DataFrame, movement_id: Column) -> DataFrame:
    """Build one inflow per restock, timestamped at midnight on its production date."""
    productions_with_ids = productions.withColumns(
        {"mouvement_id": movement_id, "reference": production_reference()}
    )
    return productions_with_ids.selectExpr(
        "mouvement_id",
        "product_id AS produit_id",
        f"'{INFLOW}' AS type_mouvement",
        "abs(quantite_produite) AS quantite",
        f"CAST(date_production AS {TIMESTAMP_TYPE}) AS date_mouvement",
        "reference",
        "CAST(NULL AS bigint) AS commande_id",
    )


def build_stock_movements(
    lines: DataFrame,
    productions: DataFrame | None = None,
    position: str = "feed_pos",
    start: int = 1,
) -> DataFrame:
    """Build the signed ledger with consecutive ids: order lines by ``position``, then restocks by id."""
    movement_dfs = [build_outflows(lines, col(position))]
    if productions is not None:
        movement_dfs.append(build_inflows(productions, col("production_id")))
    movements = union_by_name(
        df.withColumn("side", lit(index)) for index, df in enumerate(movement_dfs)
    )
    with_position = movements.withColumnRenamed("mouvement_id", "position")
    return MOVEMENTS.conform(
        number_rows(with_position, ["side", "position"], "mouvement_id", start)
    )


def build_feed_movements(
    lines: DataFrame, productions: DataFrame, key: Sequence[str] = ORDER_DAY_KEY
) -> DataFrame:
    """Build the ledger like :func:`build_stock_movements`, also assigning order ids by first appearance.

    Row numbering samples its input and so scans it twice, which is why order ids are joined afterwards.
    """
    order_ids, numbered_lines, numbered_productions, line_count = run_parallel(
        lines.sparkSession,
        lambda: assign_order_ids(lines, key),
        lambda: assign_line_ids(lines, list(dict.fromkeys([*key, *ORDER_TIME_KEY]))),
        lambda: number_rows(productions, ["production_id"], "lot"),
        lines.count,
    )
    outflows = build_outflows(
        with_order_id(numbered_lines, order_ids, key), col("ligne_id")
    )
    return MOVEMENTS.conform(
        union_by_name(
            [outflows, build_inflows(numbered_productions, col("lot") + line_count)]
        )
    )


def net_of_reversals(movements: DataFrame) -> DataFrame:
    """Return the ledger with reversals netted against the outflows they correct.

    Required by analyses that identify restocks by their sign. Outflows and reversals for the same
    order and product are aggregated into one movement with the earliest id and date. A reversal whose
    outflow has been archived is retained, since those units do return to stock in the open period.
    """
    line_key = ["commande_id", "produit_id"]
    reversals = movements.filter(
        (col("reference") == CORRECTION_REFERENCE) & (col("quantite") > 0)
    )
    reversed_keys = reversals.select(*line_key).distinct()
    min_exprs = [
        F.min(name).alias(name)
        for name in movements.columns
        if name not in (*line_key, "quantite")
    ]
    reversed_groups = join_aggregate(
        movements, reversed_keys, line_key, "left_semi"
    ).groupBy(*line_key)
    return union_by_name(
        [
            join_aggregate(movements, reversed_keys, line_key, "left_anti"),
            reversed_groups.agg(F.sum("quantite").alias("quantite"), *min_exprs),
        ]
    )


def build_stock_events(
    keyed_feed: DataFrame,
    productions: DataFrame,
    row_id: str = "feed_pos",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union receptions and orders into an event log, leaving their quantities unchanged.

    An event is identified by its type, its ``source_file`` (null for a reception) and ``source_id``,
    which for an order is the feed's ``row_id`` column. Orders also retain the ``keep`` columns.
    """
    receptions = productions.selectExpr(
        f"'{RECEPTION_EVENT}' AS event_type",
        "production_id AS source_id",
        f"CAST(date_production AS {TIMESTAMP_TYPE}) AS event_date",
        "product_id AS produit_id",
        "quantite_produite AS quantite",
    )
    orders = keyed_feed.selectExpr(
        f"'{ORDER_EVENT}' AS event_type",
        f"{row_id} AS source_id",
        "date_commande AS event_date",
        "produit_id",
        "quantite",
        "source_file",
        *keep,
    )
    return union_by_name([receptions, orders])
