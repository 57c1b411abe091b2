"""Quarantine order lines with an unknown reseller or product, and replay them once the master data arrives.

Orders often arrive before their master data. The other plans skip orders that already have lines,
so a line they reject is never loaded. Here every feed row is either quarantined or has a lineage record
linking it to its order line, so a row can be added to its order at any later time, and only once.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit

from stockflow.functions.emails import email_compact
from stockflow.operators.columns import union_by_name
from stockflow.operators.joins import flag_parent_exists
from stockflow.operators.ordering import number_rows
from stockflow.plans import steps
from stockflow.quality.screening import REASON_COLUMN, accepted, filter_rejected
from stockflow.schema import (
    LINES,
    MOVEMENTS,
    ORDER_COLUMNS,
    ORDERS,
    PRODUCTS,
    RESELLERS,
    TableSpec,
)
from stockflow.session import run_parallel
from stockflow.storage import checkpoint
from stockflow.transforms import ledger, orders
from stockflow.transforms.master_data import conform_master_data
from stockflow.warehouse.loads import append_new_keys
from stockflow.warehouse.store import (
    Tables,
    Transaction,
    Warehouse,
    collect_distinct_months,
)
from stockflow.warehouse.upkeep import next_movement_id

log = logging.getLogger(__name__)

_SOURCE_ROW_KEY = ["source_file", "source_row"]
_LINEAGE_COLUMNS = {
    "feed_pos": "bigint",
    "source_file": "string",
    "source_row": "bigint",
    "first_reason": "string",
}

QUARANTINED_LINES = TableSpec(
    "HeldLines", {**_LINEAGE_COLUMNS, **ORDER_COLUMNS, REASON_COLUMN: "string"}
)
LINE_LINEAGE = TableSpec(
    "LineOrigins", {**_LINEAGE_COLUMNS, ORDERS.key: "bigint", LINES.key: "bigint"}
)


def load_or_quarantine(
    spark: SparkSession,
    feed_path: str,
    target: str,
    strictness: steps.Strictness = steps.Strictness(),
) -> None:
    """Load valid feed rows, post them to the ledger and quarantine the rest. Already processed rows are skipped."""
    with Warehouse(spark, target).transaction() as tables:
        tables.ensure(
            RESELLERS,
            PRODUCTS,
            ORDERS,
            LINES,
            MOVEMENTS,
            QUARANTINED_LINES,
            LINE_LINEAGE,
        )
        flagged_df = _flag_invalid_lines(
            tables, _get_unprocessed_rows(tables, strictness.feed(tables, feed_path))
        )
        flagged_df = flagged_df.withColumn("first_reason", col(REASON_COLUMN))
        _, quarantined_count = run_parallel(
            spark,
            lambda: _load(tables, accepted(flagged_df)),
            lambda: tables.append(
                QUARANTINED_LINES.name,
                QUARANTINED_LINES.conform(filter_rejected(flagged_df)),
            ),
        )
    log.info("%d rows are held", quarantined_count)


def retry_quarantined(
    spark: SparkSession, source: str, target: str
) -> dict[tuple[str, str], int]:
    """Append new resellers and products from the source, then load the quarantined rows that are now valid.

    Returns row counts by outcome and reason: the previous reason if ``recovered``, the current one if still ``held``.
    """
    master_data = conform_master_data(steps.read_source(spark, source), email_compact)
    with Warehouse(spark, target).transaction() as tables:
        quarantined_df = tables.read(QUARANTINED_LINES).withColumnRenamed(
            REASON_COLUMN, "last_reason"
        )
        steps.load_each(tables, append_new_keys, (RESELLERS, PRODUCTS), master_data)
        flagged_df = _flag_invalid_lines(tables, quarantined_df)
        if not flagged_df.filter(f"NOT ({REASON_COLUMN} <=> last_reason)").isEmpty():
            run_parallel(
                spark,
                lambda: _load(tables, accepted(flagged_df)),
                lambda: tables.replace(
                    QUARANTINED_LINES.name,
                    QUARANTINED_LINES.conform(filter_rejected(flagged_df)),
                ),
            )
    outcome = expr(f"if({REASON_COLUMN} IS NULL, 'recovered', 'held')")
    totals = (
        flagged_df.groupBy(outcome, coalesce(REASON_COLUMN, "last_reason"))
        .count()
        .collect()
    )
    counts = {
        (outcome, reason): row_count for outcome, reason, row_count in sorted(totals)
    }
    log.info("rows by outcome and reason: %s", counts)
    return counts


def get_feed_outcomes(tables: Tables) -> DataFrame:
    """Return each feed row's outcome: ``loaded`` on the first attempt, ``recovered`` on a retry, or still ``held``."""
    loaded_df = tables.read(LINE_LINEAGE).withColumn(
        "outcome", expr("if(first_reason IS NULL, 'loaded', 'recovered')")
    )
    quarantined_df = tables.read(QUARANTINED_LINES).withColumns(
        {"outcome": lit("held"), "second_reason": col(REASON_COLUMN)}
    )
    return union_by_name([loaded_df, quarantined_df]).select(
        "feed_pos", "outcome", "first_reason", "second_reason", ORDERS.key, LINES.key
    )


def _get_unprocessed_rows(tables: Tables, feed_df: DataFrame) -> DataFrame:
    """Return the unprocessed feed rows, with ``feed_pos`` offset to follow all earlier feeds."""
    tracking_specs = [
        spec for spec in (QUARANTINED_LINES, LINE_LINEAGE) if tables.paths(spec.name)
    ]
    if not tracking_specs:
        return feed_df
    new_df = checkpoint(
        feed_df.join(
            union_by_name(
                tables.read(spec).select(*_SOURCE_ROW_KEY) for spec in tracking_specs
            ),
            _SOURCE_ROW_KEY,
            "left_anti",
        )
    )
    next_pos = max(map(tables.next_id, tracking_specs))
    min_pos = new_df.agg(F.min("feed_pos")).first()[0] or 0
    return new_df.withColumn("feed_pos", col("feed_pos") + max(next_pos - min_pos, 0))


def _flag_invalid_lines(tables: Tables, df: DataFrame) -> DataFrame:
    parent_keys = steps.line_parents(tables)
    flagged_df = flag_parent_exists(
        df, "revendeur_id", parent_keys[RESELLERS.key], "reseller_known"
    )
    flagged_df = flag_parent_exists(
        flagged_df, "product_id", parent_keys[PRODUCTS.key], "product_known"
    )
    required_columns = (
        "numero_commande",
        "commande_date",
        "revendeur_id",
        "product_id",
        "quantity",
    )
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in required_columns)
    reason_expr = f"""CASE WHEN {is_incomplete} THEN 'incomplete'
                      WHEN NOT reseller_known THEN 'unknown_reseller'
                      WHEN NOT product_known THEN 'unknown_product' END AS {REASON_COLUMN}"""
    return checkpoint(flagged_df.selectExpr(*df.columns, reason_expr))


def _load(tables: Transaction, df: DataFrame) -> None:
    """Append each row as an order line, creating any missing order headers, and post it to the ledger."""
    lines = orders.feed_lines(df)
    join_keys = list(orders.ORDER_DAY_KEY)
    incoming_headers = checkpoint(orders.get_first_headers(lines, join_keys))
    existing_orders = orders.with_order_day(
        tables.read(ORDERS, collect_distinct_months(incoming_headers, "order_day"))
    )
    joined_headers = checkpoint(
        incoming_headers.join(
            existing_orders.groupBy(*join_keys).agg(
                F.min(ORDERS.key).alias(ORDERS.key)
            ),
            join_keys,
            "left",
        )
    )
    new_headers = number_rows(
        joined_headers.filter(isnull(ORDERS.key)),
        orders.ARRIVAL_ORDER_COLUMNS,
        ORDERS.key,
        tables.next_id(ORDERS),
    )
    lines_with_order_id = orders.with_order_id(
        lines,
        new_headers.unionByName(joined_headers.filter(isnotnull(ORDERS.key))),
        join_keys,
        "inner",
    )
    first_line_id = tables.next_id(LINES)
    numbered_lines = number_rows(
        lines_with_order_id, orders.ARRIVAL_ORDER_COLUMNS, LINES.key, first_line_id
    )
    movements = ledger.build_outflows(
        numbered_lines, col(LINES.key) + (next_movement_id(tables) - first_line_id)
    )
    run_parallel(
        tables.spark,
        lambda: tables.append(ORDERS.name, ORDERS.conform(new_headers)),
        lambda: tables.append(LINES.name, LINES.conform(numbered_lines)),
        lambda: tables.append(MOVEMENTS.name, movements),
        lambda: tables.append(LINE_LINEAGE.name, LINE_LINEAGE.conform(numbered_lines)),
    )
