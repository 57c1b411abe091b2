"""Validated load: validate every batch, update the stock ledger, and export the stock status."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.functions.emails import email_dotted
from stockflow.operators.ordering import number_rows
from stockflow.plans import steps
from stockflow.quality.constraints import ValidationResult, validate
from stockflow.quality.screening import (
    REJECTED_LINES,
    REJECTED_PRODUCTIONS,
    accepted,
    quarantine,
    filter_rejected,
    with_rejection_reason,
)
from stockflow.reports.exports import STOCK_STATUS
from stockflow.reports.stock import alert_counts
from stockflow.schema import (
    CORE_TABLES,
    LINES,
    MOVEMENTS,
    ORDERS,
    PRODUCTIONS,
    PRODUCTS,
    REGIONS,
    RESELLERS,
    TableSpec,
)
from stockflow.session import run_parallel
from stockflow.storage import checkpoint
from stockflow.transforms import ledger
from stockflow.transforms.master_data import conform_master_data
from stockflow.transforms.orders import ORDER_DAY_KEY, ORDER_TIME_KEY, feed_lines
from stockflow.warehouse.loads import LoadCounts, report_load, filter_new_rows
from stockflow.warehouse.store import Transaction, Warehouse
from stockflow.warehouse.upkeep import next_movement_id

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    locations: steps.Locations,
    strictness: steps.Strictness = steps.Strictness(),
) -> steps.JobResult:
    """Load the seven tables, parents first, and post each new order line and production to the ledger once.

    Orders are keyed by order number and calendar day. Their IDs are assigned in order of first
    appearance, and each header is taken from the order's first line.
    """
    master_data = conform_master_data(
        steps.read_source(spark, locations.source), email_dotted
    )
    warehouse = Warehouse(spark, locations.warehouse)
    with strictness.transaction(warehouse) as tables:
        lines = feed_lines(strictness.feed(tables, locations.feed))
        tables.ensure(*CORE_TABLES, MOVEMENTS)
        load_counts = steps.load_each(
            tables, _validate_and_load, (REGIONS, RESELLERS, PRODUCTS), master_data
        )
        load_counts |= _load_facts(tables, master_data[PRODUCTIONS.name], lines)
    result = steps.back_up_and_report(
        warehouse, locations.exports, load_counts, STOCK_STATUS
    )
    log.info(
        "of %d products, %d are out of stock and %d low",
        *alert_counts(result.report).first()
    )
    return result


def _validate_batch(spec: TableSpec, batch: DataFrame) -> ValidationResult:
    return validate(batch, spec.name, spec.columns, spec.key)


def _validate_and_load(
    tables: Transaction, spec: TableSpec, batch: DataFrame
) -> LoadCounts:
    validation = _validate_batch(spec, batch)
    new_df = filter_new_rows(tables, spec, spec.conform(validation.rows))
    return report_load(
        spec.name,
        tables.append(spec.name, new_df),
        validation.row_count + validation.surplus_rows,
    )


def _load_productions(
    tables: Transaction, batch: DataFrame
) -> tuple[DataFrame, LoadCounts]:
    """Append the new, valid productions. Returns them with a zero-based ``lot`` number, plus the load counts."""
    validation = _validate_batch(PRODUCTIONS, batch)
    product_keys = tables.read(PRODUCTS).select(PRODUCTS.key)
    flagged_df = with_rejection_reason(
        validation.rows, list(PRODUCTIONS.columns), {"product_id": product_keys}
    )
    quarantine(tables, REJECTED_PRODUCTIONS, filter_rejected(flagged_df))
    lots = number_rows(
        filter_new_rows(tables, PRODUCTIONS, accepted(flagged_df)),
        [PRODUCTIONS.key],
        "lot",
        start=0,
    )
    inserted_count = tables.append(PRODUCTIONS.name, PRODUCTIONS.conform(lots))
    return lots, report_load(
        PRODUCTIONS.name, inserted_count, validation.row_count + validation.surplus_rows
    )


def _load_facts(
    tables: Transaction, productions: DataFrame, lines: DataFrame
) -> dict[str, LoadCounts]:
    flagged_df = checkpoint(
        with_rejection_reason(lines, ledger.POSTING_COLUMNS, steps.line_parents(tables))
    )
    new_orders, (lots, production_counts), _ = run_parallel(
        tables.spark,
        lambda: steps.new_orders(
            tables, accepted(flagged_df), ORDER_DAY_KEY, keep=ORDER_TIME_KEY
        ),
        lambda: _load_productions(tables, productions),
        lambda: quarantine(tables, REJECTED_LINES, filter_rejected(flagged_df)),
    )
    # Validate order numbers without cleaning them, or the next run would fail to match the stored orders.
    _, line_validation = run_parallel(
        tables.spark,
        lambda: _validate_batch(ORDERS, new_orders.headers),
        lambda: _validate_batch(LINES, new_orders.lines),
    )
    order_counts, movement_counts = run_parallel(
        tables.spark,
        lambda: steps.append_orders(tables, new_orders),
        lambda: _load_movements(tables, new_orders, line_validation.row_count, lots),
    )
    return {
        PRODUCTIONS.name: production_counts,
        **order_counts,
        MOVEMENTS.name: movement_counts,
    }


def _load_movements(
    tables: Transaction, new_orders: steps.NewOrders, line_count: int, lots: DataFrame
) -> LoadCounts:
    """Append the ledger movements. Line IDs and lot numbers are contiguous, so movement IDs need no extra sort."""
    first_movement_id = next_movement_id(tables)
    outflows = ledger.build_outflows(
        new_orders.lines,
        col(LINES.key) + (first_movement_id - new_orders.first_line_id),
    )
    inflows = ledger.build_inflows(lots, col("lot") + (first_movement_id + line_count))
    movements = outflows.unionByName(inflows)
    input_count = _validate_batch(MOVEMENTS, movements).row_count
    return report_load(
        MOVEMENTS.name, tables.append(MOVEMENTS.name, movements), input_count
    )
