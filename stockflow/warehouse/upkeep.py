"""Maintenance jobs that repair, archive and compact warehouse tables."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from stockflow.operators.columns import filled, union_by_name
from stockflow.operators.joins import join_aggregate
from stockflow.operators.ordering import number_rows
from stockflow.quality.reconcile import reconcile_ledger
from stockflow.quality.screening import (
    REASON_COLUMN,
    accepted,
    quarantine,
    filter_rejected,
    with_rejection_reason,
)
from stockflow.schema import (
    INFLOW,
    LINES,
    MOVEMENTS,
    ORDERS,
    OUTFLOW,
    PRODUCTIONS,
    TIMESTAMP_TYPE,
)
from stockflow.session import run_parallel_by_name, run_parallel
from stockflow.storage import checkpoint
from stockflow.transforms import ledger
from stockflow.warehouse.live import list_live_tables
from stockflow.warehouse.store import Tables, Warehouse

log = logging.getLogger(__name__)

LEDGER_ARCHIVE = replace(MOVEMENTS, name="MouvementsArchives")
ARCHIVED_OPENINGS_TABLE = "OuverturesArchives"
CLOSED_PERIODS_TABLE = "ClosedPeriods"
UNBOOKABLE_ROWS_TABLE = "UnbookableRows"

OPENING_REFERENCE = "OUVERTURE"


def repair_productions(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Deduplicate production records by id after loads that inserted them more than once.

    ``source_df`` is the source of truth and uses the warehouse's column names. An id missing from it
    keeps its most frequent stored version; ties go to the smallest, with nulls last. Returns the
    repaired rows with the number of ``copies`` and ``versions`` that each id had.
    """
    value_columns = [name for name in PRODUCTIONS.columns if name != PRODUCTIONS.key]
    tiebreak_sql = ", ".join(f"{name} IS NULL, {name}" for name in value_columns)
    with warehouse.transaction() as txn:
        most_frequent_df = (
            txn.read(PRODUCTIONS)
            .groupBy(*PRODUCTIONS.columns)
            .agg(count("*").alias("votes"))
            .groupBy(PRODUCTIONS.key)
            .agg(
                min_by(
                    struct(*value_columns), expr(f"struct(-votes, {tiebreak_sql})")
                ).alias("voted"),
                F.sum("votes").alias("copies"),
                count("*").alias("versions"),
            )
        )
        source_values_df = PRODUCTIONS.conform(source_df).select(
            PRODUCTIONS.key, struct(*value_columns).alias("truth")
        )
        repaired_df = checkpoint(
            most_frequent_df.join(source_values_df, PRODUCTIONS.key, "left")
            .withColumn("chosen", coalesce("truth", "voted"))
            .select(PRODUCTIONS.key, "chosen.*", "copies", "versions")
        )
        txn.replace(PRODUCTIONS.name, PRODUCTIONS.conform(repaired_df))
    return repaired_df


def close_ledger_period(warehouse: Warehouse, cutoff: datetime) -> int:
    """Archive the movements before ``cutoff`` and carry each product's balance forward.

    The opening balance reuses the product's highest archived id, so ids stay unique. Opening balances
    from an earlier close are not real movements and are archived in a separate table. All tables are
    committed atomically. Returns the number of rows removed from the ledger.
    """
    opening_time = lit(cutoff.isoformat()).cast(TIMESTAMP_TYPE)
    is_before_cutoff = col("date_mouvement") < opening_time
    with warehouse.transaction() as txn:
        movements_df = txn.read(MOVEMENTS)
        is_opening_balance = col("reference").eqNullSafe(OPENING_REFERENCE) & lit(
            CLOSED_PERIODS_TABLE in txn
        )
        archived_count = txn.append(
            LEDGER_ARCHIVE.name,
            movements_df.filter(is_before_cutoff & ~is_opening_balance),
        )
        archived_count += txn.append(
            ARCHIVED_OPENINGS_TABLE,
            movements_df.filter(is_before_cutoff & is_opening_balance),
        )
        if archived_count:
            txn.append(
                CLOSED_PERIODS_TABLE,
                txn.spark.range(1).select(opening_time.alias("cutoff")),
            )
            opening_balances_df = (
                movements_df.filter(is_before_cutoff)
                .groupBy("produit_id")
                .agg(
                    F.max("mouvement_id").alias("mouvement_id"),
                    F.sum("quantite").alias("quantite"),
                )
                .filter("quantite != 0")
                .withColumns(
                    {
                        "type_mouvement": when(col("quantite") > 0, INFLOW).otherwise(
                            OUTFLOW
                        ),
                        "date_mouvement": opening_time,
                        "reference": lit(OPENING_REFERENCE),
                    }
                )
            )
            current_df = movements_df.filter(
                ~is_before_cutoff | is_before_cutoff.isNull()
            )
            txn.replace(
                MOVEMENTS.name,
                current_df.unionByName(MOVEMENTS.conform(opening_balances_df)),
            )
    log.info("archived %d movements dated before %s", archived_count, cutoff)
    return archived_count


def read_ledger_with_archive(snapshot: Tables) -> DataFrame:
    """Union the ledger with its archive, so that movements in closed periods are not posted again."""
    return union_by_name(
        snapshot.read(spec)
        for spec in (MOVEMENTS, LEDGER_ARCHIVE)
        if spec.name in snapshot
    )


def next_movement_id(snapshot: Tables) -> int:
    return max(
        snapshot.next_id(spec)
        for spec in (MOVEMENTS, LEDGER_ARCHIVE)
        if spec.name in snapshot
    )


def resume_stopped_load(warehouse: Warehouse) -> DataFrame:
    """Backfill and return movements for stored orders and production records that have none yet.

    Rows missing a required value are quarantined in a separate table with their rejection reason.
    """
    with warehouse.transaction() as txn:
        txn.ensure(MOVEMENTS)
        lines_df, productions_df, start_id = run_parallel(
            txn.spark,
            lambda: checkpoint(
                with_rejection_reason(
                    _find_unbooked_lines(txn),
                    ["produit_id", "quantite", "date_commande"],
                )
            ),
            lambda: checkpoint(
                with_rejection_reason(
                    _find_unbooked_productions(txn), ["complete_version"]
                )
            ),
            lambda: next_movement_id(txn),
        )
        valid_productions_df = accepted(productions_df).select(
            "production_id", "complete_version.*"
        )
        movements_df = ledger.build_stock_movements(
            accepted(lines_df),
            valid_productions_df,
            position="ligne_id",
            start=start_id,
        )
        rejected_df = union_by_name(
            filter_rejected(df).selectExpr(
                f"'{spec.name}' AS table_name", f"{spec.key} AS row_id", REASON_COLUMN
            )
            for spec, df in ((LINES, lines_df), (PRODUCTIONS, productions_df))
        )
        posted_count, _ = run_parallel(
            txn.spark,
            lambda: txn.append(MOVEMENTS.name, movements_df),
            lambda: quarantine(txn, UNBOOKABLE_ROWS_TABLE, rejected_df),
        )
    log.info("booked %d movements", posted_count)
    return movements_df


def correct_ledger(warehouse: Warehouse) -> DataFrame:
    """Post a correction wherever an order's outflow differs from its lines, and return the corrections.

    This fixes individual lines that were posted twice or not at all, without modifying existing movements.
    A correction uses its order's date, or the start of the open period if that is later. Missing or
    undated orders are skipped. A correction that returns units to stock does not count as a restock;
    see :func:`~stockflow.transforms.ledger.net_of_reversals`.
    """
    with warehouse.transaction() as txn:
        txn.ensure(MOVEMENTS)
        open_period_start = lit(None)
        if CLOSED_PERIODS_TABLE in txn:
            open_period_start = (
                txn.read(CLOSED_PERIODS_TABLE).agg(F.max("cutoff")).scalar()
            )
        differences_df = reconcile_ledger(
            txn.read(LINES), read_ledger_with_archive(txn)
        )
        dated_df = differences_df.join(
            filled(txn.read(ORDERS), "date_commande"), "commande_id"
        ).selectExpr(
            "produit_id",
            f"'{OUTFLOW}' AS type_mouvement",
            "-difference AS quantite",
            "date_commande AS date_mouvement",
            f"'{ledger.CORRECTION_REFERENCE}' AS reference",
            "commande_id",
        )
        dated_df = dated_df.withColumn(
            "date_mouvement", greatest("date_mouvement", open_period_start)
        )
        sort_columns = ["commande_id", "produit_id"]
        corrections_df = MOVEMENTS.conform(
            number_rows(dated_df, sort_columns, MOVEMENTS.key, next_movement_id(txn))
        )
        log.info("booked %d corrections", txn.append(MOVEMENTS.name, corrections_df))
    return corrections_df


def compact(warehouse: Warehouse, max_writes: int = 64) -> list[str]:
    """Compact tables fragmented across more than ``max_writes`` writes and return their names."""
    with warehouse.transaction() as txn:
        fragmented_tables = [
            name for name in txn.names() if txn.write_count(name) > max_writes
        ]
        rewrite_tasks = {
            name: partial(txn.replace, name, txn.read(name))
            for name in fragmented_tables
        }
        live_tables = [
            table
            for table in list_live_tables(txn)
            if table.changes.name in fragmented_tables
        ]
        rewrite_tasks |= {
            table.changes.name: partial(table.compact, txn) for table in live_tables
        }
        log.info("compacted %s", run_parallel_by_name(txn.spark, rewrite_tasks))
    return fragmented_tables


def _find_unbooked_lines(snapshot: Tables) -> DataFrame:
    posted_orders_df = (
        filled(read_ledger_with_archive(snapshot), "commande_id")
        .select("commande_id")
        .distinct()
    )
    lines_df = join_aggregate(
        snapshot.read(LINES), posted_orders_df, ["commande_id"], "left_anti"
    )
    return lines_df.join(snapshot.read(ORDERS), "commande_id", "left")


def _find_unbooked_productions(snapshot: Tables) -> DataFrame:
    """Return each production id missing from the ledger with its smallest complete version, or null if none."""
    posted_references_df = (
        read_ledger_with_archive(snapshot)
        .filter(col("reference").startswith(ledger.PRODUCTION_PREFIX))
        .select("reference")
        .distinct()
    )
    complete_version_sql = """min(struct(date_production, product_id, quantite_produite)) FILTER (
        WHERE date_production IS NOT NULL AND product_id IS NOT NULL
          AND quantite_produite IS NOT NULL) AS complete_version"""
    return (
        snapshot.read(PRODUCTIONS)
        .groupBy("production_id")
        .agg(expr(complete_version_sql))
        .join(
            posted_references_df,
            ledger.production_reference() == col("reference"),
            "left_anti",
        )
    )
