"""Event log load for the channel whose feed provides its own order ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, to_json, xxhash64

from stockflow.operators.joins import join_null_safe
from stockflow.operators.ordering import number_rows
from stockflow.plans import steps
from stockflow.reports.exports import (
    DATED_ORDER_LINES,
    PRODUCTION_LIST,
    STOCK_FROM_EVENTS,
)
from stockflow.schema import (
    CORE_TABLES,
    EVENTS,
    KEYED_ORDER_COLUMNS,
    LINES,
    ORDERS,
    PRODUCTIONS,
)
from stockflow.session import run_parallel
from stockflow.transforms.ledger import build_stock_events
from stockflow.transforms.master_data import conform_master_data
from stockflow.transforms.orders import ARRIVAL_ORDER_COLUMNS
from stockflow.warehouse.loads import LoadCounts, insert_ignore, report_load
from stockflow.warehouse.store import Transaction, Warehouse

_EVENT_KEY = ("event_type", "source_file", "source_id", "source_digest")


def run(
    spark: SparkSession,
    locations: steps.Locations,
    strictness: steps.Strictness = steps.Strictness(),
) -> steps.JobResult:
    """Load orders using the feed's ids, log every row as a stock event, and build reports from the log.

    A row is logged even if its order or line is skipped as an orphan. Rows already in the log are
    not loaded again, so reruns are idempotent. Rows are identified by file, row number and content
    hash, so file names can be reused. A missing feed is treated as empty.
    """
    master_dfs = conform_master_data(steps.read_source(spark, locations.source))
    warehouse = Warehouse(spark, locations.warehouse)
    with strictness.transaction(warehouse) as txn:
        feed_df = strictness.feed(
            txn, locations.feed, columns=KEYED_ORDER_COLUMNS, on_missing="empty"
        )
        row_json = to_json(
            array(*(col(name).cast("string") for name in KEYED_ORDER_COLUMNS))
        )
        feed_df = feed_df.withColumn("source_digest", xxhash64(row_json))
        events_df = build_stock_events(
            feed_df,
            master_dfs[PRODUCTIONS.name],
            row_id="source_row",
            keep=["source_digest"],
        )
        txn.ensure(*CORE_TABLES)
        existing_keys_df = (
            txn.read(EVENTS) if EVENTS in txn else events_df.limit(0)
        ).select(*_EVENT_KEY)
        processed_df = existing_keys_df.selectExpr(
            "source_file", "source_id AS source_row", "source_digest"
        )
        new_rows_df = join_null_safe(
            feed_df, processed_df, processed_df.columns, "left_anti"
        )
        load_counts, numbered_df, event_counts = run_parallel(
            spark,
            lambda: steps.insert_master_data(txn, master_dfs),
            lambda: number_rows(
                new_rows_df, ARRIVAL_ORDER_COLUMNS, LINES.key, txn.next_id(LINES)
            ),
            lambda: _append_events(txn, events_df, existing_keys_df),
        )
        lines_df = numbered_df.withColumnRenamed("prix_unitaire", "prix_unitaire_vente")
        load_counts[EVENTS] = event_counts
        load_counts[ORDERS.name] = insert_ignore(txn, ORDERS, lines_df, "feed_pos")
        load_counts[LINES.name] = insert_ignore(txn, LINES, lines_df)
    reports = (STOCK_FROM_EVENTS, PRODUCTION_LIST, DATED_ORDER_LINES)
    return steps.back_up_and_report(warehouse, locations.exports, load_counts, *reports)


def _append_events(
    txn: Transaction, events_df: DataFrame, existing_keys_df: DataFrame
) -> LoadCounts:
    inserted_count = txn.append(
        EVENTS, join_null_safe(events_df, existing_keys_df, _EVENT_KEY, "left_anti")
    )
    return report_load(EVENTS, inserted_count, events_df.count())
