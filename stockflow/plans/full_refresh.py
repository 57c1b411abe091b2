"""Full refresh: rebuild every table from master data and raw order files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stockflow.functions.emails import email_compact
from stockflow.operators.ordering import number_rows
from stockflow.plans import steps
from stockflow.quality.screening import (
    REASON_COLUMN,
    REJECTED_RECORDS,
    accepted,
    quarantine,
    filter_rejected,
    with_rejection_reason,
)
from stockflow.reports.exports import PRODUCTION_TOTALS
from stockflow.schema import LINES, MASTER_TABLES, ORDERS
from stockflow.session import run_parallel
from stockflow.sinks.csv_export import CsvExporter
from stockflow.sources.csv_files import open_csv_files
from stockflow.sources.order_files import (
    LINEAGE_COLUMNS,
    align_records,
    parse_leniently,
)
from stockflow.storage import checkpoint
from stockflow.transforms.master_data import conform_master_data
from stockflow.transforms.orders import ORDER_TIME_KEY, feed_lines, with_order_id
from stockflow.warehouse.loads import recreate
from stockflow.warehouse.store import Transaction, Warehouse

# The key uses the raw date string, so the same timestamp in two formats produces two orders. Dates
# with leading or trailing spaces are rejected.
_ORDER_KEY = ("numero_commande", "date_text", "revendeur_id")


def run(
    spark: SparkSession,
    locations: steps.Locations,
    declared: bool = True,
    strictness: steps.Strictness = steps.Strictness(),
) -> steps.JobResult:
    """Overwrite the six tables, export the production totals and report the loaded order lines.

    ``locations.feed`` contains raw order files. Numbers are parsed leniently and foreign keys are not
    validated; only records without an order number or a valid date are rejected. A table with empty
    input is left unchanged. If ``declared`` is False, the tables use the source's column types.
    """
    master_dfs = conform_master_data(
        steps.read_source(spark, locations.source, declared), email_compact
    )
    parsed_df = parse_leniently(
        align_records(open_csv_files(spark, locations.feed)), strictness.dates
    )
    warehouse = Warehouse(spark, locations.warehouse)
    load_fn = partial(recreate, declared=declared)
    with strictness.transaction(warehouse) as txn:
        master_counts, order_counts = run_parallel(
            spark,
            lambda: steps.load_each(txn, load_fn, MASTER_TABLES, master_dfs),
            lambda: steps.load_each(
                txn, load_fn, (ORDERS, LINES), _build_orders_and_lines(txn, parsed_df)
            ),
        )
    snapshot = warehouse.tables()
    totals_export = PRODUCTION_TOTALS.export(
        snapshot, CsvExporter(locations.exports, stamp="none")
    )
    report_df = (
        snapshot.read(LINES)
        .join(snapshot.read(ORDERS), ORDERS.key, "left")
        .select(
            LINES.key, *ORDERS.columns, "produit_id", "quantite", "prix_unitaire_vente"
        )
    )
    return steps.JobResult(
        report_df,
        master_counts | order_counts,
        outputs={PRODUCTION_TOTALS.name: totals_export.path},
    )


def _build_orders_and_lines(
    txn: Transaction, parsed_df: DataFrame
) -> dict[str, DataFrame]:
    records_df = feed_lines(parsed_df).withColumns(
        {
            "date_text": col("raw.commande_date"),
            "date_commande": expr(
                "if(raw.commande_date = trim(raw.commande_date), date_commande, NULL)"
            ),
        }
    )
    validated_df = checkpoint(with_rejection_reason(records_df, ORDER_TIME_KEY))
    rejected_df = filter_rejected(validated_df).select(
        *LINEAGE_COLUMNS, "raw.*", REASON_COLUMN
    )
    lines_df = accepted(validated_df).drop("raw")
    orders_df, numbered_lines_df, _ = run_parallel(
        txn.spark,
        lambda: number_rows(
            lines_df.select(*_ORDER_KEY, "date_commande").distinct(),
            _ORDER_KEY,
            ORDERS.key,
        ),
        lambda: number_rows(lines_df, ["file_id", "record_no"], LINES.key),
        lambda: quarantine(txn, REJECTED_RECORDS, rejected_df),
    )
    return {
        ORDERS.name: orders_df.select(*ORDERS.columns),
        LINES.name: with_order_id(numbered_lines_df, orders_df, _ORDER_KEY).select(
            *LINES.columns
        ),
    }
