"""Streaming ingestion of order files into the orders, lines and ledger tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from stockflow.functions.dates import DateFormats
from stockflow.operators.columns import union_by_name
from stockflow.operators.dedupe import deduplicate_keep_first
from stockflow.operators.joins import join_aggregate
from stockflow.operators.ordering import number_rows
from stockflow.quality.screening import (
    REASON_COLUMN,
    REJECTED_LINES,
    REJECTED_RECORDS,
    accepted,
    filter_rejected,
    with_rejection_reason,
)
from stockflow.schema import LINES, MOVEMENTS, ORDER_FEED_SCHEMA, ORDERS
from stockflow.session import run_parallel_by_name
from stockflow.sources.csv_files import CsvFiles
from stockflow.sources.feeds import as_feed
from stockflow.sources.order_files import (
    filter_valid_records,
    cast_records,
    filter_malformed_records,
)
from stockflow.storage import checkpoint
from stockflow.streaming.runner import run_stream
from stockflow.streaming.uploads import LandingFolder, Uploads, run_on_uploads
from stockflow.transforms import ledger, orders
from stockflow.warehouse.store import (
    Tables,
    Transaction,
    Warehouse,
    collect_distinct_months,
)
from stockflow.warehouse.upkeep import next_movement_id

_ORDERS_WITH_SOURCE = ORDERS.extended(source_file="string")
_FILE_ORDER_KEY = (*orders.ORDER_DAY_KEY, "source_file")


def ingest_orders(
    arrivals: Uploads,
    resellers: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    watch: str | None = None,
    dates: DateFormats = DateFormats(),
) -> DataFrame:
    """Load each order once, from the first file with valid lines for it, and return the stored orders.

    ``arrivals`` is either a stream of feed rows that never splits a file across batches, or raw
    uploads, whose timestamps are parsed with ``dates``. Orders are keyed by order number and calendar
    day. Rejected and skipped rows are stored with their rejection reasons.
    """
    parents = {
        "revendeur_id": resellers.select("revendeur_id"),
        "produit_id": products.select("product_id"),
    }
    with warehouse.transaction() as tables:
        tables.ensure(_ORDERS_WITH_SOURCE, LINES, MOVEMENTS)
    if isinstance(arrivals, LandingFolder) or "file_text" in arrivals.columns:
        run_on_uploads(
            arrivals, warehouse, "ingest", partial(_load_uploads, parents, dates), watch
        )
    else:
        run_stream(arrivals, warehouse, "ingest", partial(_load_batch, parents), watch)
    return _read_posted_orders(warehouse.tables())


def _load_batch(
    parents: dict[str, DataFrame], tables: Transaction, feed: DataFrame
) -> None:
    validated_lines = checkpoint(
        with_rejection_reason(orders.feed_lines(feed), ledger.POSTING_COLUMNS, parents)
    )
    headers = _build_new_order_headers(tables, validated_lines)
    reason = coalesce(
        REASON_COLUMN, when(col(ORDERS.key).isNull(), "order loaded before")
    )
    keyed_lines = checkpoint(
        orders.with_order_id(validated_lines, headers, _FILE_ORDER_KEY).withColumn(
            REASON_COLUMN, reason
        )
    )
    first_line_id = tables.next_id(LINES)
    lines = orders.assign_line_ids(
        accepted(keyed_lines), [ORDERS.key, *orders.ORDER_TIME_KEY], first_line_id
    )
    movements = ledger.build_outflows(
        lines, col(LINES.key) + (next_movement_id(tables) - first_line_id)
    )
    dfs_by_table = {
        ORDERS.name: _ORDERS_WITH_SOURCE.conform(headers),
        LINES.name: LINES.conform(lines),
        MOVEMENTS.name: movements,
        REJECTED_LINES: filter_rejected(keyed_lines).drop(ORDERS.key),
    }
    run_parallel_by_name(
        tables.spark,
        {name: partial(tables.append, name, df) for name, df in dfs_by_table.items()},
    )


def _load_uploads(
    parents: dict[str, DataFrame],
    dates: DateFormats,
    tables: Transaction,
    _: DataFrame,
    csv: CsvFiles,
) -> None:
    records = cast_records(csv, dates=dates)
    unclosed_quote_files = csv.files.filter("unclosed").selectExpr(
        "file_id", "file_path", f"'unclosed quote' AS {REASON_COLUMN}"
    )
    tables.append(
        REJECTED_RECORDS,
        union_by_name([filter_malformed_records(records), unclosed_quote_files]),
    )
    _load_batch(
        parents,
        tables,
        as_feed(filter_valid_records(records)).select(*ORDER_FEED_SCHEMA),
    )


def _build_new_order_headers(tables: Tables, validated_lines: DataFrame) -> DataFrame:
    """Build headers with ids for orders not yet stored, each from the earliest file with accepted lines for it."""
    file_positions = validated_lines.groupBy("source_file").agg(
        F.min("feed_pos").alias("file_pos")
    )
    header_versions = join_aggregate(
        orders.get_first_headers(accepted(validated_lines), _FILE_ORDER_KEY),
        file_positions,
        ["source_file"],
    )
    new_headers = deduplicate_keep_first(
        header_versions, orders.ORDER_DAY_KEY, "file_pos"
    )
    if tables.paths(ORDERS.name):
        existing_orders = orders.with_order_day(
            tables.read(ORDERS, collect_distinct_months(validated_lines, "order_day"))
        )
        new_headers = new_headers.join(
            existing_orders.select(*orders.ORDER_DAY_KEY).distinct(),
            list(orders.ORDER_DAY_KEY),
            "left_anti",
        )
    return number_rows(
        new_headers, orders.ARRIVAL_ORDER_COLUMNS, ORDERS.key, tables.next_id(ORDERS)
    )


def _read_posted_orders(tables: Tables) -> DataFrame:
    line_counts = (
        tables.read(LINES).groupBy(ORDERS.key).agg(count("*").alias("line_count"))
    )
    outflow_totals = (
        tables.read(MOVEMENTS)
        .groupBy(ORDERS.key)
        .agg(F.sum("quantite").alias("total_sorties"))
    )
    return (
        orders.with_order_day(tables.read(ORDERS))
        .join(line_counts.join(outflow_totals, ORDERS.key), ORDERS.key)
        .select(
            *orders.ORDER_DAY_KEY,
            ORDERS.key,
            "source_file",
            "date_commande",
            "revendeur_id",
            "line_count",
            "total_sorties",
        )
    )
