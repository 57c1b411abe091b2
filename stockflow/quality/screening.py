"""Split rows into accepted and rejected, and quarantine the rejected rows with their rejection reason."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stockflow.operators.joins import flag_parent_exists, join_null_safe
from stockflow.warehouse.store import Transaction

log = logging.getLogger(__name__)

REASON_COLUMN = "reason"

REJECTED_LINES = "RejectedLines"
REJECTED_PRODUCTIONS = "RejectedProductions"
REJECTED_RECORDS = "RejectedRecords"

# These columns depend on which other files a run reads, so they are excluded from the deduplication key.
_INGESTION_COLUMNS = {"feed_pos", "file_id", "received_at"}


def with_rejection_reason(
    df: DataFrame,
    required_columns: Sequence[str] = (),
    parent_keys_by_column: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a ``reason`` column with the first check that each row fails, or null if the row is valid.

    A null in one of the ``required_columns`` gives ``missing <column>``. A foreign key value with
    no match in ``parent_keys_by_column`` gives ``unknown <column>``.
    """
    flagged_df = df
    when_clauses = [
        f"WHEN {column} IS NULL THEN 'missing {column}'" for column in required_columns
    ]
    for column, parent_keys in (parent_keys_by_column or {}).items():
        flagged_df = flag_parent_exists(
            flagged_df, column, parent_keys, f"_known_{column}"
        )
        when_clauses.append(
            f"WHEN {column} IS NOT NULL AND NOT _known_{column} THEN 'unknown {column}'"
        )
    return flagged_df.selectExpr(
        *df.columns, f"CASE {' '.join(when_clauses)} END AS {REASON_COLUMN}"
    )


def accepted(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter(f"{REASON_COLUMN} IS NULL").drop(REASON_COLUMN)


def filter_rejected(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter(f"{REASON_COLUMN} IS NOT NULL")


def quarantine(tables: Transaction, table_name: str, df: DataFrame) -> int:
    """Append rejected rows to a quarantine table for inspection, skipping those an earlier run already stored."""
    if tables.paths(table_name):
        existing_df = tables.read(table_name)
        join_keys = sorted(
            (set(df.columns) & set(existing_df.columns)) - _INGESTION_COLUMNS
        )
        df = join_null_safe(df, existing_df.select(*join_keys), join_keys, "left_anti")
    row_count = tables.append(table_name, df)
    log.info("%s: %d rows set aside", table_name, row_count)
    return row_count
