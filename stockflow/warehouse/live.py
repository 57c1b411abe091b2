"""Merge-on-read tables that a stream keeps up to date by appending changed rows.

A batch neither reads nor rewrites stored data. Its rows are appended with the next ``change_no`` to a
regular changelog table named ``<name>Changes``, and readers take the latest row for each key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockflow.operators.dedupe import deduplicate_keep_first
from stockflow.schema import Columns, TableSpec
from stockflow.warehouse.store import Months, Tables, Transaction, Warehouse

# Compaction drops superseded rows once the changelog exceeds this many batches.
MAX_CHANGES = 100

_CHANGE_NUMBER_COLUMN = "change_no"


@dataclass(frozen=True)
class LiveTable:
    """A changelog-backed table with a null-safe ``key``. The ``by_month`` value, if any, must not change for a key."""

    name: str
    key: tuple[str, ...]
    by_month: str | None = None

    @property
    def changes(self) -> TableSpec:
        return TableSpec(
            f"{self.name}Changes",
            {_CHANGE_NUMBER_COLUMN: "bigint"},
            by_month=self.by_month,
        )

    def declare(self, warehouse: Warehouse, columns: Columns) -> None:
        """Create the table so that it can be read before the first batch arrives."""
        with warehouse.transaction() as tables:
            tables.ensure(self.changes.extended(**columns))

    def current(self, tables: Tables, months: Months | None = None) -> DataFrame:
        df = tables.read(self.changes, months)
        if tables.next_id(self.changes) > 2:
            df = deduplicate_keep_first(
                df.withColumn(_CHANGE_NUMBER_COLUMN, -col(_CHANGE_NUMBER_COLUMN)),
                self.key,
                _CHANGE_NUMBER_COLUMN,
            )
        return df.drop(_CHANGE_NUMBER_COLUMN)

    def upsert(self, tables: Transaction, updates: DataFrame) -> None:
        """Append rows that supersede earlier versions. ``updates`` must have one row per key."""
        change_number = tables.next_id(self.changes)
        tables.append(self.changes.name, _with_change_number(updates, change_number))
        if change_number > MAX_CHANGES:
            self.compact(tables)

    def compact(self, tables: Transaction) -> int:
        return tables.replace(
            self.changes.name, _with_change_number(self.current(tables), 1)
        )


def _with_change_number(df: DataFrame, number: int) -> DataFrame:
    return df.selectExpr(f"{number}L AS {_CHANGE_NUMBER_COLUMN}", "*")


SLIDING_DEMAND = LiveTable("SlidingDemand", ("product_id", "window_start"))
ORDER_TOTALS = LiveTable("OrderTotals", ("commande_id",))
STOCK_LEVELS = LiveTable("StockLevels", ("produit_id",))
ALERT_BALANCES = LiveTable("AlertBalances", ("produit_id",))
RESTOCK_DEMAND = LiveTable(
    "RestockDemand", ("production_id",), by_month="date_production"
)


def list_live_tables(tables: Tables) -> list[LiveTable]:
    """Return the live tables that exist in the warehouse."""
    known_tables = (
        SLIDING_DEMAND,
        ORDER_TOTALS,
        STOCK_LEVELS,
        ALERT_BALANCES,
        RESTOCK_DEMAND,
    )
    return [table for table in known_tables if table.changes.name in tables]
