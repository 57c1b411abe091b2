"""Standard export definitions: each report's input tables, name and sort order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockflow.inventory import balances, lots, shortages
from stockflow.quality import reconcile
from stockflow.reports import listings, stock
from stockflow.schema import (
    EVENTS,
    LINES,
    MOVEMENTS,
    ORDERS,
    PRODUCTIONS,
    PRODUCTS,
    REGIONS,
    RESELLERS,
    TableSpec,
)
from stockflow.sinks.csv_export import CsvExporter, Export
from stockflow.transforms.ledger import net_of_reversals
from stockflow.warehouse.store import Tables


@dataclass(frozen=True)
class Report:
    """A report function and the input tables passed to it. The report is named after the function.

    A ``netted`` report identifies inflows by their sign, so it reads the ledger net of reversals.
    """

    compute: Callable[..., DataFrame]
    inputs: tuple[TableSpec | str, ...]
    order_by: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()
    netted: bool = False

    @property
    def name(self) -> str:
        return self.compute.__name__

    def rows(self, tables: Tables, **options) -> DataFrame:
        def read_input(table: TableSpec | str) -> DataFrame:
            return (
                net_of_reversals(tables.read(table))
                if self.netted and table is MOVEMENTS
                else tables.read(table)
            )

        return self.compute(*map(read_input, self.inputs), **options)

    def write(self, df: DataFrame, exporter: CsvExporter) -> Export:
        return exporter.write(df, self.name, self.order_by, self.hidden)

    def export(self, tables: Tables, exporter: CsvExporter, **options) -> Export:
        return self.write(self.rows(tables, **options), exporter)


_BY_PRODUCT = ("produit_id",)

STOCK_STATUS = Report(
    stock.stock_status, (PRODUCTS, MOVEMENTS), ("stock_actuel", "produit_id")
)
STOCK_STATE = Report(stock.stock_state, (PRODUCTS, PRODUCTIONS, LINES), _BY_PRODUCT)
STOCK_THEORETICAL = Report(
    stock.stock_theoretical, (PRODUCTS, PRODUCTIONS, LINES), _BY_PRODUCT
)
STOCK_FROM_EVENTS = Report(stock.stock_from_events, (PRODUCTS, EVENTS), _BY_PRODUCT)
PRODUCTION_TOTALS = Report(
    stock.production_totals, (PRODUCTS, PRODUCTIONS), _BY_PRODUCT
)
PRODUCTION_DETAILS = Report(
    listings.production_details, (PRODUCTIONS, PRODUCTS), ("date", "product_id")
)
PRODUCTION_LIST = Report(listings.production_list, (PRODUCTIONS,))
DATED_ORDER_LINES = Report(listings.dated_order_lines, (LINES, ORDERS))
LINE_LISTING = Report(
    listings.line_listing, (LINES, ORDERS, PRODUCTS), ("date_commande", "ligne_id")
)
ORDER_DETAILS = Report(
    listings.order_details,
    (ORDERS, LINES, RESELLERS, REGIONS, PRODUCTS),
    order_by=("date_commande", "commande_id", "ligne_id"),
    hidden=("ligne_id",),
)

REPORTS = {
    report.name: report
    for report in (
        STOCK_STATUS,
        STOCK_STATE,
        STOCK_THEORETICAL,
        STOCK_FROM_EVENTS,
        PRODUCTION_TOTALS,
        PRODUCTION_DETAILS,
        PRODUCTION_LIST,
        DATED_ORDER_LINES,
        LINE_LISTING,
        ORDER_DETAILS,
        Report(
            balances.running_balance,
            (MOVEMENTS,),
            ("produit_id", "date_mouvement", "mouvement_id"),
        ),
        Report(
            balances.month_end_statement,
            (PRODUCTS, MOVEMENTS),
            ("produit_id", "month_start"),
            netted=True,
        ),
        Report(balances.turnover, (MOVEMENTS,), _BY_PRODUCT, netted=True),
        Report(
            balances.stock_at_order,
            (LINES, ORDERS, MOVEMENTS),
            ("ligne_id",),
            netted=True,
        ),
        Report(lots.match_lots, (MOVEMENTS,), ("sortie_id", "entree_id"), netted=True),
        Report(lots.stock_ageing, (PRODUCTS, MOVEMENTS), _BY_PRODUCT, netted=True),
        Report(shortages.stockout_periods, (MOVEMENTS,), ("produit_id", "start_day")),
        Report(shortages.unfilled_demand, (MOVEMENTS,), _BY_PRODUCT, netted=True),
        Report(
            shortages.reorder_proposal, (PRODUCTS, MOVEMENTS), _BY_PRODUCT, netted=True
        ),
        Report(
            reconcile.reconcile_ledger,
            (LINES, MOVEMENTS),
            ("commande_id", "produit_id"),
        ),
        Report(reconcile.reconcile_stock, (PRODUCTIONS, LINES, MOVEMENTS), _BY_PRODUCT),
    )
}
