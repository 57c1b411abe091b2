"""Reports pushed down to a relational database, so that only their results are transferred."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from stockflow.databases.base import Database
from stockflow.schema import Columns, quoted
from stockflow.session import run_parallel_by_name
from stockflow.sinks.csv_export import CsvExporter, Export


class Statement(NamedTuple):
    """A ``SELECT`` in the database's SQL dialect, with an optional Spark schema for its result."""

    sql: str
    columns: Columns | None = None


_PRODUCT_COLUMNS = {"produit_id": "bigint", "nom_produit": "string"}

# Aggregate each fact table before joining, otherwise the join would fan out and inflate the totals.
_UNITS_PRODUCED_SQL = 'SELECT "product_id", SUM("quantite_produite") AS "units" FROM "Productions" GROUP BY "product_id"'
_UNITS_SOLD_SQL = 'SELECT "produit_id", SUM("quantite") AS "units" FROM "LignesCommande" GROUP BY "produit_id"'

_STOCK_REPORTS = {
    "stock_state": Statement(
        f"""SELECT p."produit_id", p."nom_produit",
                   COALESCE(made."units", 0) AS "quantite_produite",
                   COALESCE(sold."units", 0) AS "quantite_vendue",
                   COALESCE(made."units", 0) - COALESCE(sold."units", 0) AS "stock_disponible"
            FROM "Produits" p
            LEFT JOIN ({_UNITS_PRODUCED_SQL}) made ON made."product_id" = p."produit_id"
            LEFT JOIN ({_UNITS_SOLD_SQL}) sold ON sold."produit_id" = p."produit_id"
        """,
        {
            **_PRODUCT_COLUMNS,
            "quantite_produite": "bigint",
            "quantite_vendue": "bigint",
            "stock_disponible": "bigint",
        },
    ),
    "production_totals": Statement(
        f"""SELECT p."produit_id", p."nom_produit", made."units" AS "total_stock_produit"
            FROM "Produits" p JOIN ({_UNITS_PRODUCED_SQL}) made ON made."product_id" = p."produit_id"
        """,
        {**_PRODUCT_COLUMNS, "total_stock_produit": "bigint"},
    ),
}


def build_stock_statements(database: Database) -> dict[str, Statement]:
    """Return stock state and production total queries for a published warehouse, quoted for its SQL dialect."""
    quote = database.identifier("")[0]
    return {
        name: stmt._replace(sql=stmt.sql.replace('"', quote))
        for name, stmt in _STOCK_REPORTS.items()
    }


def export_statements(
    database: Database,
    statements: Mapping[str, Statement],
    export_dir: str,
    partition_column: str | None = None,
    order_by: str = "produit_id",
    evaluate_once: bool = False,
) -> dict[str, Export]:
    """Run named statements in the database and export each result by name, replacing the previous export.

    With ``partition_column``, reads are range-partitioned on that column. With ``evaluate_once``, each
    statement is evaluated only once. Results are sorted by ``order_by`` if present, otherwise by their
    first column. All results are fetched before any is written, so a failing statement leaves the
    existing exports unchanged.
    """
    fetch_actions = {
        name: partial(
            database.query, stmt.sql, partition_column, stmt.columns, evaluate_once
        )
        for name, stmt in statements.items()
    }
    results = run_parallel_by_name(database.spark, fetch_actions)
    exporter = CsvExporter(export_dir, stamp="none")

    def export_result(name: str) -> Export:
        columns = results[name].columns
        sort_column = next(
            (column for column in columns if column.lower() == order_by.lower()),
            columns[0],
        )
        return exporter.write(results[name], name, [quoted(sort_column)])

    return run_parallel_by_name(
        database.spark, {name: partial(export_result, name) for name in results}
    )
