"""Conform source tables to the warehouse's column names and types."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from stockflow.operators.columns import map_columns, nan_to_null
from stockflow.schema import LINES, ORDERS, PRODUCTIONS, PRODUCTS, REGIONS, RESELLERS

ColumnMappings = Mapping[str, Mapping[str, str]]

# Maps each master table to its source table.
SOURCE_TABLE_NAMES = {
    REGIONS.name: "region",
    RESELLERS.name: "revendeur",
    PRODUCTS.name: "produit",
    PRODUCTIONS.name: "production",
}

# Source-to-target column mappings for each warehouse table. The source's unit cost
# becomes the unit price, and only Productions keeps the English name product_id.
COLUMN_MAPPINGS: ColumnMappings = {
    REGIONS.name: {"region_id": "region_id", "region_name": "nom_region"},
    RESELLERS.name: {
        "revendeur_id": "revendeur_id",
        "revendeur_name": "nom_revendeur",
        "region_id": "region_id",
    },
    PRODUCTS.name: {
        "product_id": "produit_id",
        "product_name": "nom_produit",
        "cout_unitaire": "prix_unitaire",
    },
    PRODUCTIONS.name: {
        "production_id": "production_id",
        "product_id": "product_id",
        "quantity": "quantite_produite",
        "date_production": "date_production",
    },
    ORDERS.name: {
        "numero_commande": "numero_commande",
        "commande_date": "date_commande",
        "revendeur_id": "revendeur_id",
    },
    LINES.name: {
        "product_id": "produit_id",
        "quantity": "quantite",
        "unit_price": "prix_unitaire_vente",
    },
}


def rename_to_warehouse_columns(
    df: DataFrame, table: str, mappings: ColumnMappings = COLUMN_MAPPINGS
) -> DataFrame:
    """Map source columns to those of the warehouse table ``table`` and convert NaN to null."""
    return nan_to_null(map_columns(df, mappings.get(table)))


def conform_master_data(
    source_tables: Mapping[str, DataFrame],
    derive_email: Callable[[str], Column] | None = None,
    mappings: ColumnMappings = COLUMN_MAPPINGS,
) -> dict[str, DataFrame]:
    """Return the four master tables keyed by warehouse name. ``derive_email`` builds reseller email addresses."""
    master_tables = {
        table: rename_to_warehouse_columns(source_tables[source], table, mappings)
        for table, source in SOURCE_TABLE_NAMES.items()
    }
    if derive_email is not None:
        resellers = master_tables[RESELLERS.name]
        master_tables[RESELLERS.name] = resellers.withColumn(
            "email_contact", derive_email("nom_revendeur")
        )
    return master_tables
