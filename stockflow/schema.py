"""The tables: what comes in, what the warehouse stores, and the rules that stored rows obey.

Table and column names are the distributor's, in French: revendeur is a reseller, produit a
product, commande an order, ligne an order line, production a restocking and mouvement a stock
movement.
"""

from collections.abc import Container, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(38,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

INFLOW = "ENTREE"
OUTFLOW = "SORTIE"

Columns = Mapping[str, str]


def quoted(name: str) -> str:
    """A column name as an SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{quoted(name)} {kind}" for name, kind in columns.items())


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. ``broken`` is an SQL condition that offending rows meet.

    A column whose type is ``implied_by`` cannot break the rule and needs no check.
    """

    column: str
    name: str
    broken: str
    implied_by: str | None = None


def not_null(*columns: str) -> list[Rule]:
    return [Rule(column, "not_null", f"{column} IS NULL") for column in columns]


def max_length(column: str, limit: int = 255) -> Rule:
    return Rule(column, "max_length", f"length({column}) > {limit}")


def allowed_values(column: str, *values: str) -> Rule:
    listed = ", ".join(f"'{value}'" for value in values)
    return Rule(column, "allowed_values", f"{column} NOT IN ({listed})")


def _fits_type_rule(column: str, name: str, kind: str) -> Rule:
    broken = f"{column} IS NOT NULL AND try_cast({column} AS {kind}) IS NULL"
    return Rule(column, name, broken, implied_by=kind)


def int_range(column: str) -> Rule:
    return _fits_type_rule(column, "int_range", "int")


def decimal_range(column: str, kind: str = MONEY_TYPE) -> Rule:
    return _fits_type_rule(column, "decimal_range", kind)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table. Its first column is the primary key.

    It is partitioned by the month of its ``by_month`` column, if it has one. A growing table that
    is loaded by its key is ``bucketed`` on it.
    """

    name: str
    columns: Columns
    references: Mapping[str, "TableSpec"] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    by_month: str | None = None
    bucketed: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    def extended(self, **columns: str) -> "TableSpec":
        return replace(self, columns={**self.columns, **columns})

    def with_parents(self, names: Container[str]) -> "TableSpec":
        """The table with only those of its references that lead to the named tables."""
        return replace(
            self,
            references={
                c: parent
                for c, parent in self.references.items()
                if parent.name in names
            },
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast to the declared columns, dropping others and leaving absent ones null."""
        present = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({quoted(name) if name in present else 'NULL'} AS {kind}) AS {quoted(name)}"
                for name, kind in self.columns.items()
            )
        )


REGIONS = TableSpec(
    "Regions",
    {"region_id": "bigint", "nom_region": "string"},
    rules=(*not_null("nom_region"), max_length("nom_region")),
)
RESELLERS = TableSpec(
    "Revendeurs",
    {
        "revendeur_id": "bigint",
        "nom_revendeur": "string",
        "region_id": "bigint",
        "email_contact": "string",
    },
    references={"region_id": REGIONS},
    rules=(
        *not_null("nom_revendeur"),
        max_length("nom_revendeur"),
        max_length("email_contact"),
    ),
)
PRODUCTS = TableSpec(
    "Produits",
    {"produit_id": "bigint", "nom_produit": "string", "prix_unitaire": MONEY_TYPE},
    rules=(
        *not_null("nom_produit"),
        max_length("nom_produit"),
        decimal_range("prix_unitaire"),
    ),
    bucketed=True,
)
PRODUCTIONS = TableSpec(
    "Productions",
    {
        "production_id": "bigint",
        "product_id": "bigint",
        "quantite_produite": "bigint",
        "date_production": "date",
    },
    references={"product_id": PRODUCTS},
    rules=(
        *not_null("product_id", "quantite_produite", "date_production"),
        int_range("quantite_produite"),
    ),
    bucketed=True,
)
ORDERS = TableSpec(
    "Commandes",
    {
        "commande_id": "bigint",
        "numero_commande": "string",
        "date_commande": TIMESTAMP_TYPE,
        "revendeur_id": "bigint",
    },
    references={"revendeur_id": RESELLERS},
    rules=(
        *not_null("numero_commande", "date_commande", "revendeur_id"),
        max_length("numero_commande"),
    ),
    by_month="date_commande",
)
LINES = TableSpec(
    "LignesCommande",
    {
        "ligne_id": "bigint",
        "commande_id": "bigint",
        "produit_id": "bigint",
        "quantite": "bigint",
        "prix_unitaire_vente": MONEY_TYPE,
    },
    references={"commande_id": ORDERS, "produit_id": PRODUCTS},
    rules=(
        *not_null("commande_id", "produit_id", "quantite"),
        int_range("quantite"),
        decimal_range("prix_unitaire_vente"),
    ),
)
MOVEMENTS = TableSpec(
    "MouvementsStock",
    {
        "mouvement_id": "bigint",
        "produit_id": "bigint",
        "type_mouvement": "string",
        "quantite": "bigint",
        "date_mouvement": TIMESTAMP_TYPE,
        "reference": "string",
        "commande_id": "bigint",
    },
    references={"produit_id": PRODUCTS, "commande_id": ORDERS},
    rules=(
        allowed_values("type_mouvement", INFLOW, OUTFLOW),
        int_range("quantite"),
        max_length("reference"),
    ),
)
STOCKS = TableSpec(
    "Stocks",
    {
        "stock_id": "bigint",
        "revendeur_id": "bigint",
        "produit_id": "bigint",
        "quantite": "bigint",
    },
    references={"revendeur_id": RESELLERS, "produit_id": PRODUCTS},
)

# The log of stock events has no id of its own, and so no TableSpec.
EVENTS = "StockEvenement"

MASTER_TABLES = (REGIONS, RESELLERS, PRODUCTS, PRODUCTIONS)
CORE_TABLES = (*MASTER_TABLES, ORDERS, LINES)
WAREHOUSE_TABLES = (*CORE_TABLES, MOVEMENTS)

# What a reseller writes in an order file.
ORDER_COLUMNS = {
    "numero_commande": "string",
    "commande_date": TIMESTAMP_TYPE,
    "revendeur_id": "bigint",
    "region_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
    "unit_price": MONEY_TYPE,
}
# What the second channel sends, which brings its own order ids.
KEYED_ORDER_COLUMNS = {
    "commande_id": "bigint",
    "revendeur_id": "bigint",
    "date_commande": TIMESTAMP_TYPE,
    "produit_id": "bigint",
    "quantite": "bigint",
    "prix_unitaire": MONEY_TYPE,
}

ORDER_FEED_SCHEMA = {
    "feed_pos": "bigint",
    "source_file": "string",
    "received_at": TIMESTAMP_TYPE,
    **ORDER_COLUMNS,
}
KEYED_FEED_SCHEMA = {
    "feed_pos": "bigint",
    "source_file": "string",
    **KEYED_ORDER_COLUMNS,
}
UPLOADS_SCHEMA = {
    "file_id": "bigint",
    "file_path": "string",
    "received_at": TIMESTAMP_TYPE,
    "file_text": "string",
}

# The tables of the source database.
SOURCE_TABLES = {
    "region": {"region_id": "bigint", "region_name": "string"},
    "revendeur": {
        "revendeur_id": "bigint",
        "revendeur_name": "string",
        "region_id": "bigint",
    },
    "produit": {
        "product_id": "bigint",
        "product_name": "string",
        "cout_unitaire": MONEY_TYPE,
    },
    "production": {
        "production_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "date_production": "date",
    },
}
