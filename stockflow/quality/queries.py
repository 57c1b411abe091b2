"""Named queries that run the data quality checks and reconciliations on a dataset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import SOURCE_TABLES, STORED_TABLES, TABLE_COLUMNS, Dataset
from stockflow.operators.columns import union_by_name
from stockflow.quality import constraints, feed, profile, reconcile
from stockflow.quality.screening import (
    REJECTED_LINES,
    quarantine,
    with_rejection_reason,
)

_PRIMARY_KEY_TABLES = ("src_produit", "src_production", *STORED_TABLES)
_NATURAL_KEYS = (
    ("wh_commandes", "numero_commande"),
    ("order_feed", "numero_commande"),
    ("keyed_feed", "commande_id"),
)
# (child table, foreign key column, parent table). Each foreign key references the parent's primary key.
_FOREIGN_KEYS = (
    ("src_revendeur", "region_id", "src_region"),
    ("wh_commandes", "revendeur_id", "src_revendeur"),
    ("wh_productions", "product_id", "wh_produits"),
    ("wh_lignes", "produit_id", "wh_produits"),
    ("wh_lignes", "commande_id", "wh_commandes"),
    ("wh_mouvements", "produit_id", "wh_produits"),
    ("wh_mouvements", "commande_id", "wh_commandes"),
)


def _get_primary_key(table_name: str) -> str:
    return next(iter(TABLE_COLUMNS[table_name]))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, data types and counts of the source, feed and warehouse tables."""
    dataset = Dataset(spark, data_dir)
    table_names = (*SOURCE_TABLES, "order_feed", *STORED_TABLES)
    return profile.profile_tables(
        spark, {name: partial(dataset.as_found, name) for name in table_names}
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate values in the primary and natural keys."""
    dataset = Dataset(spark, data_dir)
    table_keys = [
        *((table, _get_primary_key(table)) for table in _PRIMARY_KEY_TABLES),
        *_NATURAL_KEYS,
    ]
    return union_by_name(
        constraints.build_key_report(dataset[table], table, key)
        for table, key in table_keys
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that have no matching parent row."""
    dataset = Dataset(spark, data_dir)
    violations = []
    for child, foreign_key, parent in _FOREIGN_KEYS:
        orphans = constraints.count_orphans_by_key(
            dataset[child],
            foreign_key,
            dataset[parent].select(_get_primary_key(parent)),
        )
        violations.append(
            orphans.selectExpr(
                f"'{child}' AS child_table", f"'{foreign_key}' AS child_column", "*"
            )
        )
    return union_by_name(violations)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared rule in the warehouse tables."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        constraints.count_rule_violations(dataset[name], name, spec.rules)
        for name, spec in STORED_TABLES.items()
    )


def validate_order_headers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the first header for each order number, cleaned. Rows with a null order number are quarantined."""
    dataset = Dataset(spark, data_dir)
    reseller_names = dataset["src_revendeur"].selectExpr(
        "revendeur_id", "revendeur_name AS nom_revendeur"
    )
    headers = (
        dataset["order_feed"]
        .join(reseller_names, "revendeur_id", "left")
        .withColumnRenamed("commande_date", "date_commande")
        .select(
            "feed_pos",
            "numero_commande",
            "date_commande",
            "revendeur_id",
            "nom_revendeur",
        )
    )
    required_columns = ("date_commande", "revendeur_id")
    validation = constraints.validate(
        headers, "order_feed", required_columns, "numero_commande", "feed_pos", strict
    )
    with dataset.empty_warehouse().transaction() as tables:
        quarantine(
            tables,
            REJECTED_LINES,
            with_rejection_reason(validation.without_key, ["numero_commande"]),
        )
    return validation.rows


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with duplicate and resent lines removed."""
    return feed.deduplicate_lines(Dataset(spark, data_dir)["order_feed"])


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order numbers that are shared by more than one order."""
    return feed.order_conflicts(Dataset(spark, data_dir)["order_feed"])


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order files that duplicate an earlier file under a different name."""
    return feed.resent_files(Dataset(spark, data_dir)["order_feed"])


def feed_quality_by_reseller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, invalid and late order lines for each reseller."""
    dataset = Dataset(spark, data_dir)
    return feed.quality_by_reseller(
        dataset["order_feed"], dataset["src_revendeur"], dataset["src_produit"]
    )


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between the stored order lines and the ledger outflows."""
    dataset = Dataset(spark, data_dir)
    return reconcile.reconcile_ledger(dataset["wh_lignes"], dataset["wh_mouvements"])


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed order is missing from the warehouse, matches it, or differs from it."""
    dataset = Dataset(spark, data_dir)
    return reconcile.reconcile_feed(
        dataset["order_feed"], dataset["wh_commandes"], dataset["wh_lignes"]
    )


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each product's stock status and its theoretical stock."""
    dataset = Dataset(spark, data_dir)
    return reconcile.reconcile_stock(
        dataset["wh_productions"], dataset["wh_lignes"], dataset["wh_mouvements"]
    )
