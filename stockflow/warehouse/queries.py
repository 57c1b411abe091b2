"""Load modes and maintenance jobs as named queries, each run on its own copy of a dataset's warehouse."""

import re
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import ALL_STORED_TABLES, RELOADED_TABLES, Dataset
from stockflow.operators.joins import join_aggregate
from stockflow.quality.constraints import drop_orphans
from stockflow.schema import LINES, MOVEMENTS, ORDERS, PRODUCTIONS, PRODUCTS
from stockflow.session import run_parallel
from stockflow.storage import generate_unique_name
from stockflow.warehouse import demand, duplicates, loads, upkeep
from stockflow.warehouse.adhoc import run_sql

MONTHLY_SALES_SQL = """
    SELECT p.produit_id, p.nom_produit, trunc(date(c.date_commande), 'month') AS month_start,
           sum(l.quantite) AS units, sum(l.quantite * l.prix_unitaire_vente) AS revenue
    FROM LignesCommande l
    JOIN Commandes c USING (commande_id)
    JOIN Produits p USING (produit_id)
    GROUP BY ALL
"""


def _with_origin(loaded_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    flagged_df = join_aggregate(
        loaded_df,
        existing_df.selectExpr(key, "true AS was_stored").distinct(),
        [key],
        "left",
    )
    return flagged_df.selectExpr(
        *loaded_df.columns, "if(was_stored, 'stored', 'new') AS origin"
    )


def read_query(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_SALES_SQL
) -> DataFrame:
    """Run a SQL query over the stored tables. Defaults to sales per product and month."""
    return run_sql(Dataset(spark, data_dir).stored(), statement)


def query_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a warehouse in the catalog and query sales per product and month with plain Spark SQL."""
    dataset = Dataset(spark, data_dir)
    database = f"warehouse_{generate_unique_name()}"
    snapshot = dataset.stored()
    warehouse = dataset.empty_warehouse()
    specs = (PRODUCTS, ORDERS, LINES)
    with warehouse.transaction() as txn:
        txn.ensure(*specs)
        run_parallel(
            spark,
            *(partial(txn.append, spec.name, snapshot.read(spec)) for spec in specs),
        )
    warehouse.tables().register(database)
    return spark.sql(re.sub("(FROM|JOIN) ", rf"\1 {database}.", MONTHLY_SALES_SQL))


def load_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source production records with new ids and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    with warehouse.transaction() as txn:
        loads.append_new_keys(txn, PRODUCTIONS, dataset.master(PRODUCTIONS))
    return _with_origin(
        warehouse.read(PRODUCTIONS), dataset["wh_productions"], PRODUCTIONS.key
    )


def load_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first valid order header for each new id in the keyed feed and return the orders table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    headers_df = drop_orphans(
        dataset["keyed_feed"],
        "revendeur_id",
        dataset["src_revendeur"].select("revendeur_id"),
    )
    with warehouse.transaction() as txn:
        loads.insert_ignore(txn, ORDERS, headers_df, "feed_pos", check_parents=False)
    return _with_origin(warehouse.read(ORDERS), dataset["wh_commandes"], ORDERS.key)


def load_refresh_above(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Reload products with ids above ``limit`` from the source and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    with warehouse.transaction() as txn:
        loads.refresh_above(txn, PRODUCTS, dataset.master(PRODUCTS), limit)
    protected_df = dataset["wh_produits"].filter(f"produit_id <= {limit}")
    return _with_origin(warehouse.read(PRODUCTS), protected_df, PRODUCTS.key)


def load_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the productions table from the source, unless the source is empty, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    with warehouse.transaction() as txn:
        loads.recreate(txn, PRODUCTIONS, dataset.master(PRODUCTIONS))
    return warehouse.read(PRODUCTIONS)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source products and return each product with its merge outcome and previous values."""
    dataset = Dataset(spark, data_dir)
    with dataset.warehouse_copy().transaction() as txn:
        merged_df = loads.upsert(txn, PRODUCTS, dataset.master(PRODUCTS))
    return merged_df.selectExpr(
        *PRODUCTS.columns,
        "outcome",
        "previous.nom_produit AS old_nom",
        "previous.prix_unitaire AS old_prix",
    )


def repair_productions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the productions table by id and return the repaired rows."""
    dataset = Dataset(spark, data_dir)
    return upkeep.repair_productions(
        dataset.warehouse_copy(), dataset.master(PRODUCTIONS)
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the movements that an interrupted load did not post to the ledger."""
    return upkeep.resume_stopped_load(Dataset(spark, data_dir).warehouse_copy())


def correct_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post and return the corrections that reconcile each dated order's ledger outflow with its lines."""
    return upkeep.correct_ledger(Dataset(spark, data_dir).warehouse_copy())


def close_ledger_period(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Replace the movements before ``cutoff`` with opening balances and return the ledger."""
    warehouse = Dataset(spark, data_dir).warehouse_copy()
    upkeep.close_ledger_period(warehouse, cutoff)
    return warehouse.read(MOVEMENTS)


def merge_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand per product, built from the stored order lines and updated with the feed."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    demand.build_daily_demand(warehouse)
    demand.merge_daily_demand(warehouse, dataset["order_feed"], batch_name="order_feed")
    return demand.read_daily_demand(warehouse)


def merge_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders that repeated loads duplicated under different ids and return the remaining lines."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    with warehouse.transaction() as txn:
        for name, spec in RELOADED_TABLES.items():
            loads.append_new_keys(txn, spec, dataset[name])
    return duplicates.merge_duplicate_orders(warehouse)
