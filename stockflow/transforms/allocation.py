"""Allocate opening stock to resellers from each restock."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr

from stockflow.functions.measures import seeded_integer, total
from stockflow.operators.columns import union_by_name
from stockflow.operators.joins import broadcast_if_small
from stockflow.operators.ordering import number_rows
from stockflow.schema import STOCKS
from stockflow.session import get_shuffle_partitions, run_parallel

DEFAULT_SEED = 42

# Maximum number of units a reseller can be allocated above an even share.
_MAX_EXTRA_UNITS = 2


def allocate_stock(
    productions: DataFrame,
    resellers: DataFrame,
    seed: int = DEFAULT_SEED,
    first_id: int = 1,
) -> DataFrame:
    """Allocate a seeded random quantity from every restock to every reseller, dropping zero quantities.

    Each quantity is capped at an even share (minimum 1) plus 2. Quantities are sampled independently,
    so they do not add up to the restocked quantity.

    This is a cross join: the output grows with restocks times resellers, so the range refresh runs it
    only on request. Ids are derived from the two row numbers, which avoids a sort but leaves gaps.
    """
    spark = productions.sparkSession
    indexed_restocks, indexed_resellers = run_parallel(
        spark,
        lambda: number_rows(productions, ["production_id"], "lot", start=0),
        lambda: number_rows(
            resellers.select("revendeur_id"), ["revendeur_id"], "seat", start=0
        ),
    )
    reseller_count = max(indexed_resellers.count(), 1)
    restock_limits = indexed_restocks.selectExpr(
        "lot",
        "production_id",
        "product_id AS produit_id",
        f"greatest(1, quantite_produite DIV {reseller_count}) + {_MAX_EXTRA_UNITS} AS highest",
    ).repartition(get_shuffle_partitions(spark), "lot")
    random_quantity = seeded_integer(
        seed, ["production_id", "revendeur_id"], col("highest")
    )
    return STOCKS.conform(
        restock_limits.crossJoin(broadcast_if_small(indexed_resellers, reseller_count))
        # The explode blocks pushdown of the filter below, which would make Spark compute the hash twice.
        .withColumn("quantite", explode(array(random_quantity)))
        .filter("quantite > 0")
        .withColumn("stock_id", expr(f"{first_id} + lot * {reseller_count} + seat"))
    )


def summarise_allocation(productions: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the produced and allocated quantities for each restocked product."""
    quantities = union_by_name(
        [
            productions.selectExpr("product_id AS produit_id", "quantite_produite"),
            stocks.select("produit_id", "quantite"),
        ]
    )
    return quantities.groupBy("produit_id").agg(
        total("quantite_produite").alias("produced"),
        count("quantite").alias("stock_rows"),
        total("quantite").alias("allocated"),
    )
