"""Data quality checks for the order feed: ambiguous order numbers, duplicate files and errors by reseller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, min_by, to_date

from stockflow.functions.measures import GRACE_DAYS, is_late
from stockflow.operators.columns import filled
from stockflow.operators.dedupe import deduplicate_keep_first
from stockflow.operators.joins import flag_parent_exists, join_aggregate
from stockflow.schema import ORDER_COLUMNS
from stockflow.storage import checkpoint

LINE_KEY = ("numero_commande", "commande_date", "revendeur_id", "product_id")


def deduplicate_lines(feed_df: DataFrame) -> DataFrame:
    """Keep the first line for each order and product, with the number of duplicates dropped."""
    return deduplicate_keep_first(
        feed_df, LINE_KEY, "feed_pos", dropped_rows=count("*") - 1
    )


def order_conflicts(feed_df: DataFrame) -> DataFrame:
    """Return the order numbers that appear with multiple resellers or timestamps.

    The load jobs use different order keys, and these are exactly the orders on which they disagree.
    """
    headers = checkpoint(
        filled(feed_df, "numero_commande")
        .groupBy("numero_commande", "commande_date", "revendeur_id")
        .agg(count("*").alias("line_count"), F.min("feed_pos").alias("first_pos"))
    )
    # Comparing min and max is a cheap prefilter that leaves few order numbers for the three distinct counts.
    has_conflict = "min(revendeur_id) < max(revendeur_id) OR min(commande_date) < max(commande_date)"
    conflict_flags = headers.groupBy("numero_commande").agg(
        expr(has_conflict).alias("differs")
    )
    return (
        join_aggregate(
            headers, conflict_flags.filter("differs"), ["numero_commande"], "left_semi"
        )
        .groupBy("numero_commande")
        .agg(
            count_distinct("revendeur_id").alias("resellers"),
            count_distinct(to_date("commande_date")).alias("order_days"),
            count_distinct("commande_date").alias("order_times"),
            F.sum("line_count").alias("line_count"),
            F.min("first_pos").alias("first_pos"),
        )
        .selectExpr(
            "*",
            """CASE WHEN resellers > 1 THEN 'reseller' WHEN order_days > 1 THEN 'day'
                    ELSE 'time' END AS conflict_kind""",
        )
    )


def resent_files(feed_df: DataFrame) -> DataFrame:
    """Return the files that duplicate an earlier file's rows in any order, each with its original file.

    A file's fingerprint is its row count and the sums of three differently seeded 64-bit row
    hashes. Sums are order-independent and support partial aggregation, so they scale to any file size.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in ORDER_COLUMNS)
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(20)))"
        for seed in (1, 2, 3)
    )
    fingerprints = checkpoint(
        feed_df.groupBy("source_file").agg(
            expr(f"struct(count(*), {hash_sums}) AS fingerprint"),
            count("*").alias("line_count"),
            F.min("feed_pos").alias("first_pos"),
        )
    )
    original_files = (
        fingerprints.groupBy("fingerprint")
        .agg(
            min_by("source_file", "first_pos").alias("original_file"),
            count("*").alias("files"),
        )
        .filter("files > 1")
    )
    return (
        join_aggregate(fingerprints, original_files, ["fingerprint"])
        .filter("source_file != original_file")
        .select("source_file", "original_file", "line_count")
    )


def quality_by_reseller(
    feed_df: DataFrame,
    resellers: DataFrame,
    products: DataFrame,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Count the incomplete, invalid and late lines for each reseller."""
    reseller_regions = resellers.selectExpr(
        "revendeur_id", "region_id AS home_region", "true AS known"
    )
    required_columns = (
        "numero_commande",
        "commande_date",
        "product_id",
        "quantity",
        "unit_price",
    )
    error_conditions = {
        "incomplete": expr(" OR ".join(f"{name} IS NULL" for name in required_columns)),
        "unknown_product": expr("product_id IS NOT NULL AND NOT known_product"),
        "non_positive": expr("quantity <= 0 OR unit_price <= 0"),
        "wrong_region": expr("region_id != home_region"),
        "late": is_late(grace_days),
    }
    return (
        flag_parent_exists(
            feed_df.join(reseller_regions, "revendeur_id", "left"),
            "product_id",
            products.select("product_id"),
            "known_product",
        )
        .groupBy("revendeur_id")
        .agg(
            expr("count(known) > 0 AS known_reseller"),
            count("*").alias("line_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )
