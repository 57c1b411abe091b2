"""Deduplicate catalogue entries whose names differ by a typo."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from stockflow.functions.measures import total
from stockflow.functions.text import match_text
from stockflow.operators.graph import label_connected_components
from stockflow.operators.joins import join_aggregate
from stockflow.session import ensure_min_partitions
from stockflow.storage import checkpoint


def merge_duplicates(products_df: DataFrame, productions_df: DataFrame) -> DataFrame:
    """Assign each product a master id, the lowest product id in its group of duplicates.

    Groups are connected components of names linked by an edit distance of one (an insertion,
    deletion or substitution), ignoring case, accents, whitespace and punctuation.
    """
    normalised_df = checkpoint(
        products_df.select("product_id", match_text("product_name").alias("text"))
    )
    spellings_df = checkpoint(
        normalised_df.filter("text != ''")
        .groupBy("text")
        .agg(F.min("product_id").alias("spelling_id"))
    )
    masters_df = label_connected_components(
        spellings_df.select("spelling_id", "text"),
        _edit_distance_one_edges(spellings_df),
        "master_id",
    )
    production_totals_df = productions_df.groupBy("product_id").agg(
        F.sum("quantity").alias("produced")
    )
    members_df = checkpoint(
        normalised_df.join(masters_df, "text", "left")
        .join(production_totals_df, "product_id", "left")
        .selectExpr("product_id", "nvl(master_id, product_id) AS master_id", "produced")
    )
    group_totals_df = members_df.groupBy("master_id").agg(
        count("*").alias("group_size"), total("produced").alias("group_produced")
    )
    return join_aggregate(members_df, group_totals_df, ["master_id"]).select(
        "product_id", "master_id", "group_size", "group_produced"
    )


def _edit_distance_one_edges(spellings_df: DataFrame) -> DataFrame:
    """Build edges that connect exactly the spellings at edit distance one, without pairwise comparison.

    Each text is expanded into itself and all its single-character deletion variants. Two texts are
    one edit apart if one is a deletion variant of the other, or if deleting the same position from
    both gives the same variant. At most 36 texts share a variant per position, one for each letter
    and digit. Variants are represented by a 128-bit hash.
    """
    variant_window = Window.partitionBy("hash_a", "hash_b")
    return (
        ensure_min_partitions(spellings_df)
        # The texts are ASCII, so slice them as bytes to avoid scanning for character boundaries.
        .selectExpr(
            "spelling_id",
            "binary(text) AS bytes",
            "explode(sequence(0, length(text))) AS cut",
        )
        .selectExpr(
            "spelling_id",
            "cut",
            "substr(bytes, 1, cut - 1) || substr(bytes, cut + 1) AS rest",
        )
        .selectExpr(
            "spelling_id",
            "cut",
            "xxhash64(1, rest) AS hash_a",
            "xxhash64(2, rest) AS hash_b",
        )
        .withColumns(
            {
                "texts": count("*").over(variant_window),
                "whole": F.min(expr("if(cut = 0, spelling_id, NULL)")).over(
                    variant_window
                ),
            }
        )
        .filter("texts > 1")
        .select(
            "spelling_id",
            coalesce(
                "whole",
                F.min("spelling_id").over(
                    Window.partitionBy("hash_a", "hash_b", "cut")
                ),
            ),
        )
    )
