"""Find pairs of products with near-duplicate names for manual review."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    length,
    size,
    transform,
    xxhash64,
)

from stockflow.functions.text import character_grams, normalise
from stockflow.operators.baskets import Baskets
from stockflow.operators.joins import join_aggregate
from stockflow.session import get_shuffle_partitions, ensure_min_partitions
from stockflow.storage import checkpoint

GRAM_SIZE = 3

# Use many hashes per band to avoid bucket collisions between names that only share a product type and colour.
_HASHES_PER_BAND = 8


def find_similar_names(
    products_df: DataFrame, threshold: float = 0.8, miss_rate: float = 0.005
) -> DataFrame:
    """Return product pairs whose names have a trigram Jaccard similarity of at least ``threshold``.

    Identical names are deduplicated first and always matched. Other candidates come from MinHash
    LSH, whose false negative rate is ``miss_rate`` at the threshold and lower for more similar
    pairs. Every candidate is verified, so the reported similarities are exact.
    """
    normalised_df = ensure_min_partitions(products_df).select(
        "product_id", normalise("product_name").alias("name")
    )
    valid_df = checkpoint(normalised_df).filter(length("name") >= GRAM_SIZE)
    # Names and pairs are CPU-heavy relative to their size, so fix the partition count to prevent coalescing.
    num_partitions = get_shuffle_partitions(products_df.sparkSession)
    names_df = checkpoint(
        valid_df.groupBy("name")
        .agg(F.min("product_id").alias("name_id"))
        .repartition(num_partitions, "name_id")
        .withColumn(
            "grams",
            transform(character_grams("name", GRAM_SIZE), lambda gram: xxhash64(gram)),
        )
    )
    candidates_df = (
        Baskets(_candidate_lsh_buckets(names_df, threshold, miss_rate)).pairs().counts
    )
    similar_names_df = checkpoint(
        candidates_df.repartition(num_partitions, "high", "low")
        .join(names_df.toDF("name_a", "low", "grams_a"), "low")
        .join(names_df.toDF("name_b", "high", "grams_b"), "high")
        .withColumn("shared", size(array_intersect("grams_a", "grams_b")))
        .selectExpr(
            "name_a",
            "name_b",
            "shared / (size(grams_a) + size(grams_b) - shared) AS similarity",
        )
    ).filter(col("similarity") >= threshold)
    fuzzy_matches_df = (
        similar_names_df.join(valid_df.toDF("one", "name_a"), "name_a")
        .join(valid_df.toDF("other", "name_b"), "name_b")
        .selectExpr(
            "least(one, other) AS product_a",
            "greatest(one, other) AS product_b",
            "similarity",
        )
    )
    exact_matches_df = (
        Baskets(valid_df.selectExpr("name AS basket", "product_id AS item"))
        .pairs()
        .meetings
    )
    return fuzzy_matches_df.union(exact_matches_df.selectExpr("low", "high", "1D"))


def _candidate_lsh_buckets(
    names_df: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return the LSH buckets that contain multiple names, using enough bands to meet ``miss_rate``."""
    collision_probability = min(threshold**_HASHES_PER_BAND, 1 - miss_rate)
    num_bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
    minhash_exprs = ", ".join(
        f"min(xxhash64(salted ^ {seed}))" for seed in range(_HASHES_PER_BAND)
    )
    buckets_df = checkpoint(
        names_df.selectExpr(
            "name_id", "grams", f"explode(sequence(1, {num_bands})) AS band"
        )
        .selectExpr("name_id", "band", "explode(grams) AS gram")
        .selectExpr("name_id", "band", "xxhash64(band, gram) AS salted")
        .groupBy("name_id", "band")
        .agg(expr(f"xxhash64({minhash_exprs}) AS basket"))
        .selectExpr("basket", "name_id AS item")
    )
    collisions_df = buckets_df.groupBy("basket").count().filter("count > 1")
    return join_aggregate(buckets_df, collisions_df, ["basket"], "left_semi")
