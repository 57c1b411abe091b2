"""Recommend products that a reseller has not yet purchased."""

from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    least,
    lit,
    log1p,
    pmod,
    row_number,
    struct,
    to_date,
    xxhash64,
)

from stockflow.operators.columns import create_empty_df, filled
from stockflow.operators.ordering import number_rows
from stockflow.schema import to_ddl
from stockflow.session import get_shuffle_partitions, run_parallel
from stockflow.storage import checkpoint

USER_ITEM_KEY = ["revendeur_id", "product_id"]

_USER_FACTORS_SCHEMA = {"revendeur_id": "bigint", "taste": "array<float>"}
_ITEM_FACTORS_SCHEMA = {"product_id": "bigint", "profile": "array<float>"}
_PAIRS_PER_BLOCK = 50_000
_RANK_RANGE_SIZE = 1024
_BLOCK_SIZE = 2048

# Item vector norms are bucketed on a log scale, with this many buckets per factor of e.
_NORM_BUCKET_SCALE = 50


def split_purchases(
    feed: DataFrame, resellers: DataFrame, products: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split reseller-product purchases at ``cutoff`` into training pairs, with ``lines`` counts, and holdout pairs."""
    is_before_cutoff = to_date("commande_date") < cutoff
    pairs_df = checkpoint(
        filled(feed, "commande_date")
        .filter("quantity > 0")
        .groupBy(*USER_ITEM_KEY)
        .agg(
            count_if(is_before_cutoff).alias("lines"),
            bool_or(~is_before_cutoff).alias("bought_since"),
        )
        .join(resellers, "revendeur_id", "left_semi")
        # Use an inner join: Spark would push a semi join below the aggregation and shuffle the entire feed.
        .join(
            _disable_broadcast(products.select("product_id").distinct()), "product_id"
        )
    )
    return pairs_df.filter("lines > 0").select(
        *USER_ITEM_KEY, "lines"
    ), pairs_df.filter("bought_since").select(*USER_ITEM_KEY)


@dataclass(frozen=True)
class Recommender:
    """Non-negative implicit-feedback ALS model with user factors (``tastes``) and item factors (``profiles``)."""

    tastes: DataFrame
    profiles: DataFrame

    @classmethod
    def fit(
        cls, history: DataFrame, num_factors: int = 12, seed: int = 0
    ) -> "Recommender":
        spark = history.sparkSession
        # ALS only supports 32-bit IDs, so map each key to a sequential index.
        indexing_tasks = [
            partial(number_rows, history.select(key).distinct(), [key], "id")
            for key in USER_ITEM_KEY
        ]
        users_df, items_df, num_pairs = run_parallel(
            spark, *indexing_tasks, history.count
        )
        if not num_pairs:
            return cls(
                create_empty_df(spark, _USER_FACTORS_SCHEMA),
                create_empty_df(spark, _ITEM_FACTORS_SCHEMA),
            )
        num_blocks = min(
            num_pairs // _PAIRS_PER_BLOCK + 1, get_shuffle_partitions(spark)
        )
        # ALS sums floats in input order, so fix the order to make training deterministic.
        ratings_df = (
            history.join(users_df.withColumnRenamed("id", "user"), "revendeur_id")
            .join(
                _disable_broadcast(items_df).withColumnRenamed("id", "item"),
                "product_id",
            )
            .select("user", "item", log1p("lines").alias("rating"))
            .repartition(num_blocks, "user", "item")
            .sortWithinPartitions("user", "item")
        )
        als = ALS(
            rank=num_factors,
            maxIter=5,
            regParam=0.1,
            implicitPrefs=True,
            nonnegative=True,
            seed=seed,
        )
        als_model = als.setNumBlocks(num_blocks).fit(ratings_df)
        return cls(
            users_df.join(als_model.userFactors.toDF("id", "taste"), "id").drop("id"),
            _disable_broadcast(items_df)
            .join(als_model.itemFactors.toDF("id", "profile"), "id")
            .drop("id"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        return cls(
            spark.read.schema(to_ddl(_USER_FACTORS_SCHEMA)).parquet(f"{path}/tastes"),
            spark.read.schema(to_ddl(_ITEM_FACTORS_SCHEMA)).parquet(f"{path}/profiles"),
        )

    def save(self, path: str) -> None:
        run_parallel(
            self.tastes.sparkSession,
            lambda: self.tastes.write.parquet(f"{path}/tastes"),
            lambda: self.profiles.write.parquet(f"{path}/profiles"),
        )

    def recommend(self, history: DataFrame, count: int = 10) -> DataFrame:
        """Return the top ``count`` unpurchased products for each reseller.

        A score cannot exceed the item vector's norm times the user vector's norm (Teflioudi et al.,
        2015). Scoring the top products for a reseller's largest latent factor gives a lower bound on
        the score needed to enter the top k. Only blocks of products whose norms can reach that
        threshold are then scored, so the result is exact even though the long tail is pruned.
        """
        num_products = self.profiles.count()
        thresholds_df = self._entry_scores(history, count, num_products)
        bucketed_df = self.profiles.selectExpr(
            "product_id",
            "profile",
            f"{_norm_bucket_expr(_norm_expr('profile'))} AS step",
        )
        ranking_df = number_rows(bucketed_df, ["step", "product_id"], "place", start=0)
        # Single-precision factors span at most a few thousand buckets, so they fit in a single array.
        bucket_depths_df = ranking_df.groupBy("step").agg(
            (F.max("place") + 1).alias("depth")
        )
        bucket_depths = bucket_depths_df.agg(
            collect_list(struct("step", "depth"))
        ).scalar()
        max_bucket = (
            expr(_norm_bucket_expr(f"try_divide(entry_score, {_norm_expr('taste')})"))
            + 1
        )
        depth = array_max(
            F.filter("known", lambda bucket: bucket.step <= col("needed"))["depth"]
        )
        search_depths_df = self.tastes.join(
            thresholds_df, "revendeur_id", "left"
        ).withColumns({"needed": max_bucket, "known": bucket_depths})
        search_depths_df = search_depths_df.select(
            "revendeur_id", "taste", depth.alias("depth")
        ).filter("depth > 0")
        return _top_k_per_reseller(
            _top_k_per_block(checkpoint(search_depths_df), ranking_df, history, count),
            count,
        )

    def _entry_scores(self, history: DataFrame, count: int, products: int) -> DataFrame:
        """Return a score threshold per reseller that at least ``count`` unpurchased products meet.

        Resellers with fewer unpurchased products are omitted. ``products`` is the number of products.
        """
        factor_weights_df = self.profiles.selectExpr(
            "product_id", "posexplode(profile) AS (theme, weight)"
        )
        ranking_df = number_rows(
            factor_weights_df.selectExpr(
                "theme", "-weight AS best_first", "product_id"
            ),
            ["theme", "best_first", "product_id"],
            "place",
            start=0,
        )
        # Every factor ranks all products, so its ranking starts at the factor index times the product count.
        offsets_df = self.tastes.selectExpr(
            "revendeur_id",
            f"(array_position(taste, array_max(taste)) - 1) * {products} AS first_place",
        )
        search_ranges_df = _compute_search_depth(history, count).join(
            offsets_df, "revendeur_id"
        )
        capped_ranges_df = search_ranges_df.withColumn(
            "depth", least("depth", lit(products))
        )
        top_k_df = _top_k_per_reseller(
            self._scored(
                _find_unpurchased_products(history, ranking_df, capped_ranges_df)
            ),
            count,
        )
        return top_k_df.filter(col("rank_no") == count).selectExpr(
            "revendeur_id", "score AS entry_score"
        )

    def _scored(self, pairs: DataFrame) -> DataFrame:
        factors_df = pairs.join(self.tastes, "revendeur_id").join(
            _disable_broadcast(self.profiles), "product_id"
        )
        return factors_df.withColumn(
            "score", expr(_dot_product_expr("taste", "profile"))
        )


def _top_k_per_block(
    search_depths: DataFrame, ranking: DataFrame, history: DataFrame, count: int
) -> DataFrame:
    """Return each reseller's top ``count`` unpurchased products in each ranking block within its ``depth``.

    Each task multiplies a block of item factors by a block of user factors and keeps only the top k.
    Shuffle size therefore scales with resellers times blocks, and the full set of reseller-product
    pairs is never materialised as rows.
    """
    tile_key = ["block", "group"]
    num_groups = search_depths.count() // _BLOCK_SIZE + 1
    item_blocks_df = _disable_broadcast(
        ranking.selectExpr(f"place DIV {_BLOCK_SIZE} AS block", "product_id", "profile")
    )
    user_blocks_df = search_depths.withColumn(
        "block", expr(f"explode(sequence(0L, (depth - 1) DIV {_BLOCK_SIZE}))")
    )
    user_blocks_df = user_blocks_df.withColumn(
        "group", pmod(xxhash64("revendeur_id"), lit(num_groups))
    )
    grouped_purchases = history.join(item_blocks_df, "product_id").groupBy(
        "revendeur_id", "block"
    )
    user_tiles_df = user_blocks_df.join(
        grouped_purchases.agg(collect_list("product_id").alias("bought")),
        ["revendeur_id", "block"],
        "left",
    )

    def compute_tile_top_k(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("product_id")
        product_ids = items["product_id"].to_numpy()
        scores = np.zeros((len(users), len(items)))
        # Accumulate one factor at a time so identical item vectors get identical scores regardless of position.
        for user_factor, item_factor in zip(
            np.array(users["taste"].to_pylist()).T,
            np.array(items["profile"].to_pylist()).T,
        ):
            scores += np.outer(user_factor, item_factor)
        for user_scores, purchased_ids in zip(scores, users["bought"].to_pylist()):
            user_scores[product_ids.searchsorted(purchased_ids or [])] = -np.inf
        top_indices = np.argsort(-scores, kind="stable")[:, :count]
        user_indices, ranks = np.nonzero(
            np.take_along_axis(scores, top_indices, 1) > -np.inf
        )
        item_indices = top_indices[user_indices, ranks]
        return pa.table(
            [
                users["revendeur_id"].take(user_indices),
                product_ids[item_indices],
                scores[user_indices, item_indices],
            ],
            [*USER_ITEM_KEY, "score"],
        )

    item_tiles_df = checkpoint(
        item_blocks_df.join(user_blocks_df.select(*tile_key).distinct(), "block")
    )
    cogrouped_tiles = (
        checkpoint(user_tiles_df)
        .groupBy(*tile_key)
        .cogroup(item_tiles_df.groupBy(*tile_key))
    )
    return cogrouped_tiles.applyInArrow(
        compute_tile_top_k, "revendeur_id bigint, product_id bigint, score double"
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that scales with the catalogue, so that neither side is broadcast.

    Spark estimates the size of factor tables from their compressed files, and of exploded arrays from
    the source row. It could mistake millions of rows for a small table and collect them to the driver.
    """
    return df.hint("merge")


def _dot_product_expr(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (so_far, term) -> so_far + term)"


def _norm_expr(vector: str) -> str:
    return f"sqrt({_dot_product_expr(vector, vector)})"


def _norm_bucket_expr(length: str) -> str:
    """Return SQL for a norm's log-scale bucket. Smaller norms get higher buckets, and zero or null the highest."""
    return f"nvl(ceil(-ln({length}) * {_NORM_BUCKET_SCALE}), {2**40})"


def most_popular(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the popularity baseline: each reseller's top ``count`` unpurchased products by number of buyers."""
    popularity_df = history.groupBy("product_id").agg(expr("-count(*) AS best_first"))
    ranking_df = number_rows(
        popularity_df, ["best_first", "product_id"], "place", start=0
    )
    candidates_df = _find_unpurchased_products(
        history,
        ranking_df,
        _compute_search_depth(history, count).withColumn("first_place", lit(0)),
    )
    return _top_k_per_reseller(
        candidates_df.withColumn("score", expr("double(-best_first)")), count
    )


def count_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    """Count the recommendations that were purchased in the holdout period."""
    return recommendations.join(
        _disable_broadcast(holdout), USER_ITEM_KEY, "left_semi"
    ).count()


def _compute_search_depth(history: DataFrame, count: int) -> DataFrame:
    """Return the ``depth`` to scan in any ranking to find ``count`` unpurchased products for each reseller."""
    return history.groupBy("revendeur_id").agg((F.count("*") + count).alias("depth"))


def _find_unpurchased_products(
    history: DataFrame, ranking: DataFrame, search_ranges: DataFrame
) -> DataFrame:
    """Return each reseller's unpurchased products among the ``depth`` ranking positions starting at ``first_place``.

    Ranges are split into small chunks and repartitioned to avoid skew from resellers with many purchases.
    """
    return (
        search_ranges.filter("depth > 0")
        .withColumn("last_place", expr("first_place + depth - 1"))
        .withColumn(
            "stretch",
            expr(f"explode(sequence(first_place, last_place, {_RANK_RANGE_SIZE}))"),
        )
        .repartition(
            get_shuffle_partitions(history.sparkSession), "revendeur_id", "stretch"
        )
        .withColumn(
            "stretch_end", expr(f"least(stretch + {_RANK_RANGE_SIZE - 1}, last_place)")
        )
        .selectExpr("revendeur_id", "explode(sequence(stretch, stretch_end)) AS place")
        .join(_disable_broadcast(ranking), "place")
        .join(_disable_broadcast(history), USER_ITEM_KEY, "left_anti")
    )


def _top_k_per_reseller(scored_pairs: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("revendeur_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        scored_pairs.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= count)
        .select("revendeur_id", "rank_no", "product_id", "score")
    )
