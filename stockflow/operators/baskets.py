"""Exact item co-occurrence counting that scales to very large baskets.

Only baskets up to a size limit are collected into arrays. Larger baskets stay as one row per item
and are pruned with a prefix filter (Chaudhuri et al., "A Primitive Operator for Similarity
Joins in Data Cleaning", 2006) before pairs are generated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
)

from stockflow.operators.columns import union_by_name
from stockflow.operators.joins import broadcast_if_small, join_aggregate
from stockflow.operators.ordering import WindowFrame, running_count, with_running_totals
from stockflow.session import get_shuffle_partitions, ensure_min_partitions
from stockflow.storage import checkpoint

# Maximum number of items collected into one array.
BLOCK_SIZE_SETTING = "spark.stockflow.basketBlockSize"
_BLOCK_SIZE = "512"

_PAIRS_PER_TASK = 200_000


class FrequentPairs(NamedTuple):
    """Item pairs (``low``, ``high``) that meet the minimum support.

    ``counts`` has one row per pair, with its basket count in ``shared``. ``meetings`` has one row
    per pair and ``basket``, and may also include pairs below the minimum support.
    """

    counts: DataFrame
    meetings: DataFrame


class Baskets:
    """Item sets built from (``basket``, ``item``) rows. Duplicate rows are counted once."""

    def __init__(self, items_df: DataFrame):
        spark = items_df.sparkSession
        self._block_size = int(spark.conf.get(BLOCK_SIZE_SETTING, _BLOCK_SIZE))
        sizes_df = items_df.groupBy("basket").agg(count("*").alias("size"))
        self.count, large_count, pair_count = sizes_df.selectExpr(
            "count(*)",
            f"count_if(size > {self._block_size})",
            f"nvl(sum(if(size <= {self._block_size}, size * (size - 1) DIV 2, 0)), 0)",
        ).first()
        # Spark sizes partitions by input bytes, which is a poor estimate of the number of pairs.
        self._tasks = min(
            pair_count // _PAIRS_PER_TASK + 1, get_shuffle_partitions(spark)
        )
        self._large = None
        if large_count:
            large_baskets_df = broadcast_if_small(
                checkpoint(sizes_df.filter(f"size > {self._block_size}")), large_count
            )
            self._large = checkpoint(
                join_aggregate(items_df, large_baskets_df, ["basket"]).distinct()
            )
            items_df = join_aggregate(
                items_df, large_baskets_df, ["basket"], "left_anti"
            )
        items_col = sort_array(collect_set("item")).alias("items")
        self._small = checkpoint(items_df.groupBy("basket").agg(items_col))

    def members(self) -> DataFrame:
        """Return the distinct (``basket``, ``item``) rows."""
        small_df = self._small.select("basket", explode("items").alias("item"))
        return (
            small_df
            if self._large is None
            else small_df.union(self._large.select("basket", "item"))
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        return self.members().groupBy("item").agg(count("*").alias("baskets"))

    def pairs(self, min_support: int = 1) -> FrequentPairs:
        """Return the item pairs that co-occur in at least ``min_support`` baskets."""
        cooccurrences_df = (
            ensure_min_partitions(self._small.filter("size(items) > 1"), self._tasks)
            .selectExpr("basket", "items", "posexplode(items) AS (place, low)")
            .selectExpr(
                "basket", "low", "explode(slice(items, place + 2, size(items))) AS high"
            )
        )
        if self._large is not None:
            if min_support > 1:
                return self._with_large_baskets(cooccurrences_df, min_support)
            cooccurrences_df = cooccurrences_df.union(self._pair_blocks(self._large))
        return FrequentPairs(
            _count_cooccurrences(cooccurrences_df).filter(col("shared") >= min_support),
            cooccurrences_df,
        )

    def _with_large_baskets(
        self, cooccurrences_df: DataFrame, min_support: int
    ) -> FrequentPairs:
        """Add co-occurrences from large baskets using a prefix filter.

        Each item's ``min_support - 1`` largest baskets are skipped during candidate generation and
        looked up afterwards. Two items that share ``min_support`` baskets are still paired in the
        smallest of them, so no pair is lost, and a single huge basket is never expanded into pairs.
        """
        ranked_df = checkpoint(
            with_running_totals(
                self._large,
                ["item"],
                ["size", "basket"],
                larger=running_count(WindowFrame.AFTER),
            )
        )
        prefix_df = ranked_df.filter(col("larger") >= min_support - 1)
        skipped_df = ranked_df.filter(col("larger") < min_support - 1)
        cooccurrences_df = cooccurrences_df.union(self._pair_blocks(prefix_df))
        skipped_counts_df = checkpoint(skipped_df.groupBy("item").count())
        candidates_df = checkpoint(
            _count_cooccurrences(cooccurrences_df)
            .join(skipped_counts_df.toDF("low", "low_missed"), "low", "left")
            .join(skipped_counts_df.toDF("high", "high_missed"), "high", "left")
            .filter(f"shared + greatest(low_missed, high_missed, 0) >= {min_support}")
            .select("low", "high", "shared")
        )
        recovered_df = union_by_name(
            [
                _find_skipped_cooccurrences(
                    candidates_df, "low", skipped_df, "high", ranked_df
                ),
                _find_skipped_cooccurrences(
                    candidates_df, "high", skipped_df, "low", prefix_df
                ),
            ]
        )
        counts_df = (
            candidates_df.union(recovered_df.selectExpr("low", "high", "1"))
            .groupBy("low", "high")
            .agg(F.sum("shared").alias("shared"))
            .filter(col("shared") >= min_support)
        )
        return FrequentPairs(counts_df, cooccurrences_df.union(recovered_df))

    def _pair_blocks(self, items_df: DataFrame) -> DataFrame:
        """Generate item pairs for large baskets by self-joining bounded blocks across all partitions."""
        block_counts_df = items_df.groupBy("basket").agg(
            expr(f"ceil(count(*) / {self._block_size}) AS blocks")
        )
        blocks_df = checkpoint(
            join_aggregate(items_df, block_counts_df, ["basket"])
            .groupBy("basket", "blocks", expr("pmod(xxhash64(item), blocks) AS block"))
            .agg(collect_list("item").alias("items"))
        )
        right_blocks_df = blocks_df.selectExpr(
            "basket", "block AS partner", "items AS others"
        )
        return (
            blocks_df.selectExpr(
                "basket",
                "block",
                "items",
                "explode(sequence(block, blocks - 1)) AS partner",
            )
            .join(right_blocks_df.hint("merge"), ["basket", "partner"])
            .repartition(
                get_shuffle_partitions(items_df.sparkSession),
                "basket",
                "block",
                "partner",
            )
            .selectExpr(
                "basket",
                "block = partner AS same_block",
                "others",
                "explode(items) AS one",
            )
            .selectExpr("basket", "same_block", "one", "explode(others) AS other")
            .filter("NOT same_block OR one < other")
            .selectExpr(
                "basket", "least(one, other) AS low", "greatest(one, other) AS high"
            )
        )


def _count_cooccurrences(cooccurrences_df: DataFrame) -> DataFrame:
    return cooccurrences_df.groupBy("low", "high").agg(count("*").alias("shared"))


def _find_skipped_cooccurrences(
    pairs_df: DataFrame,
    item_col: str,
    skipped_df: DataFrame,
    other_col: str,
    items_df: DataFrame,
) -> DataFrame:
    """For each pair, find the baskets skipped for the ``item_col`` item that contain the ``other_col`` item."""
    return (
        pairs_df.join(skipped_df.selectExpr("basket", f"item AS {item_col}"), item_col)
        .join(
            items_df.selectExpr("basket", f"item AS {other_col}"),
            ["basket", other_col],
            "left_semi",
        )
        .select("basket", "low", "high")
    )
