"""Market basket analysis. An order is identified by its order number and calendar date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stockflow.operators.baskets import Baskets
from stockflow.operators.columns import filled, union_by_name
from stockflow.operators.graph import label_connected_components
from stockflow.operators.joins import join_aggregate
from stockflow.storage import checkpoint


def build_order_baskets(feed_df: DataFrame) -> Baskets:
    return Baskets(
        filled(feed_df, "numero_commande", "commande_date", "product_id").selectExpr(
            "struct(numero_commande, to_date(commande_date) AS day) AS basket",
            "product_id AS item",
        )
    )


def find_frequent_product_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    pair_counts_df = baskets.pairs(min_orders).counts
    item_counts_df = checkpoint(baskets.item_counts())
    return (
        pair_counts_df.join(item_counts_df.toDF("low", "orders_a"), "low")
        .join(item_counts_df.toDF("high", "orders_b"), "high")
        .selectExpr(
            "low AS product_a",
            "high AS product_b",
            "shared AS orders_both",
            "orders_a",
            "orders_b",
            f"shared * {baskets.count}D / (double(orders_a) * orders_b) AS lift",
        )
    )


def product_families(
    baskets: Baskets, min_orders: int = 3, min_jaccard_percent: int = 20
) -> DataFrame:
    """Group products into the connected components of their co-occurrence graph.

    Two products share an edge if they co-occur in at least ``min_orders`` orders and the
    Jaccard similarity of their order sets is at least ``min_jaccard_percent`` percent.
    """
    edges_df = find_frequent_product_pairs(baskets, min_orders).filter(
        f"100 * orders_both >= {min_jaccard_percent} * (orders_a + orders_b - orders_both)"
    )
    products_df = baskets.item_counts().selectExpr("item AS product_id")
    components_df = checkpoint(
        label_connected_components(
            products_df, edges_df.select("product_a", "product_b"), "family_id"
        )
    )
    family_sizes_df = components_df.groupBy("family_id").agg(
        count("*").alias("family_size")
    )
    return join_aggregate(components_df, family_sizes_df, ["family_id"]).select(
        "product_id", "family_id", "family_size"
    )


def frequent_bundles(
    baskets: Baskets,
    max_size: int = 4,
    min_orders: int = 5,
    support_divisor: int = 2000,
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` products.

    Itemsets grow one product at a time, as in Apriori: two frequent itemsets that differ only in
    their last product form a larger candidate. Each iteration therefore counts pairs of the
    previous iteration's frequent itemsets, in baskets keyed by order and common prefix.
    """
    min_support = max(min_orders, -(-baskets.count // support_divisor))
    frequent_items_df = baskets.item_counts().filter(col("baskets") >= min_support)
    basket_itemsets_df = join_aggregate(
        baskets.members(), frequent_items_df, ["item"], "left_semi"
    ).selectExpr("basket", "array(item) AS item")
    merged_itemset_expr = "array_append(low, element_at(high, -1)) AS item"
    bundle_dfs = []
    for _ in range(2, max_size + 1):
        pairs = Baskets(checkpoint(basket_itemsets_df)).pairs(min_support)
        frequent_pairs_df = checkpoint(pairs.counts)
        bundle_dfs.append(frequent_pairs_df.selectExpr(merged_itemset_expr, "shared"))
        basket_itemsets_df = pairs.meetings.join(
            frequent_pairs_df, ["low", "high"], "left_semi"
        ).selectExpr(
            "struct(basket, element_at(low, -1) AS beginning) AS basket",
            merged_itemset_expr,
        )
    return union_by_name(bundle_dfs).selectExpr(
        "array_join(CAST(item AS array<string>), ',') AS bundle",
        "size(item) AS bundle_size",
        "shared AS order_count",
    )
