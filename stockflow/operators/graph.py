"""Connected components, used to merge transitively linked products.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The iteration count is logarithmic in the path length. Each step is
an aggregation and a join, so the neighbours of a high-degree node are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from stockflow.operators.joins import join_aggregate
from stockflow.storage import new_scratch_path


def label_connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, label_col: str
) -> DataFrame:
    """Label each node with the minimum id in its component. Isolated nodes get their own id.

    The first column of ``nodes_df`` is the node id. ``edges_df`` has two id columns, in either order.
    """
    id_col = nodes_df.columns[0]
    roots_df = _contract_to_stars(edges_df).toDF(id_col, label_col)
    return nodes_df.join(roots_df, id_col, "left").withColumn(
        label_col, coalesce(label_col, id_col)
    )


def _contract_to_stars(raw_edges_df: DataFrame) -> DataFrame:
    """Orient edges as (high, low) and iterate until every node points to its component's minimum id."""
    oriented_df = (
        raw_edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges_df = _materialise_edges(oriented_df)
    while not _is_star_forest(edges_df):
        edges_df = _materialise_edges(_small_star(_large_star(edges_df).distinct()))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return join_aggregate(edges_df, min_neighbour_df, ["low"], "left").selectExpr(
        "high", "nvl(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    return join_aggregate(edges_df, min_neighbour_df, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status_df.filter("unsettled").isEmpty()


def _materialise_edges(edges_df: DataFrame) -> DataFrame:
    """Write the distinct edges to Parquet and read them back. A checkpoint would compound join size estimates."""
    spark = edges_df.sparkSession
    path = new_scratch_path(spark, "edges")
    edges_df.distinct().write.parquet(path)
    return spark.read.schema(edges_df.schema).parquet(path)
