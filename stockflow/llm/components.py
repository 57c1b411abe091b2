"""Connected components of the document similarity graph.

Edges are first contracted to stars within partitions of bounded size. Duplicate clusters have a small
diameter and many redundant edges, so little or no work is left for the general iterative algorithm.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stockflow.operators.graph import label_connected_components
from stockflow.storage import stored

LINKS_PER_TASK = 1_000_000


def with_components(nodes: DataFrame, links: DataFrame, label: str) -> DataFrame:
    """Add a ``label`` column with the lowest id in each node's connected component.

    The first column of ``nodes`` is the node id. Isolated nodes are labelled with their own id.
    """
    id_col = nodes.columns[0]
    labelled = nodes.join(
        find_connected_components(links).toDF(id_col, label), id_col, "left"
    )
    return labelled.withColumn(label, coalesce(label, id_col))


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the ``lowest`` id in its component, ignoring self-loops."""
    edges = stored(links.toDF("node", "lowest").filter("node != lowest"), "edges")
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    stars = stored(
        edges.repartition(num_partitions).mapInArrow(_contract_edges, edges.schema),
        "stars",
    )
    return (
        stars
        if num_partitions == 1
        else label_connected_components(
            stars.select("node").distinct(), stars, "lowest"
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition: hook each root to its lowest neighbour and compress paths until no edges remain."""
    if not (
        chunks := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
    ):
        return
    nodes, endpoints = np.unique(np.concatenate(chunks, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "lowest": nodes[roots]})
