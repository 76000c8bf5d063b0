"""Connected components, in a number of iterations that is polylogarithmic in the longest path.

The iterations alternate the large-star and small-star operations of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each is an aggregation and a join, so the edges of a
high-degree node are never collected in one task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.joins import lookup_join
from daytally.scratch import materialize
from daytally.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Args:
        edges: Undirected edges, as two non-null columns of the same sortable type.
    """
    edges = _orient_edges(edges)
    while True:
        edges = materialize(edges.mapInArrow(_compress_paths, edges.schema), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return directed.filter("node != root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = lookup_join(edges, min_neighbours, ["node"]).select(
        source_node.alias("moved"), "smallest"
    )
    return _orient_edges(new_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return degrees.filter("smallest < node AND degree > 1").isEmpty()


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each batch's paths into stars by union-find, saving iterations without a shuffle."""
    for batch in batches:
        parents = {}
        for edge in zip(*batch.to_pydict().values()):
            root, other_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if root != other_root:
                parents[other_root] = root
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch([list(parents), roots], schema=batch.schema)


def _find_root(parents: dict, node):
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node
