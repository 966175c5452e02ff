"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import aggregate_for_skew_join, materialize_coalesced


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``root``; drop self-loops and duplicates."""
    pairs_df = pairs_df.toDF("one", "other").filter("one != other")
    endpoints = ("one", "other")
    return pairs_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_roots_df = aggregate_for_skew_join(
        edges_df, "node", lowest=F.min("root")
    ).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_roots_df, "root", "left")
    return _orient_edges(joined_df.select("node", F.coalesce("lowest", "root")))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(
        aggregate_for_skew_join(edges_df, "node", lowest=F.min("root")), "node"
    )
    return _orient_edges(
        joined_df.selectExpr("if(root = lowest, node, root)", "lowest")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a root of its own."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, is_node)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_node = 1 AND edges > 1").count() == 0


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return a materialized (node, root) DataFrame for a two-column edge list.

    ``root`` is the smallest id in the node's component; roots themselves have no row. The number
    of iterations is logarithmic in the largest component's size, and no adjacency lists are built.
    """
    edges_df = materialize_coalesced(_orient_edges(pairs_df), "components")
    while not _is_star_forest(edges_df):
        edges_df = materialize_coalesced(
            _large_star(_small_star(edges_df)), "components"
        )
    return edges_df
