"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotemill.operators.joins import join_lookup
from quotemill.workspace import materialize

_BIDIRECTIONAL_EDGES_EXPR = "stack(2, member, root, root, member) AS (node, neighbour)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every `member` to its `root`, the smallest node in its connected component.

    Each `member` in `edges` must be greater than its `root`. Even long chains converge in a few
    iterations, and the edge count never grows. Roots have no output row of their own.
    """
    edges = materialize(edges, "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every member has exactly one edge."""
    edges_by_node = edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR).groupBy("node")
    node_flags = edges_by_node.agg(
        expr("count(*) > 1 AND any(neighbour < node) AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("member").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("member", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("member").agg(F.min("root").alias("least"))
    joined = join_lookup(edges, min_neighbours, ["member"])
    return joined.selectExpr(
        "IF(root = least, member, root) AS member", "least AS root"
    ).distinct()
