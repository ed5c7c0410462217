"""Graph traversal algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.operators.joins import broadcast_if_files_small, skew_safe_join
from tenderspark.storage import materialize


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to a forest of ``(node, parent)`` edges.

    Uses pointer jumping: each iteration replaces a node's pointer with its ancestor's, doubling the distance covered.
    """
    pointers_df = materialize(
        parents_df.selectExpr("node", "parent", "parent AS root", "1L AS depth")
    )
    while True:
        next_hops_df = broadcast_if_files_small(
            pointers_df.selectExpr(
                "node AS root", "root AS next_root", "depth AS next_depth"
            )
        )
        if skew_safe_join(pointers_df, next_hops_df, ["root"], "left_semi").isEmpty():
            return pointers_df
        pointers_df = materialize(
            skew_safe_join(pointers_df, next_hops_df, ["root"]).selectExpr(
                "node",
                "parent",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
            )
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, return each ``node`` with its component's minimum node as ``root``.

    Root nodes are omitted from the output. Each iteration attaches every node to its smallest neighbour and
    contracts the resulting trees, which at least halves the number of connected nodes every two iterations.
    """
    edges_df = _canonicalize_edges(edges_df)
    merges_df = edges_df.selectExpr("a AS node", "b AS parent").limit(0)
    while not edges_df.isEmpty():
        roots_df = find_roots(
            edges_df.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        merges_df = merges_df.union(roots_df.select("node", "root"))
        for endpoint in ("a", "b"):
            joined_df = skew_safe_join(
                edges_df,
                broadcast_if_files_small(
                    roots_df.selectExpr(f"node AS {endpoint}", "root")
                ),
                [endpoint],
            )
            edges_df = joined_df.withColumn(
                endpoint, F.coalesce("root", endpoint)
            ).drop("root")
        edges_df = _canonicalize_edges(edges_df)
    return find_roots(merges_df).select("node", "root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the higher node to the lower, and deduplicate."""
    return materialize(
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
