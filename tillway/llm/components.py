"""Connected components of an edge list, using only aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from tillway.plans.workspace import materialize, materialize_with_metrics

_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the long columns ``node`` and ``root``, with ``root < node``. Each iteration hooks
    a node's smaller neighbours to the smallest of them and applies pointer jumping, until every
    component is a star graph. Paths shrink by a constant factor per iteration, the edge count
    never grows, and no step collects a node's full adjacency list.
    """
    edges, [n_edges] = materialize_with_metrics(
        edges.select("node", "root"), count("*")
    )
    # The session's shuffle partition count is usually far too high for the number of edges.
    n_partitions = n_edges // _EDGES_PER_TASK + 1
    edges = edges.coalesce(n_partitions)
    has_multiple_parents = col("parent") != col("last")
    while True:
        root_bounds = F.min("root").alias("parent"), F.max("root").alias("last")
        parents = materialize(
            edges.groupBy("node").agg(*root_bounds).coalesce(n_partitions)
        )
        lookup = parents.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        ancestors, [n_unconverged] = materialize_with_metrics(
            parents.join(lookup, "parent", "left").coalesce(n_partitions),
            count_if(has_multiple_parents | isnotnull("grandparent")),
        )
        star_edges = ancestors.select(
            "node", coalesce("grandparent", "parent").alias("root")
        )
        if not n_unconverged:
            return star_edges

        hook_edges = (
            edges.join(ancestors.filter(has_multiple_parents), "node")
            .filter(col("root") != col("parent"))
            .select(
                col("root").alias("node"),
                coalesce("grandparent", "parent").alias("root"),
            )
        )
        edges = materialize(
            star_edges.unionByName(hook_edges).distinct().coalesce(n_partitions)
        )
