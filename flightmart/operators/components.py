"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The steps turn each component into a star around its smallest node. The iteration count grows with
the logarithm of a component's size rather than with its diameter. Each step is a min aggregation
and a many-to-one join salted for high-degree nodes, so their neighbours never land in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import HotKeys, hot_keys_from_counts, is_hot, lookup
from flightmart.scratch import IterationCheckpointer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    Edges have ``source`` and ``target`` columns. They are treated as undirected, and self-loops
    are ignored.
    """
    high = F.greatest("source", "target")
    low = F.least("source", "target")
    edges = input_edges.select(high.alias("high"), low.alias("low")).filter(
        "high != low"
    )
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = checkpointer.advance(edges.distinct)
    # In a star, a node with a smaller neighbour is a leaf, so its degree must be 1.
    violates_star = F.col("has_lesser") & (F.col("count") > 1)
    while True:
        degrees = _degrees(edges)
        has_violations, has_hot_keys = degrees.agg(
            F.bool_or(violates_star), F.bool_or(is_hot())
        ).first()
        if not has_violations:
            break
        hot_keys = hot_keys_from_counts(degrees, ["node"]) if has_hot_keys else {}
        edges = checkpointer.advance(
            _small_star(_large_star(edges, hot_keys), hot_keys).distinct
        )
    nodes = F.explode(F.array("high", "low"))
    return edges.select(nodes.alias("node"), F.col("low").alias("component")).distinct()


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges, _min_neighbours(edges).toDF("low", "least"), ["low"], "left", hot_keys
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined_df = lookup(edges, _min_neighbours(edges), ["high"], hot=hot_keys)
    return joined_df.select(high.alias("high"), F.col("least").alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its degree (``count``) and ``has_lesser`` (has a smaller neighbour)."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(
            F.bool_or(F.col("is_high") == 1).alias("has_lesser"),
            F.count("*").alias("count"),
        )
    )
