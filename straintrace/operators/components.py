"""Connected components of an undirected graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from straintrace.execution import checkpointed
from straintrace.operators.joins import lookup_join


def find_connected_components(kmers: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each k-mer with its component's lowest id (`group_id`) and size (`group_size`)."""
    members = collapse_to_stars(
        edges.select(col("kmer_b").alias("high"), col("kmer_a").alias("low"))
    ).select(col("high").alias("kmer_id"), col("low").alias("group_id"))
    non_root_counts = checkpointed(members.groupBy("group_id").count())
    components = kmers.join(members, "kmer_id", "left").select(
        "kmer_id", coalesce("group_id", "kmer_id").alias("group_id")
    )
    return lookup_join(components, non_root_counts, ["group_id"], "left").select(
        "kmer_id", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def collapse_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite `high > low` edges until every node points directly to its component's lowest id.

    In each iteration, a node takes its lowest neighbour as its parent and shortcuts to its
    grandparent, while all other edges move to the parents of their endpoints (Liu and Tarjan,
    2019). Path lengths halve in every iteration and the edge count never grows. The lookup join
    splits hot keys to handle skew at the roots of very large components.
    """
    high, low, parent, low_parent = map(col, ("high", "low", "parent", "above"))
    endpoints = when(low == parent, high).otherwise(parent), coalesce(low_parent, low)
    while True:
        edges = checkpointed(edges.distinct())
        parents = checkpointed(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = lookup_join(
            lookup_join(edges, parents, ["high"]),
            parents.toDF("low", "above"),
            ["low"],
            "left",
        )
        if not joined.filter((low != parent) | low_parent.isNotNull()).count():
            return edges
        edges = joined.select(
            greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
        ).filter(high != low)
