"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list (``a``, ``b``) a ``label`` unique to its component.

    Each round labels every node with its minimum neighbour under a new random ordering and merges
    nodes that share a label. The graph shrinks by a constant fraction regardless of topology, so
    even a long chain takes O(log n) rounds. Every round is materialized to shared storage.
    """
    round_labels = []
    edges_df = materialize(edges_df, "links")
    while not (round_labels and edges_df.isEmpty()):
        round_labels.append(
            materialize(
                _min_neighbour_labels(edges_df, seed=len(round_labels)), "labels"
            )
        )
        contracted_df = relabel(
            relabel(edges_df, "a", round_labels[-1]), "b", round_labels[-1]
        ).filter("a != b")
        undirected_df = contracted_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges_df = materialize(undirected_df.distinct(), "links")

    labels_df = round_labels.pop()
    while round_labels:
        labels_df = materialize(
            relabel(round_labels.pop(), "label", labels_df), "labels"
        )
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping_df = labels_df.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined_df = lookup_join(df, mapping_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _min_neighbour_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("label")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("label", hash_node("label")).alias("label")
    )
