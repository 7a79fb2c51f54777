"""Connected components by iterative graph contraction, using DataFrame operations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourpanel.llm.frames import MaterialisedTable, materialise_with_stats

# Iterations that contract by node id. Most input edges form stars around their smallest node, which these collapse.
# Each later iteration uses a new random order, which shrinks even a long chain by a constant factor.
ORDERED_STEPS = 3


def relabel_nodes(df: DataFrame, column: str, labels: MaterialisedTable) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping_df = labels.side.toDF(column, "new_label")
    return (
        df.join(mapping_df, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(df.columns)
    )


def compose_labels(
    first: MaterialisedTable, second: MaterialisedTable
) -> MaterialisedTable:
    """Return a label mapping equivalent to applying ``first`` and then ``second``."""
    if not second.count:
        return first
    second_only_df = second.rows.join(first.side, "node", "left_anti")
    return materialise_with_stats(
        relabel_nodes(first.rows, "label", second).union(second_only_df)
    )


def connected_components(edges_df: DataFrame) -> MaterialisedTable:
    """Return ``node`` and its component ``label`` for an edge list of integer node pairs.

    Each component is labelled with one of its nodes. That representative node may be omitted from the result.
    """
    edges = edges_df.toDF("one", "other")
    mappings = []
    for iteration in count():
        remaining = materialise_with_stats(
            edges.filter(F.col("one") != F.col("other")).distinct()
        )
        if not remaining.count:
            break
        nodes = F.array("one", "other")
        neighbours = remaining.rows.withColumn("node", F.explode(nodes)).select(
            "node", F.explode(nodes).alias("near")
        )
        order = (
            F.col("near")
            if iteration < ORDERED_STEPS
            else F.xxhash64(F.lit(iteration), "near")
        )
        mappings.append(
            materialise_with_stats(
                neighbours.groupBy("node").agg(F.min_by("near", order).alias("label"))
            )
        )
        edges = relabel_nodes(
            relabel_nodes(remaining.rows, "one", mappings[-1]), "other", mappings[-1]
        )
    labels = (
        mappings.pop()
        if mappings
        else MaterialisedTable(remaining.rows.toDF("node", "label"), 0, 0)
    )
    for mapping in reversed(mappings):
        labels = materialise_with_stats(relabel_nodes(mapping.rows, "label", labels))
    return labels
