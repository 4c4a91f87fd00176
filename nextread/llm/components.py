"""Connected components of an edge list, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.llm.tables import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows, labelling each component by its smallest node and omitting that node.

    ``links_df`` has two id columns. Each iteration hooks every node to its smallest neighbour and collapses the
    resulting trees, so the iteration count is logarithmic in component size. A high-degree node's neighbours are
    only aggregated with ``min`` or joined as id pairs, which adaptive execution splits; no task collects them all.
    """
    edges_df = _build_edges(links_df)
    labels_df = edges_df.limit(0).toDF("node", "component")
    while not edges_df.isEmpty():
        roots_df = _find_roots(
            edges_df.groupBy("high").agg(F.min("low")).toDF("node", "component")
        )
        labels_df = relabel(labels_df, "component", roots_df).unionByName(roots_df)
        edges_df = _build_edges(
            relabel(relabel(edges_df, "high", roots_df), "low", roots_df)
        )
    return materialize(labels_df)


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component labels, leaving unmatched ids unchanged."""
    joined_df = df.join(labels_df.toDF(column, "new_label"), column, "left")
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def _build_edges(links_df: DataFrame) -> DataFrame:
    edges_df = links_df.select(
        F.greatest(*links_df.columns).alias("high"),
        F.least(*links_df.columns).alias("low"),
    )
    return materialize(edges_df.filter(F.col("high") != F.col("low")))


def _find_roots(parents_df: DataFrame) -> DataFrame:
    """Resolve every node in a forest to its root, halving the depth with each join."""
    parents_df = materialize(parents_df)
    while True:
        grandparents_df = materialize(
            parents_df.join(parents_df.toDF("component", "above"), "component", "left")
        )
        if grandparents_df.filter(F.col("above").isNotNull()).isEmpty():
            return parents_df
        parents_df = grandparents_df.select(
            "node", F.coalesce("above", "component").alias("component")
        )
