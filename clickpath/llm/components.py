"""Connected components of a large undirected graph, as repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.plans.storage import write_table


def connected_components(edges: DataFrame, run_dir: str) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter.  Returns ``node, component`` for the nodes that have an edge to
    another one.  Each round takes the smallest label among a node's
    neighbours, then the label of that label, so a chain shrinks geometrically.
    Rounds go on until no label changes.  Every round is written below
    ``run_dir``: a lost executor costs one round, and joins read plain tables,
    whose hot keys adaptive execution can split.
    """
    edges = edges.where("a <> b")
    links = write_table(
        edges.select("a", "b").union(edges.select("b", "a")).distinct(), f"{run_dir}/links"
    )
    labels = write_table(
        links.groupBy(F.col("a").alias("node")).agg(
            F.least(F.col("node"), F.min("b")).alias("component")
        ),
        f"{run_dir}/labels-0",
    )
    step = 0
    while True:
        step += 1
        near = (
            links.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = write_table(
            labels.join(near, "node").select(
                "node",
                F.col("component").alias("old"),
                F.least("component", "near").alias("label"),
            ),
            f"{run_dir}/lower-{step}",
        )
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = write_table(
            lower.join(jump, "label").select(
                "node", F.least("label", "next").alias("component"), "old"
            ),
            f"{run_dir}/labels-{step}",
        )
        changed = labels.where("component <> old").limit(1).count()
        labels = labels.select("node", "component")
        if not changed:
            return labels
