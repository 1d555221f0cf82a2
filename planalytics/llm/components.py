"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planalytics.llm.storage import saved


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Columns node and label, the smallest node of its component, for edges (a, b).

    Every round, a node takes the smallest label among its neighbours and then that
    label's own label, so labels cross a chain of n nodes in about log(n) rounds. Each
    round is written to ``folder``. Nodes without edges have no row.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), f"{folder}/edges")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), f"{folder}/labels-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("lower"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        moved = lower.join(jump, lower["lower"] == jump["via"]).select("node", F.least("lower", "beyond").alias("label"), (F.least("lower", "beyond") < F.col("label")).alias("changed"))
        moved = saved(moved, f"{folder}/labels-{turn}")
        labels = moved.select("node", "label")
        if not moved.where("changed").take(1):
            return labels
