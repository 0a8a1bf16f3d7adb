"""Connected components of a bipartite graph by min-label propagation with
pointer jumping.

Nodes of one side (``left``, e.g. user ids) are linked through shared nodes
of the other side (``right``, e.g. action codes). No pairs are formed within
a shared node: each round takes, per right node, the smallest label of its
left nodes, then per left node the smallest label of its right nodes. Both
steps are partially aggregated group-bys, so a right node shared by many
left nodes costs one row per task, not a quadratic set of pairs.

Every label is itself a left node of the same component, so each round then
replaces a node's new label ``p`` by the label ``p`` held before the round
(pointer jumping). A chain of ``n`` nodes then settles in about ``log2 n``
rounds instead of ``n``. The lookup is an equi-join on the label, which is
one hot key for a large component; the other side holds one row per node,
so AQE's skew handling splits the hot side without copying rows across keys.

The loop stops when the left nodes of every right node have one label. Lineage
is cut every round with ``checkpoint()`` into the session's shared checkpoint
folder, so a lost executor replays one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def connected_components(edges: DataFrame, left: str, right: str,
                         max_rounds: int | None = None) -> DataFrame:
    """``(left, component)`` where component is the smallest left node reachable.

    Labels only fall, so the rounds end by themselves; ``max_rounds`` turns a
    slow convergence into an error.
    """
    shared_dir(edges.sparkSession)  # makes sure checkpoint() has its shared folder
    links = edges.select(left, right).distinct().checkpoint()

    def smallest(by_right: DataFrame) -> DataFrame:
        return links.join(by_right, on=right).groupBy(left).agg(F.min("_low").alias("_label"))

    labels = smallest(links.groupBy(right).agg(F.min(left).alias("_low"))).checkpoint()
    for done in count(1):
        by_right = (links.join(labels, on=left).groupBy(right)
                    .agg(F.min("_label").alias("_low"), F.max("_label").alias("_high")).checkpoint())
        if by_right.where("_low < _high").isEmpty():
            return labels.withColumnRenamed("_label", "component")
        if done == max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        parents = labels.select(F.col(left).alias("_label"), F.col("_label").alias("_jump"))
        labels = (smallest(by_right.select(right, "_low")).join(parents, on="_label")
                  .select(left, F.least("_label", "_jump").alias("_label")).checkpoint())
