"""Users linked through shared action codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.records import action_events


def shared_action_user_groups(records: DataFrame) -> DataFrame:
    """Ids in components of two or more ids linked by sending the same action.

    Only codes sent by two or more distinct ids can link anyone, so the
    graph is cut down to those codes before propagation.
    """
    pairs = (action_events(records, "id", "action",
                           keep=F.col("id").isNotNull() & F.col("action").isNotNull())
             .select("id", "action").distinct())
    shared = (pairs.groupBy("action").agg(F.count(F.lit(1)).alias("_ids"))
              .where(F.col("_ids") >= 2).select("action"))
    links = pairs.join(shared, on="action", how="left_semi")
    labels = connected_components(links, left="id", right="action")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, on="component")
            .where(F.col("group_size") >= 2)
            .select("id", F.col("component").alias("group_id"), "group_size"))
