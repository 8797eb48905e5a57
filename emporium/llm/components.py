"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.store import new_work_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read back: later steps neither recompute nor lose them."""
    location = new_work_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (columns ``a`` and ``b``); a component is named by its smallest id.

    Each pass links every node's larger neighbours to its smallest one, then every
    node's smaller neighbours.  The search ends when only stars are left: each node is
    the smallest of its links, or has a single link to such a node.  The number of
    passes grows with the logarithm of the largest component.  Links to oneself and
    repeated links do no harm; nodes without any other node are left out.

    The centre of a large star has a large share of all links.  What is joined to links is
    therefore read from storage: it is broadcast while it is small, and beyond that adaptive
    execution can split the centre's links over tasks, which it does not do for a side that
    comes straight from an aggregate.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    edges = stored(edges, "links")
    while True:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smaller, larger = F.count_if(F.expr("other < node")), F.count_if(F.expr("other > node"))
        least = around.groupBy("node").agg(
            F.min("other").alias("least"), ((smaller > 1) | (smaller > 0) & (larger > 0)).alias("open")
        )
        least = stored(least.select("node", F.least("node", "least").alias("least"), "open"), "least-neighbours")
        if least.where("open").isEmpty():
            break
        large = around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        hub = stored(large.groupBy("high").agg(F.min("low").alias("hub")), "hubs")
        small = large.join(hub, "high").select(F.col("low").alias("high"), F.col("hub").alias("low")).where("high > low")
        edges = stored(small.union(hub).distinct(), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", F.col("low")).distinct()
    )
