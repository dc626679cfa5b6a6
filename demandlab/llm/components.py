"""Connected components of an undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node, component for every node of ``edges``; a component is named by one of its nodes.

    Each round every node joins the neighbour (or itself) that a hash ranks
    first, and the graph shrinks to the nodes that were joined. The hash
    changes with the round, so chains shrink by a constant factor too and the
    number of rounds grows with the logarithm of the graph. Neighbours are
    reduced by partial aggregation, so a node with very many edges does no
    harm. Rows with a null end are ignored.
    """
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    steps: list[DataFrame] = []
    while True:
        rank = lambda column: F.struct(F.xxhash64(F.lit(len(steps)), F.col(column)).alias("rank"), F.col(column).alias("to"))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = (ends.groupBy("a").agg(F.min(rank("b")).alias("first"))
                .select("a", F.least(F.col("first"), rank("a"))["to"].alias("to")).checkpoint())
        steps.append(step)
        edges = (edges.join(step, "a").select(F.col("to").alias("a"), "b")
                 .join(step.select(F.col("a").alias("b"), F.col("to").alias("c")), "b")
                 .where("a != c").select("a", F.col("c").alias("b")).distinct().checkpoint())
        if edges.isEmpty():
            break
    found = steps[0].toDF("node", "component")
    for step in steps[1:]:
        found = (found.join(step.toDF("component", "to"), "component", "left")
                 .select("node", F.coalesce("to", "component").alias("component")))
    return found
