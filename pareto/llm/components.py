"""Connected groups of linked rows, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pareto.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on a link between different nodes.

    ``links`` has two columns of one orderable type; a component is named by
    its least node.  Each pass maps every node to its least neighbour and joins
    the links of nodes that have become one, so the links left shrink fast and
    the number of passes grows with the logarithm of a group's width.  Nothing
    but the question whether links are left reaches the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    left = stored(links.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).where("lo < hi").distinct(), "links")
    passes = []
    while not passes or not left.isEmpty():
        ends = left.select(F.col("lo").alias("node"), F.col("hi").alias("to")).union(left.select("hi", "lo"))
        step = stored(ends.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("to")), "steps")
        passes.append(step)
        low, high = step.toDF("lo", "a"), step.toDF("hi", "b")
        joined = left.join(low, "lo").join(high, "hi").where("a != b")
        left = stored(joined.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct(), "links")
    found = passes.pop()
    while passes:
        later = found.toDF("to", "last")
        found = passes.pop().join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    return found.toDF("node", "component")
