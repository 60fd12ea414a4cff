"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.shared import materialize


def smallest_reachable(links: DataFrame, values: DataFrame) -> DataFrame:
    """``node, smallest``: the least ``value`` in the component of each linked node.

    ``links`` has ``a, b``; ``values`` has ``node, value``, one row per node.
    Nodes without links are not returned.

    Each round, every node joins the neighbour (or itself) that comes first in
    an order drawn anew for the round; the links between joined nodes are what
    is left to do.  A constant share of the nodes vanishes per round, so
    even long chains take few rounds.  Each round's tables are written to the
    shared folder, which keeps plans short and survives lost executors.
    """
    links = materialize(links.select("a", "b").filter("a != b"), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    for turn in count():
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("at"), F.col(node).alias("node"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("other")).select(
            F.col("a").alias("node"), F.least("other", order("a"))["node"].alias("joins")
        )
        first = materialize(first, "joined")
        roots = materialize(
            roots.join(first.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("joins", "root").alias("root")),
            "roots",
        )
        a = first.select(F.col("node").alias("a"), F.col("joins").alias("new_a"))
        b = first.select(F.col("node").alias("b"), F.col("joins").alias("new_b"))
        joined = links.join(a, "a").join(b, "b").filter("new_a != new_b")
        ends = F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
        links = materialize(joined.select(*ends).distinct(), "links")
    least = materialize(roots.join(values, "node").groupBy("root").agg(F.min("value").alias("smallest")), "least")
    return roots.join(least, "root").select("node", "smallest")
