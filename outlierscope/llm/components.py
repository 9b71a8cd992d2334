"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierscope.llm.frames import written


def _star(pairs: DataFrame) -> DataFrame:
    """Link every node's neighbours ``v``, and the node ``u`` itself, to the smallest of them.

    The smallest ones are written first. Joined straight after their grouping, all neighbours of one node would go to one
    task; two plain tables Spark joins by broadcast or, where a node has very many neighbours, in several tasks.
    """
    least = written(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("root")), "least")
    return pairs.join(least, "u").select(F.explode(F.array("u", "v")).alias("node"), "root")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two long columns, ``a`` and ``b``. Union-find as joins: nodes
    hang under the smallest neighbour seen, and trees are merged and flattened
    until every node hangs directly under its root. The rounds grow with the
    logarithm of a component's size, and no component is gathered in one place.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs = written(pairs.distinct(), "links")
    while True:
        both = pairs.union(pairs.select("root", "node")).toDF("u", "v")
        # larger neighbours move to the smallest neighbour, then each node's smaller neighbours do
        larger = written(_star(both).where("node > root").distinct(), "larger")
        pairs = written(_star(larger.toDF("u", "v")).where("node > root").distinct(), "components")
        parents = pairs.select(F.col("root").alias("node")).distinct()
        several = pairs.groupBy("node").count().where("count > 1").select("node")
        if pairs.join(parents, "node", "left_semi").select("node").union(several).isEmpty():
            break
    roots = pairs.select("root").distinct()
    return pairs.toDF("node", "component").union(roots.select("root", "root"))
