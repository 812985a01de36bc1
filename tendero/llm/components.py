"""Connected components of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored


def _followed(steps: DataFrame) -> DataFrame:
    """``node, root`` where each root is followed until it stands for itself."""
    while True:
        further = steps.select(F.col("node").alias("root"), F.col("root").alias("further"))
        steps = stored(
            steps.join(further, "root", "left").select(
                "node", F.coalesce("further", "root").alias("root"), (F.col("further") < F.col("root")).alias("moved")
            ),
            "roots",
        )
        if steps.where("moved").isEmpty():
            return steps.select("node", "root")
        steps = steps.select("node", "root")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node of its component.

    In each round every node joins its smallest neighbour, and links between what is now one node
    vanish. Only links between different nodes go on, so the tables shrink from round to round.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    found = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        steps = _followed(steps)
        if found is None:
            found = steps
        else:
            later = steps.select(F.col("node").alias("root"), F.col("root").alias("later"))
            found = found.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
            found = stored(found, "components")
        left = steps.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = steps.select(F.col("node").alias("b"), F.col("root").alias("y"))
        links = links.join(left, "a").join(right, "b").where("x != y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
