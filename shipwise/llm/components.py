"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.tables import stored

JUMPS = 3


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    The component is its smallest node. Every round joins each node to its smallest
    neighbour, follows these steps down a few times, and goes on with the links between what
    is left, so the links shrink from round to round.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                             F.struct(F.col("b").alias("node"), F.col("a").alias("near"))))
    found = None
    while found is None or not links.isEmpty():
        down = (links.select(ends.alias("x")).groupBy("x.node").agg(F.min("x.near").alias("near"))
                .select("node", F.least("node", "near").alias("root")))
        for _ in range(JUMPS):
            down = stored(down, "steps")
            further = down.select(F.col("node").alias("via"), F.col("root").alias("next"))
            down = down.join(further, F.col("root") == F.col("via")).select(
                "node", F.col("next").alias("root"))
        down = stored(down, "steps")
        step = down.select(F.col("node").alias("via"), F.col("root").alias("next"))
        found = down if found is None else stored(
            found.join(step, F.col("root") == F.col("via"), "left")
            .select("node", F.coalesce("next", "root").alias("root")), "roots")
        for end in ("a", "b"):
            other = "b" if end == "a" else "a"
            links = links.join(step, F.col(end) == F.col("via")).select(
                F.col("next").alias(end), other)
        links = stored(links.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return found.select("node", F.col("root").alias("component"))
