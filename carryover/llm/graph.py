"""Connected components of a link table, without any state on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in ``links(a, b)``.

    In each pass every node moves to its smallest neighbour and on to that
    one's; links are then drawn between the places reached. Only links between
    different places go on, so passes shrink quickly.
    """
    links = staged(links.where("a <> b").distinct())
    moves = []
    while True:
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        on = near.select(F.col("a").alias("at"), F.col("to").alias("next"))
        moved = staged(near.join(on, F.col("to") == F.col("at")).select("a", F.col("next").alias("to")))
        moves.append(moved)
        if links.isEmpty():
            break
        for end in ("a", "b"):
            places = moved.select(F.col("a").alias("at"), "to")
            other = "b" if end == "a" else "a"
            links = links.join(places, F.col(end) == F.col("at")).select(other, F.col("to").alias(end))
        links = staged(links.select("a", "b").where("a <> b").distinct())
    found = moves[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for moved in moves[1:]:
        found = found.join(moved, F.col("component") == F.col("a"), "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
