"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketstream.llm.texts import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); component is the smallest node reachable.

    Each round moves every node to the lowest of its neighbours and itself, and
    keeps the links between the places reached.  "Lowest" alternates between
    the id, which ends stars around their smallest node at once, and a hash of
    it, which halves long chains.  All rounds are joins and map-side combined
    minima, written to the shared folder; only the question whether links
    are left comes to the driver.  Links with a null end count for nothing.
    """
    links = written(links.select("a", "b").where("a <> b").distinct())
    moves: list[DataFrame] = []
    while not links.isEmpty():
        def rank(c):
            return F.struct((F.xxhash64(c) if len(moves) % 2 else F.col(c)).alias("r"), F.col(c).alias("n"))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = ends.groupBy("a").agg(F.min(rank("b")).alias("best")) \
            .select(F.col("a").alias("node"), F.least(F.col("best"), rank("a"))["n"].alias("to"))
        moved = written(moved)
        moves.append(moved)
        links = links.join(moved.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a") \
            .join(moved.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b") \
            .where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        links = written(links)
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = moves[0]
    for later in moves[1:]:
        reached = reached.join(later.select(F.col("node").alias("to"), F.col("to").alias("further")), "to", "left") \
            .select("node", F.coalesce("further", "to").alias("to"))
    reached = written(reached) if len(moves) > 1 else reached
    return reached.join(reached.groupBy("to").agg(F.min("node").alias("component")), "to") \
        .select("node", "component")
