"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Each round points every id to its smallest neighbour and replaces links by links between those.
    Stars, the usual shape here, vanish in one round; after two rounds the order of ids is shuffled
    anew each time, so long chains shrink by a constant share and rounds grow with their logarithm.
    """
    edges = stored(links.where("a <> b").distinct(), "links")
    roots = None
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        if turn < 2:
            best = F.min("b")
        else:
            best = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("order"), "b")).getField("b")
        to = stored(both.toDF("a", "b").groupBy("a").agg(best.alias("to")), "pointers")
        roots = to.toDF("id", "root") if roots is None else stored(
            roots.join(to, roots.root == to.a, "left").select("id", F.coalesce("to", "root").alias("root")), "roots")
        left, right = to.toDF("a", "to_a"), to.toDF("b", "to_b")
        edges = stored(edges.join(left, "a").join(right, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        turn += 1
    if roots is None:
        return edges.toDF("id", "component")
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")
