"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suiro.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is the smallest node it can reach.

    A round hangs each node's larger neighbours on the smallest node next to
    it, then does the same for its smaller ones.  Links never outgrow the
    input, and the rounds needed grow with the logarithm of a component's
    size.  Work ends when a round changes nothing; an empty table gives none.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links"
    )
    state = _state(edges)
    while True:
        around = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        stars = around.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        moved = stars.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(moved.union(least.toDF("a", "b")).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).toDF("node", "root")


def _state(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())
