"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _nearest(edges: DataFrame, of: str, to: str) -> DataFrame:
    """Links every ``to`` of a node to the smallest of them and the node itself."""
    lowest = edges.groupBy(of).agg(F.least(F.min(to), F.col(of)).alias("_low"))
    return edges.join(lowest, of)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of
    ``links``. Rows with a null end are left out; a node linked only with itself
    is its own component.

    Each round hangs neighbours on the smallest node they share, so the number
    of rounds grows with the logarithm of the longest chain. Only minima are
    gathered for a node, never its list of neighbours.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    edges, before = ends.where("high > low"), None
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = (_nearest(both, "high", "low").where("low > high")
                 .select(F.col("low").alias("high"), F.col("_low").alias("low")).distinct())
        small = _nearest(large, "high", "low")
        edges = (small.select(F.explode(F.array(F.struct("high", F.col("_low").alias("low")),
                                                F.struct(F.col("low").alias("high"), F.col("_low").alias("low")))).alias("e"))
                 .select("e.*").where("high > low").distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    return (ends.select(F.explode(F.array("high", "low")).alias("node")).distinct()
                .join(edges.select(F.col("high").alias("node"), F.col("low").alias("component")), "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
