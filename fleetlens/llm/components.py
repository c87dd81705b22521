"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node that can be reached from it.

    ``edges`` has columns ``u`` and ``v`` of one sortable type, in any direction and with any
    repeats; loops and edges with a null are ignored, so a node without another edge is not in the
    result. Two steps alternate: each node ties its larger neighbours to its smallest one, then
    each node ties its smaller neighbours to the smallest. Every round is written to the shared
    folder. Trees end as stars after about log(longest path) rounds. Smallest neighbours are
    aggregated before the shuffle, and a node with very many edges is one side of a join that
    Spark splits.
    """
    larger = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    stars, seen = stage(larger.distinct(), "components"), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        far = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        far = far.distinct()
        least = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stage(near.union(least).distinct(), "components")
