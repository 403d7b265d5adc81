"""Connected components of links between rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of the links ``a, b``; the component is its smallest id.

    Each pass ties nodes to the smallest node they know of, which shortens paths
    by about half, and stores the links it leaves.  Links to and from a node are
    only ever aggregated or joined, so a node with any number of links is fine.
    Links of a row to itself or with a null are left out.
    """
    # Larger end first.
    tied = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    seen = None
    while True:
        both = tied.unionByName(tied.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(tied.groupBy("u").agg(F.min("v").alias("v")))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lowest.withColumnRenamed("m", "v"))
        tied = stored(small.distinct(), "components")
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return tied.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(tied.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
