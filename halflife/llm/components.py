"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link: the smallest node reachable.

    Each step points a node and its smaller neighbours at the smallest of them, then
    follows one more pointer, so even a long chain ends after a few steps. Each
    step's links are written to the shared checkpoint folder; nothing but two counts
    reaches the driver. Links with a null end, and from a node to itself, tell
    nothing and are passed over. An empty link table gives an empty result.
    """
    ends = (F.col(left), F.col(right))
    pointers = links.select(F.greatest(*ends).alias("node"), F.least(*ends).alias("lower"))
    pointers = materialize(pointers.where(ends[0].isNotNull() & ends[1].isNotNull() & (F.col("node") > F.col("lower"))).distinct(), "links")
    while True:
        lowest = pointers.groupBy("node").agg(F.min("lower").alias("lowest"))
        between = pointers.join(lowest, "node").where("lower > lowest").select(F.col("lower").alias("node"), F.col("lowest").alias("lower"), F.lit(1).alias("moved"))
        small = between.unionByName(lowest.select("node", F.col("lowest").alias("lower"), F.lit(0).alias("moved")))
        small = materialize(small.groupBy("node", "lower").agg(F.max("moved").alias("moved")), "links")
        onward = small.groupBy(F.col("node").alias("lower")).agg(F.min("lower").alias("further"))
        jumped = small.join(onward, "lower", "left").select("node", F.coalesce("further", "lower").alias("lower"), F.greatest("moved", F.col("further").isNotNull().cast("int")).alias("moved"))
        pointers = materialize(jumped.groupBy("node", "lower").agg(F.max("moved").alias("moved")), "links")
        if not pointers.agg(F.coalesce(F.sum("moved"), F.lit(0))).first()[0]:
            return pointers.select("node", F.col("lower").alias("component"))
