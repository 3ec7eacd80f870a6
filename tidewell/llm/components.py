"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewell.session import new_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges(a, b)``: node, component (its smallest node).

    Each round ties a node's larger neighbours to its smallest neighbour, then a node and its
    smaller neighbours to the smallest of them, until every component is a star; the number of
    rounds grows with the logarithm of its width.  A node with very many edges is reduced inside
    each task before any shuffle.  Rounds are written as tables to the shared scratch folder, so
    that a lost executor costs one round.  Edges with a NULL end and loops tie nothing.
    """
    spark = edges.sparkSession
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    before, turn = None, 0
    folder = new_scratch(spark, "components")
    while True:
        state = Observation()
        signs = F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("high", "low")).alias("signature")
        stars.distinct().observe(state, *signs).write.parquet(f"{folder}/round={turn}")
        stars = spark.read.parquet(f"{folder}/round={turn}")
        if state.get == before or not state.get["edges"]:
            break
        before, turn = state.get, turn + 1

        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select("high", F.least("high", "least").alias("least"))
        larger = stars.select(F.col("low").alias("high"), F.col("high").alias("neighbour"))
        tied = larger.join(least, "high").select(F.col("neighbour").alias("high"), F.col("least").alias("low"))

        least = tied.groupBy("high").agg(F.min("low").alias("least"))
        below = tied.join(least, "high").where("low <> least").select(F.col("low").alias("high"), "least")
        stars = below.unionByName(least).withColumnRenamed("least", "low")
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
