"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.workspace import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b), two columns of one type: the smallest node it reaches.

    Every node points to its smallest smaller neighbour. In each round, a node's
    other neighbours are linked to the one it points to, and every node moves on
    to where its target points, so paths halve. Nothing is gathered by group: a node with
    any number of neighbours costs one combining minimum, and both joins read
    written tables, whose large keys adaptive execution can split.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        target = pairs.groupBy("a").agg(F.min("b").alias("b")).checkpoint()
        onward = target.select(F.col("a").alias("b"), F.col("b").alias("next"))
        moved = target.join(onward, "b", "left").select("a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("changed"))
        others = pairs.join(target.withColumnRenamed("b", "next"), "a").where("b <> next")
        others = others.select(F.col("b").alias("a"), F.col("next").alias("b"), F.lit(True).alias("changed"))
        pairs = moved.unionByName(others).groupBy("a", "b").agg(F.max("changed").alias("changed")).checkpoint()
        if pairs.where("changed").isEmpty():
            break
        pairs = pairs.select("a", "b")
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
