"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b: long).

    In each round every node joins the neighbour, or itself, that comes first;
    the links are then redrawn between the joined nodes. The node with most
    links comes first in even rounds, which ends stars at once, and a random
    order holds in odd ones, where the expected number of nodes falls by a
    constant factor, so the rounds grow with the logarithm of the graph. Each round's tables are
    written out, and no table of nodes or links reaches the driver. A
    component is named after one of its nodes; no links: an empty table.
    """
    spark = links.sparkSession
    links = materialise(spark, links.select("a", "b").where("a <> b").distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        if turn % 2 == 0:
            degrees = both.groupBy(F.col("b").alias("node")).agg((-F.count("*")).alias("d"))
            both = both.join(degrees.withColumnRenamed("node", "b"), "b")
        else:
            both = both.withColumn("d", F.lit(0).cast("long"))
        own_degree = -F.count("*") if turn % 2 == 0 else F.lit(0).cast("long")
        place = lambda d, node: F.struct(d.alias("d"), F.xxhash64(node, F.lit(turn)).alias("h"), F.col(node).alias("n"))
        joined = materialise(spark, both.groupBy("a").agg(F.min(place(F.col("d"), "b")).alias("first"), own_degree.alias("own"))
                             .select(F.col("a").alias("node"), F.least("first", place(F.col("own"), "a"))["n"].alias("into")), "joined")
        links = materialise(
            spark,
            links.join(joined.select(F.col("node").alias("a"), F.col("into").alias("a2")), "a")
                 .join(joined.select(F.col("node").alias("b"), F.col("into").alias("b2")), "b")
                 .where("a2 <> b2")
                 .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links")
        if turn == 0:
            labels = joined.withColumnRenamed("into", "component")
        else:
            labels = (labels.join(joined.withColumnRenamed("node", "component"), "component", "left")
                            .select("node", F.coalesce("into", "component").alias("component")))
        turn += 1
    return materialise(spark, labels, "components")
