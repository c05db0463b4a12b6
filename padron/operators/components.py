"""Connected components of an edge table, by alternating star contractions.

Each round points every node's larger neighbours at its smallest one, then
the same for its smaller neighbours, until nothing changes; every node is then
one edge away from the smallest node of its component. Only smallest values
are aggregated, never lists of neighbours, so a node with very many edges is
no burden to one task. Rounds grow with the logarithm of the longest path.
Every round is written to the shared folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of the nodes with edges (a, b) that are not a component's smallest node.

    A component is named by its smallest node. Loops, repeated edges and edges
    with a null end are ignored; no edges give no rows.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    star, seen, step = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "a is not null and b is not null and a != b").distinct(), None, 0
    while True:
        star.write.parquet(f"{folder}/{step}")
        star = spark.read.parquet(f"{folder}/{step}")
        state = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return star.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, step = state, step + 1
        both = star.union(star.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = small.union(nearest).distinct()
