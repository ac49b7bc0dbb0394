"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.config import run_dir


def _stored(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "edges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of
    the edges (``a``, ``b``, two longs).

    Each round hangs the larger neighbours of every node on its smallest one,
    then the smaller ones (the alternating star algorithm). The number of
    rounds grows with the logarithm of the graph's size; no task or group has
    to hold a component, and only a count and a checksum reach the driver.
    """
    def hung(pairs: DataFrame, both: bool) -> DataFrame:
        if both:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = pairs.join(least, "a")
        if both:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.withColumnRenamed("m", "b")).distinct()

    pairs = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    last = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            break
        last, pairs = state, _stored(hung(hung(pairs, True), False))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
