"""Intermediate tables in the shared work folder, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import new_work_dir


class Workspace:
    """Tables of one run, each written once to the shared folder and read back.

    Reading a written table instead of a cached one means that a lost executor
    costs nothing but its running tasks.
    """

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.count = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, to see whether a step changed them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Node and smallest node of its component, for every node that has an edge.

    ``edges`` has two comparable columns ``a`` and ``b``. Alternates the large-star and
    small-star steps, which point every node to ever smaller neighbours, until the
    edges form one star per component. Every step is a grouped minimum and a join, so
    a node with very many edges is pre-aggregated and its join can be split.
    """
    edges = work.store(edges.where("a <> b").distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        edges = work.store(small.where("a <> b").distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
