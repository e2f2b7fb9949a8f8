"""Connected components of an undirected graph, with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonerate.session import fresh_dir
from zonerate.sources.tables import read_back


def _stored(edges: DataFrame) -> DataFrame:
    """Written and read again, so that a lost executor costs one step only."""
    path = fresh_dir(edges.sparkSession, "links")
    edges.write.parquet(path)
    return read_back(edges, path)


def _state(edges: DataFrame) -> tuple:
    """A value that is equal for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connect(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node it can reach.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type. Returns
    (node, root) for every node that has an edge to another one; a node that
    is its own root is left out. An empty graph gives an empty table.

    Alternates two steps until the edges no longer change: every node first
    hands its larger neighbours, then its smaller ones, to the smallest node
    it knows. The edges end as one star around each component's smallest
    node. No node's neighbours are ever gathered in one row.
    """
    edges = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        edges = _stored(smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
