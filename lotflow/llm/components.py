"""Connected components of a link table, without collecting links anywhere.

Works in rounds: every node's links are re-pointed at the smallest node it
knows, first among its larger neighbours, then among its smaller ones, until
each component is a star around its smallest node.  The links of a round are
written to the shared work folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.session import stage


def _point(links: DataFrame) -> DataFrame:
    """Links (node, other) re-pointed: every ``other`` to the smallest of the node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    joined = links.join(least, "node")
    own = least.where("m < node").select(F.col("node").alias("a"), F.col("m").alias("b"))
    return joined.where("other != m").select(F.col("other").alias("a"), F.col("m").alias("b")).union(own)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for each linked node.

    ``links`` has two columns of one orderable type.  Links with a null end or
    from a node to itself say nothing and are ignored; repeats do no harm.
    Nodes without links do not appear.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = stage(links, "links"), None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = _point(both).where("a > b")
        small = _point(large.distinct().toDF("node", "other"))
        links = stage(small.where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
