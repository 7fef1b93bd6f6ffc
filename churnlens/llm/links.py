"""Connected components of a table of links, by repeated joins of links with minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the links (a, b) to the smallest node that it reaches, ``root``.

    Each round joins every node's larger neighbours to its smallest one, then its
    smaller neighbours, until all links point to a root. Rounds grow with the
    logarithm of the longest chain; a node with many links is never gathered.
    """
    now = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct(), "links")
    digest = [F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))]
    before, state = None, tuple(now.agg(*digest).first())
    while state != before:
        both = now.union(now.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        now = both.join(least, "u").where("v > u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        least = now.groupBy("node").agg(F.min("root").alias("m"))
        joined = now.join(least, "node")
        now = joined.select(F.col("root").alias("node"), F.col("m").alias("root")).where("node > root").union(least).distinct()
        now = stored(now, "links")
        before, state = state, tuple(now.agg(*digest).first())
    return now
