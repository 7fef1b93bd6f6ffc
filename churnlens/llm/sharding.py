"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0 to n - 1 over the whole table. A Feistel network permutes
these numbers: it splits a number into two digits and adds to each, in turn, a
hash of the other, which is a bijection on the digits' range. That range is
slightly larger than n, so a result of n or more is permuted again until it is
below n (cycle walking). Shard and slot follow from the permuted number alone,
so a row's place can be computed without a look at the other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import table

ROUNDS = 3
#: Rows are numbered within this many hash buckets, side by side.
BUCKETS = 4096
#: Steps of a cycle walk. Fewer than sqrt(n) + 1 numbers lie beyond n, so no walk is
#: longer up to n = 4096; above that a single step stays outside with a chance below 1/64.
WALK = 64


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` (0 to n - 1) in a seeded permutation of 0 to n - 1."""
    high = max(1, math.isqrt(max(n - 1, 0)) + 1)
    low = max(1, -(-n // high))

    def one_round(x: Column, key: Column) -> Column:
        right = x % low
        left = (F.floor(x / low) if n > 2**52 else (x - right) / low).cast("long")
        left = (left + F.pmod(F.xxhash64(right, key, F.lit(seed)), F.lit(high))) % high
        right = (right + F.pmod(F.xxhash64(left, key, F.lit(seed + 1)), F.lit(low))) % low
        return left * low + right

    def network(x: Column) -> Column:
        return F.aggregate(F.array(*[F.lit(k) for k in range(ROUNDS)]), x.cast("long"), one_round)

    steps = F.sequence(F.lit(0), F.lit(WALK))
    return F.aggregate(steps, network(number), lambda x, _: F.when(x < n, x).otherwise(network(x)))


def numbered(rows: DataFrame, order: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Add ``row_number``: 0 to n - 1 without gaps, in an order set by the columns ``order`` alone.

    Rows go to hash buckets of these columns and are ordered within each, so no
    task sees the whole table. Rows equal in all of them are interchangeable.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per bucket.
    offsets = rows.groupBy("_bucket").count().select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    return (
        rows.withColumn("_within", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn("row_number", F.col("_offset") + F.col("_within"))
        .drop("_bucket", "_offset", "_within")
    )


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards; their row counts differ by one at most.

    Adds ``row_number``, ``shard`` (0 to shards - 1) and ``slot`` (0 upwards in each
    shard, without gaps). Null order columns are allowed. An empty table stays empty.
    """
    n = rows.count()
    place = permuted(F.col("row_number"), n, seed)
    return (
        numbered(rows, order)
        .withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards of equal row counts.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffled_shards(documents, ["doc_id", "text_crc32", "size"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
