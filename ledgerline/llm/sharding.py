"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts stay together.  Groups that hold at least 1/8192 of all
bytes (so at most 8192 of them) are scheduled one by one; the others are first
gathered by hash into 8192 bins.  The largest item goes to the least loaded shard,
which a heap keeps at hand.  The driver sees at most 16384 sums, whatever the input.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.storage import stored

BINS = 8192
#: Rows of a shard are numbered in so many parts at once.
PARTS = 1024


def least_loaded(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Shard of each (name, size): the largest first, each to the least loaded shard."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with near equal bytes in each shard.

    Input: doc_id, text; other columns are ignored.  Output: doc_id, size (UTF-8
    bytes plus 1), text_crc32, law, shard, slot (0, 1, ... within the shard) and
    grown_shard, which is null because this law needs all sizes.  A null text counts
    as an empty one.  Repeated rows stay, each with a slot.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("digest")), "shard-rows")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    bin_name = F.pmod(F.xxhash64("digest"), F.lit(BINS)).cast("string")
    item = F.when(F.col("size") * BINS >= total, F.col("digest")).otherwise(bin_name)
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).collect()
    placed = least_loaded([(r["item"], r["size"]) for r in items], shards)
    plan = F.broadcast(spark.createDataFrame(list(placed.items()), "item string, shard int"))
    alone = F.broadcast(spark.createDataFrame(
        [(k, s) for k, s in placed.items() if len(k) == 32], "digest string, own int"))
    sharded = rows.join(alone, "digest", "left").withColumn("item", bin_name).join(plan, "item", "left") \
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shard").alias("shard"),
                F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    offsets = sharded.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(
            Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return sharded.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("place") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
