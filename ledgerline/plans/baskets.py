"""Market-basket analytics: frequent product sets, pair affinity and groups.

Baskets are the distinct products of each order.  Frequent sets of any size
come from Spark ML's parallel FP-Growth, which mines a compressed prefix tree
per item partition and never enumerates every pair inside a basket.  Pair
counts are computed per block of baskets and summed by a shuffle on the pair.  Product groups are connected components of
the frequent-pair graph, found by iterative minimum-label propagation with
DataFrame joins (lineage is cut with checkpoints).
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.storage import stored


def baskets(silver_lines: DataFrame) -> DataFrame:
    """One row per order with its distinct product ids, sorted."""
    return silver_lines.where(F.col("product_id").isNotNull()) \
        .select("sales_order_id", "product_id").distinct() \
        .groupBy("sales_order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))


def frequent_itemsets(basket_df: DataFrame, min_count: int,
                      num_partitions: int | None = None) -> DataFrame:
    """Item sets contained in at least ``min_count`` baskets: ``items`` (sorted)
    and ``freq``.  The support handed to FP-Growth is set just under
    ``min_count`` / N, so its ceiling is exactly ``min_count``."""
    n = basket_df.count()
    if n == 0:
        spark = basket_df.sparkSession
        return spark.createDataFrame([], "items array<bigint>, freq bigint")
    support = (min_count - 0.5) / n if min_count > 0 else 0.0
    fp = FPGrowth(itemsCol="items", minSupport=max(support, 0.0), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(basket_df.select("items"))
    return model.freqItemsets.where(F.col("freq") >= min_count) \
        .select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def frequent_product_sets(silver_lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """All product sets bought together in at least ``min_support`` x N baskets."""
    b = baskets(silver_lines).cache()
    n = b.count()
    min_count = max(1, math.ceil(min_support * n - 1e-9)) if n else 1
    sets = frequent_itemsets(b, min_count)
    out = sets.select("items", F.size("items").cast("int").alias("set_size"),
                      F.col("freq").alias("set_orders"),
                      (F.col("freq").cast("double") / F.lit(float(max(n, 1)))).alias("support"))
    return out


PAIR_SCHEMA = "product_a long, product_b long, n long"


def _block_cooccurrence(pdf):
    """Co-occurrence counts of product pairs within one block of baskets, each pair once (a < b).

    Where the baskets hold more pairs than there are pairs of products, the 0/1
    order-by-product matrix X is multiplied: X^T X counts the baskets with both
    products.  Otherwise most products never meet, and the pairs of each basket
    are listed and counted, which takes no memory for the others."""
    import numpy as np
    import pandas as pd
    if pdf.empty:
        return pd.DataFrame({"product_a": [], "product_b": [], "n": []})
    orders, oi = np.unique(pdf["sales_order_id"].to_numpy(), return_inverse=True)
    prods, pi = np.unique(pdf["product_id"].to_numpy(), return_inverse=True)
    sizes = np.bincount(oi)
    if (sizes.astype("int64") ** 2).sum() > len(prods) ** 2:
        x = np.zeros((len(orders), len(prods)), dtype=np.float32)
        x[oi, pi] = 1.0
        c = x.T @ x
        a, b = np.triu_indices(len(prods), k=1)
        n = c[a, b]
        a, b, n = a[n > 0], b[n > 0], n[n > 0]
    else:
        # a line meets those after it in its basket, where products rise
        pi = pi[np.lexsort((pi, oi))]
        later = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(pi)) - 1
        first = np.repeat(np.arange(len(pi)), later)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(later) - later, later)
        pairs, n = np.unique(pi[first] * len(prods) + pi[second], return_counts=True)
        a, b = pairs // len(prods), pairs % len(prods)
    return pd.DataFrame({"product_a": prods[a].astype("int64"), "product_b": prods[b].astype("int64"), "n": n.astype("int64")})


def pair_counts(silver_lines: DataFrame, lines_per_block: int = 10000) -> DataFrame:
    """Number of baskets containing each co-occurring product pair (a < b).

    Baskets are hashed into blocks of about ``lines_per_block`` lines; each block
    counts its pairs in its task, and the per-block counts are summed by a
    shuffle on the pair.
    """
    items = silver_lines.where(F.col("product_id").isNotNull()) \
        .select("sales_order_id", "product_id").distinct()
    total = items.count()
    blocks = max(1, math.ceil(total / lines_per_block))
    blocked = items.withColumn("_block", F.pmod(F.xxhash64("sales_order_id"), F.lit(blocks)))
    partial = blocked.groupBy("_block").applyInPandas(
        lambda pdf: _block_cooccurrence(pdf), PAIR_SCHEMA)
    return partial.groupBy("product_a", "product_b").agg(F.sum("n").cast("long").alias("pair_orders"))


def product_pair_affinity(silver_lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Support, confidence both ways and lift for product pairs bought together in
    at least ``min_orders`` baskets."""
    items = stored(silver_lines.where(F.col("product_id").isNotNull())
                   .select("sales_order_id", "product_id").distinct(), "basket-items")
    n = items.select("sales_order_id").distinct().count()
    singles = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_p"))
    pairs = pair_counts(items).where(F.col("pair_orders") >= min_orders)
    a = singles.select(F.col("product_id").alias("product_a"), F.col("n_p").alias("n_a"))
    bb = singles.select(F.col("product_id").alias("product_b"), F.col("n_p").alias("n_b"))
    nn = float(max(n, 1))
    out = pairs.join(a, "product_a").join(bb, "product_b")
    support = F.col("pair_orders").cast("double") / nn
    return out.select(
        "product_a", "product_b", "pair_orders", support.alias("support"),
        (F.col("pair_orders").cast("double") / F.col("n_a").cast("double")).alias("confidence_a_to_b"),
        (F.col("pair_orders").cast("double") / F.col("n_b").cast("double")).alias("confidence_b_to_a"),
        (support / ((F.col("n_a").cast("double") / nn) * (F.col("n_b").cast("double") / nn)))
        .alias("lift"))


def copurchase_product_groups(silver_lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Products linked directly or through others by frequent co-purchase."""
    pairs = stored(product_pair_affinity(silver_lines, min_orders).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst")), "product-pairs")
    comp = connected_components(pairs)
    links = pairs.select(F.col("src").alias("product_id")).unionByName(
        pairs.select(F.col("dst").alias("product_id"))).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("links"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").withColumnRenamed("node", "product_id") \
        .join(links, "product_id").select(
            "product_id", F.col("component").alias("group_id"),
            F.col("group_size").cast("long"), F.col("links").cast("long"))
